"""Batch and streaming readers for plain Parquet tables, always using the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.schemas import Table


def read_table(spark: SparkSession, table: Table, *locations: str) -> DataFrame:
    """Read the given Parquet files or folders. If none are given, return an empty DataFrame with the table's schema."""
    if not locations:
        null_columns = [
            f"CAST(NULL AS {sql_type}) AS {column}"
            for column, sql_type in table.columns.items()
        ]
        return spark.range(0).selectExpr(*null_columns).limit(0)
    return spark.read.schema(table.ddl).parquet(*locations)


def stream_table(
    spark: SparkSession, table: Table, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``location`` as a stream."""
    # By default, Spark skips files whose modification time is more than a week older than the newest file's.
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a folder or a glob, but not a single file. A glob matches both files and folders.
    parent, separator, name = location.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
