"""Parquet folders bucketed by table key, so joins on that key can read them without a shuffle.

Spark only gets bucketing metadata from a catalog, so each folder is registered as an external table under a
temporary name and then dropped immediately. Dropping the table does not affect the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from smeltery.schemas import Table
from smeltery.sources.files import WriteResult, write_parquet


def write_bucketed(
    rows: DataFrame, table: Table, folder: str, buckets: int, **metrics: Column
) -> WriteResult:
    """Write a new folder with one file per bucket, sorted by the table's sort columns, if any, then by its key."""

    def save(writer: DataFrameWriter, path: str) -> None:
        with _temporary_table_name(rows.sparkSession) as name:
            bucketed_writer = writer.bucketBy(buckets, *table.key).sortBy(
                *table.sorted_by, *table.key
            )
            bucketed_writer.saveAsTable(name, "parquet", path=path)

    return write_parquet(rows.repartition(buckets, *table.key), folder, save, **metrics)


def read_bucketed(
    spark: SparkSession, table: Table, folder: str, buckets: int
) -> DataFrame:
    """Read a folder written by ``write_bucketed``. The key and bucket count must match the write."""
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) USING parquet "
            f"CLUSTERED BY ({', '.join(table.key)}) INTO {buckets} BUCKETS LOCATION :folder",
            args={"folder": folder},
        )
        df = spark.table(name)
    # After a join filters null keys from a scan, a union only recognizes its bucketing through an alias.
    for column in table.key:
        df = df.withMetadata(column, {"buckets": buckets})
    return df


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"smeltery_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
