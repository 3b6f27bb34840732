"""Per-partition row counts for a Parquet table, read from file footers."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import SparkSession

# Counting from footers requires the DataSource V2 Parquet reader with aggregate pushdown enabled.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def count_partition_rows(
    spark: SparkSession, folders: Iterable[str], column: str
) -> dict[str, int]:
    """Count rows per partition value in ``<table>/<write>/<column>=<value>`` folders, without scanning the data.

    The count runs in a cloned session so that its settings do not affect other jobs.
    """
    session = SparkSession(
        spark.sparkContext,
        spark._jsparkSession.cloneSession(),
        _AGGREGATE_PUSHDOWN_SETTINGS,
    )
    counts: dict[str, int] = {}
    for table_path, partition_folders in groupby(
        sorted(folders), lambda folder: folder.rsplit("/", 2)[0]
    ):
        # Without these options, Spark rejects partitions spread across different write folders.
        reader = session.read.schema(f"{column} string").options(
            basePath=table_path, ignoreInvalidPartitionPaths=True
        )
        counts.update(
            reader.parquet(*partition_folders).groupBy(column).count().collect()
        )
    return counts
