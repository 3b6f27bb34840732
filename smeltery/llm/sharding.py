"""Contiguous, size-balanced sharding from global prefix sums, using only built-in Spark functions.

A running sum over the whole table would move every row to a single partition. Instead, rows are range-partitioned,
only the per-range totals are accumulated globally, and each range adds its local running sum to its start offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from smeltery.llm.rows import row_hash
from smeltery.operators.skew import broadcast_if_small
from smeltery.session import materialize, shuffle_partitions

# Per-record storage overhead: a 64-bit length field.
RECORD_OVERHEAD_BYTES = 8


def record_size(text: Column) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the per-record overhead."""
    return zeroifnull(octet_length(text)).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``shard``, ``slot`` (zero-based index in the shard) and ``byte_offset`` (total size of all preceding rows).

    Rows are ordered by ``order_by``, the total byte range is split into ``n_shards`` equal intervals, and each row is
    assigned to the interval containing its midpoint. A shard's size therefore differs from the mean by at most the
    size of one row. Shards may be empty if a row is very large or the table has few rows.

    Null keys sort first, ties are broken by a hash of the whole row, and duplicate rows get consecutive positions.
    A null or negative size is treated as 0.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_ranges = shuffle_partitions(df.sparkSession)
    sort_keys = [col(column).alias(f"key_{i}") for i, column in enumerate(order_by)]
    keyed = df.select(
        struct("*").alias("row"),
        struct(*sort_keys, row_hash().alias("tie")).alias("key"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    # Range boundaries are sampled, so materialize the partitions to keep them stable before aggregating.
    partitioned = keyed.repartitionByRange(n_ranges, "key").withColumn(
        "range", spark_partition_id()
    )
    staged = materialize(partitioned, "ranges", bytes=F.sum("size"))

    twice_midpoint = (2 * col("byte_offset") + col("size")).cast("decimal(20,0)")
    idx = call_function(
        "div", twice_midpoint * n_shards, lit(2 * (staged.metrics["bytes"] or 1))
    )
    rows = _with_prefix_sums(staged.rows, n_ranges).withColumn(
        "shard", least(idx, lit(n_shards - 1)).cast("int")
    )
    shard_starts = rows.groupBy("shard").agg(F.min("position").alias("first_position"))
    out_row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("position") - col("first_position"))
        .withField("byte_offset", col("byte_offset"))
    )
    return (
        rows.join(broadcast_if_small(shard_starts, n_shards), "shard")
        .select(out_row.alias("row"))
        .select("row.*")
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write each shard to a new ``shard=N`` Parquet partition. Reading its files in name order gives slot order."""
    sort_cols = ["shard", "slot"]
    df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy("shard").parquet(output_dir)


def _with_prefix_sums(partitioned: DataFrame, n_ranges: int) -> DataFrame:
    """Add the total size (``byte_offset``) and count (``position``) of all preceding rows."""
    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_totals = partitioned.groupBy("range").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    range_offsets = range_totals.select(
        "range",
        zeroifnull(F.sum("bytes").over(preceding_ranges)).alias("bytes_before"),
        zeroifnull(F.sum("rows").over(preceding_ranges)).alias("rows_before"),
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(
        broadcast_if_small(range_offsets, n_ranges), "range"
    ).withColumns(
        {
            "byte_offset": col("bytes_before")
            + F.sum("size").over(running_window)
            - col("size"),
            "position": col("rows_before") + row_number().over(running_window) - 1,
        }
    )
