"""Joins and aggregations that stay balanced under data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    concat,
    desc,
    explode,
    inline,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from smeltery.functions.columns import unique_column_name
from smeltery.session import shuffle_partitions

# Assumes narrow rows, totaling tens of megabytes at most.
MAX_BROADCAST_ROWS = 250_000

# A sketch that tracks this many keys finds every key with at least 0.1% of the rows.
TRACKED_KEYS = 10_000
MAX_HOT_KEYS = 1000

SALTS_PER_TASK = 4
BYTES_PER_TASK = 128 << 20

# Assumes narrow rows held in several aggregation hash tables at once, totaling a few hundred megabytes.
ROWS_PER_TASK = 250_000

LANE = "_lane"


def can_broadcast(max_rows: int) -> bool:
    """Check whether ``max_rows`` is within the broadcast threshold."""
    return max_rows <= MAX_BROADCAST_ROWS


def is_small(rows: DataFrame) -> bool:
    """Check whether the DataFrame can be broadcast. Unlike a count, this stops reading past the threshold."""
    return not rows.select().offset(MAX_BROADCAST_ROWS).take(1)


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if the guaranteed upper bound ``max_rows`` allows it; otherwise leave to a shuffle join."""
    return broadcast(rows) if can_broadcast(max_rows) else rows


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or anti join using null-safe equality on the join keys."""
    right_keys = {
        column: unique_column_name(f"right_{column}", left, right) for column in on
    }
    conditions = [
        col(column).eqNullSafe(col(right_key))
        for column, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    max_lookup_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Null-safe join ``rows`` to a lookup table with unique keys and at most ``max_lookup_rows`` rows.

    A small lookup table is broadcast. Otherwise, keys with more rows than the per-task average are salted on
    the ``salt_by`` column in proportion to their frequency, and only their lookup rows are replicated.
    """
    if can_broadcast(max_lookup_rows):
        return join_null_safe(rows, broadcast(lookup_df), on, how)
    if not (hot_keys := _find_hot_keys(rows, on)):
        return join_null_safe(rows, lookup_df, on, how)
    key_hash = xxhash64(*on)
    hot_hashes = list(hot_keys)
    salts_by_hash = map_from_arrays(
        lit(hot_hashes), lit([SALTS_PER_TASK * factor for factor in hot_keys.values()])
    )
    num_salts = when(key_hash.isin(hot_hashes), salts_by_hash[key_hash]).otherwise(1)
    salt_col = unique_column_name("salt", rows, lookup_df)
    salted_df = rows.withColumn(salt_col, pmod(F.hash(salt_by), num_salts))
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(salted_df, replicated_df, [*on, salt_col], how).drop(salt_col)


def shuffle_by_key(rows: DataFrame, key: Sequence[str], row_count: int) -> DataFrame:
    """Repartition about ``row_count`` rows by ``key`` into enough partitions that each fits in memory.

    By default, Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count.
    However, a task holds its rows uncompressed, with a copy for every aggregation or window that shares the shuffle.
    """
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *key)


def repartition_unless_skewed(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key`` once, so that later aggregations within a key need no further shuffle.

    If any key is hot or too large for a single task, return the input unchanged, so that each aggregation
    can partially aggregate before its own shuffle.
    """
    row_count, key_counts = _estimate_key_frequencies(rows, key)
    if max(key_counts.values(), default=0) > min(
        row_count / shuffle_partitions(rows.sparkSession), ROWS_PER_TASK
    ):
        return rows
    return shuffle_by_key(rows, key, row_count)


def partition_salt(spark: SparkSession) -> Column:
    """Return a salt column: the partition id modulo the number of shuffle partitions.

    Group by this first when every task emits a large partial result, such as a sketch or its top rows. Results are
    then merged in two stages, and the final task receives one per salt regardless of the number of input files.
    """
    return (spark_partition_id() % shuffle_partitions(spark)).alias(LANE)


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the DataFrame's task count from the optimizer's size statistics, without running a job."""
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        // BYTES_PER_TASK
        + 1
    )


def frequent_items(
    rows: DataFrame, by: Sequence[str], item: Column, sketch_size: int
) -> DataFrame:
    """Return ``(*by, item, count)`` for each group's frequent non-null items, plus a null item with its row count.

    Counts are approximate, with an error of less than ``10 / sketch_size`` times the group's row count.
    """
    sketch = call_function(
        "approx_top_k", item, lit(sketch_size // 3), lit(sketch_size)
    )
    partial_df = rows.groupBy(*by, partition_salt(rows.sparkSession)).agg(
        sketch.alias("frequent"), F.count("*").alias("count")
    )
    counts = concat("frequent", array(struct(lit(None).alias("item"), "count")))
    return (
        partial_df.select(*by, inline(counts))
        .groupBy(*by, "item")
        .agg(F.sum("count").alias("count"))
    )


def _find_hot_keys(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key with more rows than the per-task average to its approximate skew factor."""
    num_tasks = shuffle_partitions(rows.sparkSession)
    total, counts = _estimate_key_frequencies(rows, key)
    return {
        key_hash: math.ceil(count * num_tasks / total)
        for key_hash, count in counts.items()
        if count * num_tasks > total
    }


def _estimate_key_frequencies(
    rows: DataFrame, key: Sequence[str]
) -> tuple[int, dict[int, int]]:
    """Return the total row count and approximate counts of the most frequent keys, indexed by key hash."""
    max_keys = min(shuffle_partitions(rows.sparkSession), MAX_HOT_KEYS)
    frequent_df = frequent_items(rows, [], xxhash64(*key), TRACKED_KEYS)
    counts = dict(frequent_df.orderBy(desc("count"), "item").take(max_keys + 1))
    return counts.pop(None, 0), counts
