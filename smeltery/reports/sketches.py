"""Approximate reports that shuffle bounded-size sketches instead of rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from smeltery.functions.times import day_of
from smeltery.operators.skew import frequent_items, partition_salt
from smeltery.schemas import CYCLE, DURATION, KEY, WORKSPACE

# 2**15 HyperLogLog buckets give a standard error of about 0.6%.
HLL_BUCKET_BITS = 15

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Tracking this many workspaces keeps the count error within 0.3% of the day's rows.
TRACKED_WORKSPACES = 3000
HEAVY_HITTER_SHARE = 0.015

_DISTINCT_COUNT_COLUMNS = {"jobs": KEY, "workspaces": WORKSPACE}
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def daily_sketches(deliveries: DataFrame) -> DataFrame:
    """Compute each day's row count and HyperLogLog sketches of its jobs and workspaces."""
    # Hash the values first, because the sketch ignores empty strings.
    sketch_aggs = [
        hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), HLL_BUCKET_BITS
        ).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    salted_groups = deliveries.groupBy(
        day_of(CYCLE).alias("cycle_day"), partition_salt(deliveries.sparkSession)
    )
    return (
        salted_groups.agg(count("*").alias("row_count"), *sketch_aggs)
        .groupBy("cycle_day")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS),
        )
    )


def distinct_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct job and workspace counts from ``daily_sketches``."""
    # This unpartitioned window has only one row per calendar day.
    cumulative_window = Window.orderBy("cycle_day")
    return sketches.select(
        "cycle_day",
        "row_count",
        *(hll_sketch_estimate(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )


def distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct jobs and workspaces over an inclusive date range from ``daily_sketches``, as one row."""
    sketches_in_range = sketches.filter(col("cycle_day").between(start_date, end_date))
    return sketches_in_range.agg(
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        )
    )


def approx_duration_quantiles(gold: DataFrame) -> DataFrame:
    """Estimate each workspace's median and tail durations. Every estimate is a duration observed in that workspace."""
    quantiles = percentile_approx(
        DURATION, list(_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        gold.filter(col(DURATION).isNotNull())
        .groupBy(WORKSPACE)
        .agg(
            count("*").alias("jobs"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def approx_heavy_workspaces(deliveries: DataFrame) -> DataFrame:
    """Find workspaces with roughly ``HEAVY_HITTER_SHARE`` or more of a day's rows, using a frequent-items sketch."""
    daily_deliveries = deliveries.dropna(subset=WORKSPACE).withColumn(
        "cycle_day", day_of(CYCLE)
    )
    # This window has only one row per workspace that at least one partial sketch reported as frequent.
    daily_row_count = F.max("estimated_rows").over(Window.partitionBy("cycle_day"))
    return (
        frequent_items(
            daily_deliveries, ["cycle_day"], col(WORKSPACE), TRACKED_WORKSPACES
        )
        .toDF("cycle_day", WORKSPACE, "estimated_rows")
        .withColumn("day_rows", daily_row_count)
        .filter(
            col(WORKSPACE).isNotNull()
            & (col("estimated_rows") >= col("day_rows") * HEAVY_HITTER_SHARE)
        )
    )
