"""Job duration statistics, outlier detection and sampling for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, sha2

from smeltery.operators.merge import top_per_key
from smeltery.operators.percentiles import exact_percentiles
from smeltery.operators.skew import join_null_safe, lookup_join
from smeltery.schemas import (
    BAND,
    CONTACTS,
    DURATION,
    KEY,
    STATUS,
    SUCCESS,
    TYPE,
    WORKSPACE,
)
from smeltery.session import materialize

PEER_GROUP_COLUMNS = [TYPE, BAND]
STRATA_COLUMNS = [STATUS, BAND]

# Tukey's "far out" fence, in interquartile ranges above the third quartile.
IQR_MULTIPLIER = 3


def slowest_jobs_per_workspace(gold: DataFrame, limit: int = 3) -> DataFrame:
    """Return each workspace's longest-running jobs of any status, breaking ties by ascending key."""
    jobs_with_duration = gold.filter(col(DURATION).isNotNull())
    slowest = top_per_key(
        jobs_with_duration, [WORKSPACE], [col(DURATION).desc(), KEY], limit, "rank_no"
    )
    return slowest.select(WORKSPACE, "rank_no", KEY, STATUS, CONTACTS, DURATION)


def duration_percentiles(gold: DataFrame) -> DataFrame:
    """Compute exact p50, p90, p99 and maximum durations of successful jobs per type and size band."""
    percentiles = {"p50": 50, "p90": 90, "p99": 99, "max_minutes": 100}
    return exact_percentiles(
        _filter_measured_jobs(gold), PEER_GROUP_COLUMNS, DURATION, percentiles
    ).withColumnRenamed("n", "jobs")


def duration_outliers(gold: DataFrame) -> DataFrame:
    """Return successful jobs whose duration exceeds the upper Tukey fence for their type and size band."""
    jobs = _filter_measured_jobs(gold)
    q1, q3 = col("q1"), col("q3")
    upper_fence = (
        (q3 + IQR_MULTIPLIER * (q3 - q1)).cast("decimal(12,2)").alias("fence_minutes")
    )
    quartiles = exact_percentiles(
        jobs, PEER_GROUP_COLUMNS, DURATION, {"q1": 25, "q3": 75}
    )
    fences = materialize(quartiles.select(*PEER_GROUP_COLUMNS, upper_fence), "fences")
    return (
        lookup_join(jobs, fences.rows, PEER_GROUP_COLUMNS, KEY, fences.count)
        .filter(col(DURATION) > col("fence_minutes"))
        .select(KEY, WORKSPACE, *PEER_GROUP_COLUMNS, DURATION, "fence_minutes")
    )


def review_sample(gold: DataFrame, per_stratum: int = 10) -> DataFrame:
    """Return a sample stratified by status and size band. Ranking by key hash makes it deterministic."""
    sampled = top_per_key(
        gold, STRATA_COLUMNS, [sha2(KEY, 256), KEY], per_stratum, "draw_no"
    )
    stratum_sizes = gold.groupBy(*STRATA_COLUMNS).agg(count("*").alias("stratum_size"))
    return join_null_safe(sampled, stratum_sizes, STRATA_COLUMNS).select(
        KEY, WORKSPACE, *STRATA_COLUMNS, "draw_no", "stratum_size"
    )


def _filter_measured_jobs(gold: DataFrame) -> DataFrame:
    """Filter to successful jobs with a positive duration, which excludes forced completions."""
    return gold.filter(col(SUCCESS) & (col(DURATION) > 0))
