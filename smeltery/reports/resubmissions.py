"""Reports on failed jobs and their retries.

A retry has a new key, so it is matched to a failure by workspace, type and contact count, and must be
created within a day of that failure. Failures and jobs are unioned and ordered by time within each match
group, so a running minimum finds the nearest match without a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    stack,
    struct,
    zeroifnull,
)

from smeltery.functions.jobs import reprocess_flag
from smeltery.functions.numbers import is_true
from smeltery.functions.times import interval, descending_time_key
from smeltery.operators.graphs import MAX_BROADCAST_HOPS
from smeltery.operators.ordered import (
    count_before,
    min_before,
    sum_before,
    with_running_measures,
)
from smeltery.operators.skew import lookup_join
from smeltery.schemas import (
    CONTACTS,
    CREATED,
    KEY,
    REPROCESS,
    STATUS,
    SUCCESS,
    TYPE,
    UPDATED,
    WORKSPACE,
)
from smeltery.session import materialize

REQUEST_MATCH_COLUMNS = [WORKSPACE, TYPE, CONTACTS]
RETRY_WINDOW = "24 hours"


def reprocessing_queue(gold: DataFrame) -> DataFrame:
    """Rank each workspace's jobs that need reprocessing and have no successful retry, oldest first."""
    unresolved_jobs = materialize(_find_unresolved_jobs(gold), "queue")
    sort_keys = [col(UPDATED).isNull(), UPDATED, KEY]
    queued = with_running_measures(
        unresolved_jobs,
        [WORKSPACE],
        sort_keys,
        queue_position=count_before(),
        contacts_ahead=sum_before(col(CONTACTS)),
    )
    return queued.withColumn("queue_position", col("queue_position") + 1)


def resubmission_chains(bronze: DataFrame) -> DataFrame:
    """Return each job with the failed job it retries, its chain's root, and the number of jobs sharing that root."""
    resolved_retries = MAX_BROADCAST_HOPS(
        materialize(_find_parent_jobs(bronze), "parents")
    )
    retry_counts = resolved_retries.rows.groupBy("root").agg(
        count("*").alias("retries")
    )
    descendants = lookup_join(
        resolved_retries.rows, retry_counts, ["root"], "node", resolved_retries.count
    )
    chain_nodes = descendants.unionByName(
        retry_counts.withColumn("node", col("root")), allowMissingColumns=True
    )
    return bronze.join(chain_nodes, col(KEY) == col("node"), "left").select(
        KEY,
        col("parent").alias("parent_id"),
        coalesce("root", KEY).alias("root_id"),
        (zeroifnull("depth") + 1).alias("attempt_no"),
        (zeroifnull("retries") + 1).alias("family_size"),
    )


def _find_unresolved_jobs(gold: DataFrame) -> DataFrame:
    """Return the jobs flagged for reprocessing that have no successful retry within the retry window.

    Successes created in each job's window are counted as the difference of two running counts. This also
    handles an inconsistent row flagged as both successful and needing reprocessing, which must not count
    as its own retry.
    """
    created, updated = col(CREATED), col(UPDATED)
    deadline = updated + interval(RETRY_WINDOW)
    successes = gold.filter(SUCCESS).select(
        *REQUEST_MATCH_COLUMNS, KEY, created.alias("at"), lit(0).alias("side")
    )
    self_match_count = is_true(col(SUCCESS) & created.between(updated, deadline)).cast(
        "int"
    )
    bounds = stack(lit(2), updated, lit(-1), deadline, lit(1)).alias("at", "side")
    boundary_events = gold.filter(REPROCESS).select(
        *REQUEST_MATCH_COLUMNS,
        KEY,
        STATUS,
        UPDATED,
        self_match_count.alias("own"),
        bounds,
    )
    events = boundary_events.unionByName(successes.dropna(), allowMissingColumns=True)
    is_success = col("side") == 0
    running_counts = with_running_measures(
        events,
        REQUEST_MATCH_COLUMNS,
        ["at", "side", KEY],
        seen=sum_before(is_success.cast("int")),
    )
    return (
        running_counts.filter(~is_success)
        .groupBy(KEY, *REQUEST_MATCH_COLUMNS, STATUS, UPDATED, "own")
        .agg(expr("sum(side * seen)").alias("successes"))
        .filter("successes <= own")
        .select(KEY, WORKSPACE, STATUS, CONTACTS, UPDATED)
    )


def _find_parent_jobs(bronze: DataFrame) -> DataFrame:
    """Return ``(node, parent)`` edges linking each retry to the latest matching failed job created before it."""
    created, updated = col(CREATED), col(UPDATED)
    candidate_jobs = bronze.dropna(subset=[*REQUEST_MATCH_COLUMNS, CREATED])
    failure = struct(
        descending_time_key(updated), col(KEY).alias("key"), updated.alias("ended")
    )
    retry_window_start = greatest(updated, created + interval("1 microsecond"))
    failures = candidate_jobs.filter(
        reprocess_flag(col(STATUS)) & updated.isNotNull()
    ).select(
        *REQUEST_MATCH_COLUMNS,
        KEY,
        retry_window_start.alias("at"),
        failure.alias("failure"),
    )
    submissions = candidate_jobs.select(
        *REQUEST_MATCH_COLUMNS, KEY, created.alias("at")
    )
    events = failures.unionByName(submissions, allowMissingColumns=True)
    is_submission = col("failure").isNull()
    matched = with_running_measures(
        events,
        REQUEST_MATCH_COLUMNS,
        ["at", is_submission, KEY],
        latest=min_before(col("failure")),
    )
    in_retry_window = col("at") <= col("latest.ended") + interval(RETRY_WINDOW)
    return (
        matched.filter(is_submission & in_retry_window)
        .select(KEY, "latest.key")
        .toDF("node", "parent")
    )
