"""Streams that monitor deliveries: deduplicated job versions, failure rate alerts and stalled jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.jobs import CANCELED, COMPLETED, FAILED, PROCESSING
from smeltery.functions.numbers import percentage
from smeltery.functions.times import interval
from smeltery.operators.arrivals import is_valid_delivery
from smeltery.operators.merge import apply_changes
from smeltery.operators.skew import lookup_join
from smeltery.plans.steps import append_new_rows
from smeltery.schemas import (
    CYCLE,
    DELIVERIES,
    JOB_FIELDS,
    KEY,
    STATUS,
    UPDATED,
    WORKSPACE,
    Table,
)
from smeltery.session import meanwhile
from smeltery.sources.files import WriteResult
from smeltery.sources.warehouse import Transaction, Warehouse
from smeltery.streaming.runner import (
    EVERY_CYCLE,
    MicroBatch,
    Schedule,
    start_file_stream,
)

TERMINAL_STATUSES = (COMPLETED, FAILED, CANCELED)

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"
MIN_OUTCOMES_FOR_ALERT = 10
ALERT_FAILURE_SHARE = 0.5

STALLED_AFTER = "6 hours"

JOB_VERSIONS = Table("job_versions", JOB_FIELDS)

FAILURE_WINDOWS = Table(
    "failure_windows",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "finished": "bigint",
        "failed": "bigint",
        "failure_pct": "decimal(5,2)",
        "alert": "boolean",
    },
)

_PROGRESS_COLUMNS = {
    KEY: "string",
    "started_at": "timestamp_ntz",
    "deadline": "timestamp_ntz",
    "finished_at": "timestamp_ntz",
}
STALLED_JOBS = Table("stalled_jobs", _PROGRESS_COLUMNS)

# Started jobs with no outcome by their deadline. Other jobs are only re-evaluated when they get a new milestone.
OPEN_JOBS = Table("open_jobs", _PROGRESS_COLUMNS, key=(KEY,))

# A milestone is a timestamp at which a job was reported with a running or terminal status.
_MILESTONES = Table(
    "job_milestones",
    {KEY: "string", "running_at": "timestamp_ntz", "ended_at": "timestamp_ntz"},
)
_SEEN_OUTCOMES = Table(
    "seen_outcomes", {column: JOB_FIELDS[column] for column in (KEY, STATUS, UPDATED)}
)


def start_distinct_versions(
    warehouse: Warehouse, deliveries_folder: str, schedule: Schedule = EVERY_CYCLE
) -> StreamingQuery:
    """Append each job version to ``JOB_VERSIONS`` exactly once, even with duplicate or late deliveries."""

    def process_batch(batch: MicroBatch) -> int:
        return append_new_rows(
            batch.update, JOB_VERSIONS, batch.rows.filter(is_valid_delivery()), KEY
        ).count

    return start_file_stream(
        warehouse,
        "distinct_versions",
        DELIVERIES,
        deliveries_folder,
        process_batch,
        schedule,
    )


def start_failure_alerts(
    warehouse: Warehouse, deliveries_folder: str, schedule: Schedule = EVERY_CYCLE
) -> StreamingQuery:
    """Maintain the failure rate over sliding event-time windows in ``FAILURE_WINDOWS``.

    Outcomes are deduplicated across batches, and late-arriving outcomes still update their windows.
    """

    def process_batch(batch: MicroBatch) -> None:
        outcomes = batch.rows.filter(col(STATUS).isin(*TERMINAL_STATUSES)).dropna(
            subset=[KEY, UPDATED]
        )
        new_outcomes = append_new_rows(batch.update, _SEEN_OUTCOMES, outcomes, KEY).rows
        batch.update.replace(
            FAILURE_WINDOWS,
            _add_to_windows(batch.update.read(FAILURE_WINDOWS), new_outcomes),
        )

    source_table = DELIVERIES.only(KEY, STATUS, UPDATED)
    return start_file_stream(
        warehouse,
        "failure_alerts",
        source_table,
        deliveries_folder,
        process_batch,
        schedule,
    )


def start_stall_alerts(
    warehouse: Warehouse, deliveries_folder: str, schedule: Schedule = EVERY_CYCLE
) -> StreamingQuery:
    """Maintain ``STALLED_JOBS``, the jobs that reported no outcome within ``STALLED_AFTER`` of starting.

    Deadlines are compared with the latest cycle seen, so a job can become overdue without any new events.
    A late-arriving outcome whose event time meets the deadline clears the alert.
    """

    def process_batch(batch: MicroBatch) -> int:
        txn = batch.update
        deadline = col("deadline")
        finished_at = col("finished_at")
        with meanwhile(
            txn.spark, lambda: _advance_clock(txn, batch.rows)
        ) as clock_future:
            new_milestones = append_new_rows(
                txn, _MILESTONES, _extract_milestones(batch.rows), KEY
            )
            tracked_jobs = apply_changes(
                txn.read(OPEN_JOBS), _compute_job_progress(txn, new_milestones)
            )
            open_jobs = txn.replace(
                OPEN_JOBS,
                tracked_jobs.filter(finished_at.isNull() | (finished_at > deadline)),
            )
        return txn.replace(
            STALLED_JOBS, open_jobs.rows.filter(deadline < clock_future.result())
        ).count

    source_table = DELIVERIES.only(CYCLE, KEY, WORKSPACE, STATUS, UPDATED)
    return start_file_stream(
        warehouse,
        "stall_alerts",
        source_table,
        deliveries_folder,
        process_batch,
        schedule,
    )


def _add_to_windows(windows: DataFrame, outcomes: DataFrame) -> DataFrame:
    increments = outcomes.select(
        window(UPDATED, WINDOW_LENGTH, WINDOW_SLIDE), STATUS
    ).select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        lit(1).alias("finished"),
        (col(STATUS) == FAILED).cast("int").alias("failed"),
    )
    finished = F.sum("finished")
    failed = F.sum("failed")
    return (
        increments.unionByName(windows.select(increments.columns))
        .groupBy("window_start", "window_end")
        .agg(
            finished.alias("finished"),
            failed.alias("failed"),
            percentage(failed, finished).alias("failure_pct"),
            (
                (finished >= MIN_OUTCOMES_FOR_ALERT)
                & (failed >= finished * ALERT_FAILURE_SHARE)
            ).alias("alert"),
        )
    )


def _extract_milestones(deliveries: DataFrame) -> DataFrame:
    """Return each job's earliest running timestamp and all of its distinct end timestamps.

    All end timestamps are kept because late data can move a job's start time before any of them.
    """
    updated_at = col(UPDATED)
    is_running = col(STATUS) == PROCESSING
    return (
        deliveries.filter(
            is_valid_delivery()
            & updated_at.isNotNull()
            & col(STATUS).isin(PROCESSING, *TERMINAL_STATUSES)
        )
        .groupBy(KEY, when(~is_running, updated_at).alias("ended_at"))
        .agg(F.min(when(is_running, updated_at)).alias("running_at"))
    )


def _compute_job_progress(txn: Transaction, new_milestones: WriteResult) -> DataFrame:
    """For each started job with a new milestone, return its earliest start, first end at or after it, and deadline."""
    job_keys = new_milestones.rows.select(KEY)
    ended_at = col("ended_at")
    milestones = txn.read_matching(_MILESTONES, job_keys, new_milestones.count)
    start_times = (
        milestones.filter(ended_at.isNull())
        .groupBy(KEY)
        .agg(F.min("running_at").alias("started_at"))
        .join(job_keys.distinct(), KEY, "left_semi")
    )
    return (
        lookup_join(milestones, start_times, [KEY], "ended_at", new_milestones.count)
        .groupBy(KEY, "started_at")
        .agg(F.min(when(ended_at >= col("started_at"), ended_at)).alias("finished_at"))
        .withColumn("deadline", col("started_at") + interval(STALLED_AFTER))
    )


def _advance_clock(txn: Transaction, deliveries: DataFrame) -> Column:
    """Store and return the latest cycle timestamp across this batch and all previous ones."""
    previous_cycle = lit(txn.notes.get("stall_clock")).cast("timestamp_ntz")
    latest_cycle = deliveries.agg(
        greatest(F.max(CYCLE), previous_cycle).cast("string")
    ).first()[0]
    txn.note("stall_clock", latest_cycle)
    return lit(latest_cycle).cast("timestamp_ntz")
