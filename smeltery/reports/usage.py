"""Workspace usage reports: trends, monthly usage, retention, sessions and concurrency.

Jobs are pre-aggregated by day, week, month or half hour before any window function, so window partition
size is bounded by the time range rather than by a workspace's job count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    lag,
    max_by,
    struct,
    trunc,
    unix_date,
    when,
)

from smeltery.functions.jobs import (
    CANCELED,
    COMPLETED,
    FAILED,
    GOLD_STATUSES,
    PROCESSING,
)
from smeltery.functions.numbers import is_true, percentage, sum_or_zero
from smeltery.functions.times import (
    day_of,
    epoch,
    floor_time,
    interval,
    descending_time_key,
    seconds_between,
)
from smeltery.operators.ordered import sum_before, with_running_measures
from smeltery.operators.totals import mean_minutes, total_contacts, totals_by
from smeltery.schemas import CONTACTS, CREATED, STATUS, SUCCESS, UPDATED, WORKSPACE

TREND_DAYS = 7
SESSION_GAP_MINUTES = 30


def daily_kpi_trend(gold: DataFrame) -> DataFrame:
    """Compute KPIs per workspace and creation day, with the trailing week's job count and success rate."""
    trailing_window = (
        Window.partitionBy(WORKSPACE)
        .orderBy(unix_date("created_day"))
        .rangeBetween(1 - TREND_DAYS, 0)
    )
    trailing_jobs = F.sum("jobs").over(trailing_window)
    trailing_successes = F.sum("successes").over(trailing_window)
    return totals_by(
        _filter_dated_jobs(gold), [WORKSPACE, day_of(CREATED).alias("created_day")]
    ).select(
        WORKSPACE,
        "created_day",
        "jobs",
        col("successes").alias("jobs_sucesso"),
        total_contacts(),
        mean_minutes(),
        trailing_jobs.alias("jobs_7d"),
        percentage(trailing_successes, trailing_jobs).alias("taxa_sucesso_7d"),
    )


def workspace_monthly_usage(gold: DataFrame) -> DataFrame:
    """Compute each workspace's monthly job counts by status, and contacts delivered with month-over-month change."""
    status, contacts = col(STATUS), col(CONTACTS)
    reported_statuses = [
        GOLD_STATUSES[source] for source in (COMPLETED, FAILED, CANCELED, PROCESSING)
    ]
    monthly_totals = (
        _filter_dated_jobs(gold)
        .groupBy(WORKSPACE, trunc(day_of(CREATED), "month").alias("month_start"))
        .agg(
            *(
                count_if(status == label).alias(label.lower())
                for label in reported_statuses
            ),
            count_if(~is_true(status.isin(reported_statuses))).alias("outros"),
            sum_or_zero(when(col(SUCCESS) & (contacts > 0), contacts)).alias(
                "contacts_delivered"
            ),
        )
    )
    month_window = Window.partitionBy(WORKSPACE).orderBy("month_start")
    is_consecutive_month = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    contacts_change = col("contacts_delivered") - lag("contacts_delivered").over(
        month_window
    )
    return monthly_totals.withColumn(
        "contacts_change", when(is_consecutive_month, contacts_change)
    )


def workspace_retention(gold: DataFrame) -> DataFrame:
    """Compute weekly retention: how many workspaces created jobs each week, in cohorts by the week of their first job."""
    active_weeks = (
        _filter_dated_jobs(gold)
        .select(WORKSPACE, trunc(day_of(CREATED), "week").alias("week"))
        .distinct()
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    # Every workspace is active in its first week, so the maximum weekly count equals the cohort size.
    cohort_size = F.max("active_workspaces").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(WORKSPACE))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_workspaces"))
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention_pct", percentage(col("active_workspaces"), col("cohort_size"))
        )
    )


def submission_sessions(gold: DataFrame) -> DataFrame:
    """Sessionize each workspace's submissions, splitting on inactivity gaps longer than ``SESSION_GAP_MINUTES``.

    Jobs within one time slot of that length always share a session, so slots are merged rather than jobs.
    """
    slots = (
        _filter_dated_jobs(gold)
        .groupBy(WORKSPACE, floor_time(col(CREATED), SESSION_GAP_MINUTES).alias("slot"))
        .agg(
            F.min(CREATED).alias("first"),
            F.max(CREATED).alias("last"),
            count("*").alias("jobs"),
            count_if(SUCCESS).alias("successes"),
            sum_or_zero(CONTACTS).alias("contacts"),
        )
    )
    slot_window = Window.partitionBy(WORKSPACE).orderBy("slot")
    is_same_session = col("first") <= lag("last").over(slot_window) + interval(
        f"{SESSION_GAP_MINUTES} minutes"
    )
    return (
        slots.withColumn("opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(slot_window))
        .groupBy(WORKSPACE, "session_no")
        .agg(
            F.min("first").alias("first_created"),
            F.max("last").alias("last_created"),
            F.sum("jobs").alias("jobs"),
            F.sum("successes").alias("jobs_sucesso"),
            F.sum("contacts").alias(CONTACTS),
        )
    )


def peak_concurrency(gold: DataFrame) -> DataFrame:
    """Compute each workspace's peak job concurrency, when it was first reached, and total busy time.

    A job runs from its creation (inclusive) to its last update (exclusive). A workspace is busy while at
    least one job is running.
    """
    events = gold.filter(col(CREATED) < col(UPDATED)).selectExpr(
        WORKSPACE, f"stack(2, {CREATED}, 1, {UPDATED}, -1) AS (at, step)"
    )
    event_time = col("at")
    delta = col("step")
    active_before = col("before")
    net_changes = events.groupBy(WORKSPACE, event_time).agg(
        F.sum(delta).alias("step"), count_if(delta > 0).alias("starts")
    )
    running_counts = with_running_measures(
        net_changes, [WORKSPACE], [event_time], sample=events, before=sum_before(delta)
    )
    active_after = active_before + delta
    # Busy time is the sum of the busy intervals' end times minus the sum of their start times.
    epoch_seconds = seconds_between(epoch(), event_time)
    signed_seconds = when(active_before == 0, -epoch_seconds).when(
        active_after == 0, epoch_seconds
    )
    return running_counts.groupBy(WORKSPACE).agg(
        F.sum("starts").alias("jobs"),
        F.max(active_after).alias("peak_jobs"),
        max_by(event_time, struct(active_after, descending_time_key(event_time))).alias(
            "peak_at"
        ),
        F.sum(signed_seconds).cast("decimal(20,6)").alias("busy_seconds"),
    )


def _filter_dated_jobs(gold: DataFrame) -> DataFrame:
    return gold.filter(col(CREATED).isNotNull())
