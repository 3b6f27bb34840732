"""Analytics queries on job history and workspace activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.steps import publish
from smeltery.queries.inputs import read, create_scratch_warehouse
from smeltery.reports import (
    durations,
    history,
    resubmissions,
    sketches,
    usage,
    workspaces,
)
from smeltery.schemas import BRONZE, DELIVERIES, GOLD


def job_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each job's status history, with one validity interval per continuous period in a status."""
    status_history_df = history.job_status_history(read(spark, data_dir, DELIVERIES))
    return publish(
        create_scratch_warehouse(spark, data_dir),
        "job_status_history",
        status_history_df,
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize job status transitions and the time spent in the preceding status."""
    return history.status_transitions(read(spark, data_dir, DELIVERIES))


def status_as_of_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status distribution at the end of each day."""
    return history.status_as_of_daily(read(spark, data_dir, DELIVERIES))


def workspace_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the workspace dimension: every historical name, with the current one flagged."""
    name_history_df = workspaces.workspace_name_history(read(spark, data_dir, BRONZE))
    return publish(
        create_scratch_warehouse(spark, data_dir), "workspace_names", name_history_df
    )


def workspace_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group workspaces that are linked by jobs that moved between them."""
    deliveries_df = read(spark, data_dir, DELIVERIES)
    bronze_df = read(spark, data_dir, BRONZE)
    return workspaces.workspace_identity_groups(deliveries_df, bronze_df)


def reprocessing_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workspace's queue of failed jobs that have no successful retry yet."""
    return resubmissions.reprocessing_queue(read(spark, data_dir, GOLD))


def resubmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each job to the failed job it retries and to the first attempt in its chain."""
    return resubmissions.resubmission_chains(read(spark, data_dir, BRONZE))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrent job count and busy time per workspace."""
    return usage.peak_concurrency(read(spark, data_dir, GOLD))


def submission_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each workspace's job submissions."""
    return usage.submission_sessions(read(spark, data_dir, GOLD))


def daily_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling seven-day KPIs per workspace."""
    return usage.daily_kpi_trend(read(spark, data_dir, GOLD))


def workspace_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly usage per workspace."""
    return usage.workspace_monthly_usage(read(spark, data_dir, GOLD))


def workspace_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cohort retention, grouping workspaces by the week of their first job."""
    return usage.workspace_retention(read(spark, data_dir, GOLD))


def slowest_jobs_per_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three longest-running jobs per workspace."""
    return durations.slowest_jobs_per_workspace(read(spark, data_dir, GOLD))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and tail percentiles of job duration per type and size band."""
    return durations.duration_percentiles(read(spark, data_dir, GOLD))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful jobs that ran far longer than comparable jobs."""
    return durations.duration_outliers(read(spark, data_dir, GOLD))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of jobs, stratified by status and size band."""
    return durations.review_sample(read(spark, data_dir, GOLD))


def approx_distinct_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct job and workspace counts from stored daily sketches."""
    sketches_df = sketches.daily_sketches(read(spark, data_dir, DELIVERIES))
    return sketches.distinct_by_day(
        publish(
            create_scratch_warehouse(spark, data_dir), "daily_sketches", sketches_df
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of job duration per workspace."""
    return sketches.approx_duration_quantiles(read(spark, data_dir, GOLD))


def approx_heavy_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's heavy-hitter workspaces by approximate delivery count."""
    return sketches.approx_heavy_workspaces(read(spark, data_dir, DELIVERIES))
