"""Queries that train models on earlier jobs and evaluate them on later ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.models import duration, failure_risk, segments, volume
from smeltery.models.backtest import backtest
from smeltery.plans.steps import publish
from smeltery.queries.inputs import read, create_scratch_warehouse
from smeltery.schemas import BRONZE, KEY
from smeltery.session import create_scratch_folder

HELD_OUT_FROM = datetime(2025, 3, 10)
FORECAST_WEEK = datetime(2025, 3, 24)


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted failure probability and actual outcome for each held-out job."""
    jobs_df = failure_risk.finished_jobs(read(spark, data_dir, BRONZE))
    predictions_df = backtest(
        failure_risk,
        jobs_df,
        HELD_OUT_FROM,
        create_scratch_folder(spark, "failure-risk"),
    )
    return predictions_df.select(KEY, "failed", "failure_probability")


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration for each held-out job."""
    jobs_df = duration.completed_jobs(read(spark, data_dir, BRONZE))
    predictions_df = backtest(
        duration, jobs_df, HELD_OUT_FROM, create_scratch_folder(spark, "duration")
    )
    return predictions_df.select(KEY, "actual_minutes", "predicted_minutes")


def workspace_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment workspaces by job size, contact type and failure rate."""
    segments_df = segments.workspace_segments(read(spark, data_dir, BRONZE))
    publish(
        create_scratch_warehouse(spark, data_dir),
        "segment_summary",
        segments.summarize_segments(segments_df),
    )
    return segments_df


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly submission counts for one week."""
    return volume.forecast_hourly_volume(read(spark, data_dir, BRONZE), FORECAST_WEEK)
