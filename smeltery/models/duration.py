"""Predict the duration of a newly submitted job.

Durations are modelled on a log scale because their errors are relative. Labels and residuals are clipped
so that outliers, such as a job with an incorrect creation year, do not distort either stage of the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log, percentile_approx

from smeltery.functions.jobs import COMPLETED
from smeltery.functions.numbers import clip
from smeltery.functions.times import MICROS_PER_MINUTE, micros_between
from smeltery.models import effects
from smeltery.schemas import CONTACTS, CREATED, STATUS, UPDATED

# Clipping bounds, in log minutes, for labels (about one week), residuals and predictions.
_MAX_LABEL = 9.2
_MAX_RESIDUAL = 1.5
_MAX_SCORE = 25.0

# Pseudo-count of zero-residual jobs, which shrinks each workspace's offset towards 0.
_PRIOR_JOBS = 1


def _workspace_offset(log_minutes: Column, score: Column) -> Column:
    return F.sum(clip(log_minutes - score, _MAX_RESIDUAL)) / (count("*") + _PRIOR_JOBS)


_LOG_MINUTES = effects.Target("gaussian", _workspace_offset)


def completed_jobs(bronze: DataFrame) -> DataFrame:
    """Return completed jobs with contacts and a positive duration, adding the duration as ``actual_minutes``."""
    created, updated = col(CREATED), col(UPDATED)
    completed = bronze.filter(
        (col(STATUS) == COMPLETED) & (col(CONTACTS) > 0) & (updated > created)
    )
    return completed.withColumn(
        "actual_minutes", micros_between(created, updated) / MICROS_PER_MINUTE
    )


def train(completed: DataFrame, folder: str) -> None:
    """Train on the output of ``completed_jobs`` and save the model to a new folder."""
    effects.train(
        completed, clip(log("actual_minutes"), _MAX_LABEL), _LOG_MINUTES, folder
    )


def predict(jobs: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_minutes`` using the model saved in ``folder``. Predictions are always positive and finite."""
    minutes = exp(clip(col(effects.SCORE), _MAX_SCORE))
    return (
        effects.score(jobs, folder)
        .withColumn("predicted_minutes", minutes)
        .drop(effects.SCORE)
    )


def quality(predictions: DataFrame) -> dict[str, float | None]:
    """Return the job count and the median error relative to the actual duration."""
    relative_error = F.abs(col("predicted_minutes") - col("actual_minutes")) / col(
        "actual_minutes"
    )
    median_error = percentile_approx(relative_error, 0.5).alias("median_relative_error")
    return predictions.agg(count("*").alias("jobs"), median_error).first().asDict()
