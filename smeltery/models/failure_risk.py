"""Predict the probability that a newly submitted job will fail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    log,
    try_divide,
    zeroifnull,
)

from smeltery.functions.jobs import COMPLETED, FAILED
from smeltery.functions.numbers import clip
from smeltery.models import effects
from smeltery.schemas import CREATED, STATUS

# Pseudo-count of jobs that smooths each workspace's failure rate towards its expected rate.
_PRIOR_JOBS = 5

# Scores are clipped to this bound so that no probability is exactly 0 or 1.
_MAX_SCORE = 20.0

# Probabilities that are equal when rounded to this many decimal places count as ties in the ROC AUC.
_ROC_PLACES = 4


def _probability(score: Column) -> Column:
    return 1 / (1 + exp(-clip(score, _MAX_SCORE)))


def _workspace_offset(failed: Column, score: Column) -> Column:
    """Return the log odds ratio between a workspace's smoothed and expected failure rates."""
    expected_rate = avg(_probability(score))
    smoothed_rate = (F.sum(failed) + _PRIOR_JOBS * expected_rate) / (
        count("*") + _PRIOR_JOBS
    )
    return log(smoothed_rate / (1 - smoothed_rate)) - log(
        expected_rate / (1 - expected_rate)
    )


_FAILURE = effects.Target("binomial", _workspace_offset)


def finished_jobs(bronze: DataFrame) -> DataFrame:
    """Return completed or failed jobs that have a creation time, adding the label column ``failed``."""
    finished = bronze.filter(
        col(STATUS).isin(COMPLETED, FAILED) & col(CREATED).isNotNull()
    )
    return finished.withColumn("failed", col(STATUS) == FAILED)


def train(finished: DataFrame, folder: str) -> None:
    """Train on the output of ``finished_jobs`` and save the model to a new folder."""
    effects.train(finished, col("failed").cast("double"), _FAILURE, folder)


def predict(jobs: DataFrame, folder: str) -> DataFrame:
    """Add ``failure_probability`` using the model saved in ``folder``."""
    scored = effects.score(jobs, folder)
    return scored.withColumn(
        "failure_probability", _probability(col(effects.SCORE))
    ).drop(effects.SCORE)


def quality(predictions: DataFrame) -> dict[str, float | None]:
    """Return the job count, ROC AUC, mean predicted probability and observed failure rate."""
    bins = predictions.groupBy(
        F.round("failure_probability", _ROC_PLACES).alias("probability")
    ).agg(
        count_if("failed").alias("failures"),
        count_if(~col("failed")).alias("completions"),
    )
    failures = col("failures")
    completions = col("completions")
    completions_below = (
        F.sum(completions).over(Window.orderBy("probability")) - completions / 2
    )
    job_count = F.sum(failures + completions)
    mean_completions_below = try_divide(
        F.sum(failures * col("outranked")), F.sum(failures)
    )
    summary = bins.withColumn("outranked", completions_below).agg(
        zeroifnull(job_count).alias("jobs"),
        try_divide(mean_completions_below, F.sum(completions)).alias("area_under_roc"),
        (F.sum(col("probability") * (failures + completions)) / job_count).alias(
            "mean_probability"
        ),
        (F.sum(failures) / job_count).alias("failed_share"),
    )
    return summary.first().asDict()
