"""Backtest job models using a time-based train/test split."""

from __future__ import annotations

import json
import logging
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.functions.times import as_timestamp_ntz
from smeltery.schemas import CREATED
from smeltery.sources.files import publish_text, read_text

logger = logging.getLogger(__name__)


class JobModel(Protocol):
    """Interface implemented by the ``failure_risk`` and ``duration`` modules."""

    def train(self, jobs: DataFrame, model_dir: str, /) -> None:
        """Train on the jobs and save the model to a new directory."""

    def predict(self, jobs: DataFrame, model_dir: str, /) -> DataFrame:
        """Add the saved model's prediction to each job."""

    def quality(self, predictions: DataFrame, /) -> dict[str, float | None]:
        """Compute evaluation metrics by comparing predictions with actual outcomes."""


def backtest(
    model: JobModel, jobs: DataFrame, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on jobs created before ``cutoff`` and return predictions for those created at or after it.

    The model is saved to the new directory ``model_dir``, with its held-out metrics in ``quality.json``.
    """
    is_train = col(CREATED) < as_timestamp_ntz(cutoff)
    model.train(jobs.filter(is_train), model_dir)
    predictions = model.predict(jobs.filter(~is_train), model_dir)
    metrics = model.quality(predictions)
    publish_text(jobs.sparkSession, f"{model_dir}/quality.json", json.dumps(metrics))
    logger.info("held-out quality of %s: %s", model_dir, metrics)
    return predictions


def load_metrics(spark: SparkSession, model_dir: str) -> dict[str, float | None]:
    """Load the evaluation metrics that ``backtest`` saved in ``model_dir``."""
    return json.loads(read_text(spark, f"{model_dir}/quality.json"))
