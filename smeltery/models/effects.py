"""A generalised linear model over job features, plus one learned offset per workspace.

The features are coarse, so jobs are pre-aggregated into a few thousand weighted groups for MLlib to fit.
A second pass estimates each workspace's offset from that model, shrunk towards 0 for workspaces with few
jobs. Training therefore scans the jobs twice regardless of data size, and the offsets are stored as a table.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    greatest,
    least,
    lit,
    log,
    sin,
    when,
    zeroifnull,
)

from smeltery.operators.skew import lookup_join
from smeltery.schemas import CONTACTS, CREATED, KEY, TYPE, WORKSPACE
from smeltery.session import materialize
from smeltery.sources import files

SCORE = "score"

# Log job size is modelled as a linear spline with these knots, and capped so a mistyped count cannot dominate.
_MAX_LOG_SIZE = 10.0
_SIZE_KNOTS = (4.0, 6.0)
_SIZE_STEP = 0.25

_RIDGE = 1e-4

# Safety limit only: the fit normally converges within a few iterations.
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Target:
    """Configuration for a model's prediction target.

    ``family`` is the GLM distribution family. ``offset`` builds the aggregate expression that computes a
    workspace's offset from its jobs' labels and feature-only scores.
    """

    family: str
    offset: Callable[[Column, Column], Column]


def train(jobs: DataFrame, label: Column, target: Target, folder: str) -> None:
    """Fit the model to ``jobs`` and save it to a new folder."""
    weights = _fit_feature_weights(jobs, label, target)
    scored = jobs.withColumn(SCORE, _linear_score(weights))
    offsets = scored.groupBy(WORKSPACE).agg(
        target.offset(label, col(SCORE)).alias("offset")
    )
    model = {
        "weights": weights,
        "workspaces": files.write_parquet(offsets, f"{folder}/offsets").count,
    }
    files.publish_text(jobs.sparkSession, f"{folder}/model.json", json.dumps(model))


def score(jobs: DataFrame, folder: str) -> DataFrame:
    """Add a saved model's linear predictor as ``SCORE``, using only features available at submission time."""
    spark = jobs.sparkSession
    model = json.loads(files.read_text(spark, f"{folder}/model.json"))
    offsets = spark.read.schema(f"{WORKSPACE} string, offset double").parquet(
        f"{folder}/offsets"
    )
    joined = lookup_join(jobs, offsets, [WORKSPACE], KEY, model["workspaces"], "left")
    return joined.withColumn(
        SCORE, _linear_score(model["weights"]) + zeroifnull("offset")
    ).drop("offset")


def _log_size() -> Column:
    """Return the capped log of the contact count, or null for a job without contacts."""
    return when(col(CONTACTS) > 0, least(log(CONTACTS), lit(_MAX_LOG_SIZE)))


def _build_features(
    log_size: Column, is_company: Column, hour: Column
) -> dict[str, Column]:
    angle = hour * (2 * math.pi / 24)
    features = {"no_size": log_size.isNull(), "size": log_size, "company": is_company}
    features |= {
        f"size_above_{knot:g}": greatest(log_size - knot, lit(0))
        for knot in _SIZE_KNOTS
    }
    for harmonic in (1, 2):
        features |= {
            f"hour_sin_{harmonic}": sin(angle * harmonic),
            f"hour_cos_{harmonic}": cos(angle * harmonic),
        }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def _linear_score(weights: dict[str, float]) -> Column:
    features = _build_features(_log_size(), col(TYPE) == "COMPANY", F.hour(CREATED)) | {
        "intercept": lit(1.0)
    }
    return sum((features[name] * weight for name, weight in weights.items()), lit(0.0))


def _fit_feature_weights(
    jobs: DataFrame, label: Column, target: Target
) -> dict[str, float]:
    features = _build_features(col("log_size"), col("is_company"), col("hour"))
    aggregated = materialize(
        jobs.groupBy(
            (F.round(_log_size() / _SIZE_STEP) * _SIZE_STEP).alias("log_size"),
            (col(TYPE) == "COMPANY").alias("is_company"),
            F.hour(CREATED).alias("hour"),
        )
        .agg(avg(label).alias("label"), count("*").alias("jobs"))
        .select("label", "jobs", array(*features.values()).alias("features")),
        "cells",
    )
    if not aggregated.count:
        return {}
    regression = GeneralizedLinearRegression(
        family=target.family, weightCol="jobs", regParam=_RIDGE, maxIter=_MAX_ITERATIONS
    )
    model = regression.fit(
        aggregated.rows.withColumn("features", array_to_vector("features"))
    )
    return {
        "intercept": model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }
