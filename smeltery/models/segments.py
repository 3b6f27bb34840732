"""Cluster workspaces into segments by typical job size, contact type and failure rate."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from smeltery.functions.jobs import FAILED
from smeltery.schemas import CONTACTS, STATUS, TYPE, WORKSPACE
from smeltery.session import run_concurrently, materialize

FEATURE_COLUMNS = ("mean_log_contacts", "company_share", "failure_share")
MIN_JOBS = 5

# K-means can converge to a poor local optimum, so keep the best of several seeded runs.
NUM_INITIALIZATIONS = 3

# Safety limit only: each run stops once its centroids converge.
_MAX_ITERATIONS = 300

# Floating-point rounding error depends on the order and number of terms in a sum. Logarithms are averaged
# as decimals instead, so that workspaces with the same job size distribution get identical feature values.
_LOG_DECIMAL_TYPE = "decimal(15,13)"
_SPREAD_EPSILON = 1e-12


def build_workspace_profiles(bronze: DataFrame) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for each workspace that has at least ``MIN_JOBS`` jobs with contacts."""
    job_count = count("*")
    return (
        bronze.filter(col(CONTACTS) > 0)
        .groupBy(WORKSPACE)
        .agg(
            job_count.alias("jobs"),
            avg(log(CONTACTS).cast(_LOG_DECIMAL_TYPE))
            .cast("double")
            .alias("mean_log_contacts"),
            (count_if(col(TYPE) == "COMPANY") / job_count).alias("company_share"),
            (count_if(col(STATUS) == FAILED) / job_count).alias("failure_share"),
        )
        .filter(col("jobs") >= MIN_JOBS)
    )


def workspace_segments(bronze: DataFrame, segments: int = 4) -> DataFrame:
    """Return workspace profiles with a ``segment`` assigned by k-means on their standardised features."""
    profiles = materialize(build_workspace_profiles(bronze), "profiles").rows
    stats = profiles.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in FEATURE_COLUMNS)
    ).first()
    standardised = [
        (col(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
        if stddev is not None and stddev > _SPREAD_EPSILON
    ]
    if not standardised:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(array(*standardised)))
    estimators = [
        KMeans(k=segments, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="segment")
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        bronze.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return the workspace count and mean feature values for each segment."""
    means = [avg(feature).alias(feature) for feature in FEATURE_COLUMNS]
    return segmented.groupBy("segment").agg(count("*").alias("workspaces"), *means)
