"""Workspace name history and identity resolution, derived from jobs because there is no workspace table."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    min_by,
    pandas_udf,
    struct,
    trim,
)

from smeltery.functions.times import descending_time_key
from smeltery.operators.arrivals import is_valid_delivery
from smeltery.operators.graphs import connected_components
from smeltery.operators.skew import can_broadcast, lookup_join
from smeltery.schemas import KEY, NAME, UPDATED, WORKSPACE
from smeltery.session import materialize


def normalize_name(name: Column) -> Column:
    """Trim, lowercase and NFC-normalize a name. Uses a pandas UDF because Spark lacks Unicode normalization."""

    @pandas_udf("string")
    def lowercase_and_normalize(names: pd.Series) -> pd.Series:
        return names.str.lower().str.normalize("NFC")

    return lowercase_and_normalize(trim(name))


def workspace_name_history(bronze: DataFrame) -> DataFrame:
    """Return each workspace's names, deduplicated by normalized form, with the latest flagged as current.

    Jobs are pre-aggregated by workspace and raw name, so only distinct variants reach the pandas UDF.
    """
    name_variants = (
        bronze.where((trim(NAME) != "") & col(UPDATED).isNotNull())
        .groupBy(WORKSPACE, NAME)
        .agg(
            count("*").alias("jobs"),
            F.min(UPDATED).alias("first"),
            F.max(UPDATED).alias("last"),
        )
    )
    names = materialize(
        name_variants.withColumn("name_key", normalize_name(col(NAME)))
        .groupBy(WORKSPACE, "name_key")
        .agg(
            min_by(NAME, struct(-col("jobs"), NAME)).alias("display_name"),
            F.sum("jobs").alias("jobs"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        ),
        "names",
    )
    latest_name_key = min_by(
        "name_key", struct(descending_time_key(col("last_seen")), "name_key")
    )
    current_names = names.rows.groupBy(WORKSPACE).agg(latest_name_key.alias("current"))
    history = lookup_join(
        names.rows, current_names, [WORKSPACE], "name_key", names.count
    )
    return history.withColumn("is_current", col("name_key") == col("current")).drop(
        "current"
    )


def workspace_identity_groups(deliveries: DataFrame, bronze: DataFrame) -> DataFrame:
    """Group workspaces that are linked, directly or transitively, by jobs that moved between them.

    Each job links its other workspaces to its minimum workspace id, connecting them without generating all pairs.
    """
    job_workspaces = (
        deliveries.select(KEY, WORKSPACE)
        .unionByName(bronze.select(KEY, WORKSPACE))
        .where(is_valid_delivery())
    )
    min_workspace = F.min(WORKSPACE)
    has_moved = F.min(WORKSPACE) != F.max(WORKSPACE)
    job_summary = materialize(
        job_workspaces.groupBy(KEY).agg(
            min_workspace.alias("home"), has_moved.alias("moved")
        ),
        "homes",
        moved=count_if("moved"),
    )
    moved_job_count = job_summary.metrics["moved"]
    # Duplicate pairs are harmless in a broadcast join, but in a shuffle they cause skew that salting cannot fix.
    join_input = (
        job_workspaces if can_broadcast(moved_job_count) else job_workspaces.distinct()
    )
    edges = lookup_join(
        join_input, job_summary.rows.where("moved"), [KEY], WORKSPACE, moved_job_count
    )
    components = connected_components(
        edges.select(WORKSPACE, "home").toDF("a", "b")
    ).toDF(WORKSPACE, "root")

    # Every workspace is some job's minimum or is linked to a smaller id. Each job is counted under its minimum.
    members = materialize(
        job_summary.rows.groupBy(col("home").alias(WORKSPACE))
        .count()
        .unionByName(components, allowMissingColumns=True)
        .groupBy(WORKSPACE)
        .agg(
            coalesce(F.min("root"), WORKSPACE).alias("group_id"),
            F.sum("count").alias("jobs"),
        ),
        "members",
    )
    group_totals = members.rows.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("jobs").alias("group_jobs")
    )
    return lookup_join(
        members.rows.drop("jobs"), group_totals, ["group_id"], WORKSPACE, members.count
    )
