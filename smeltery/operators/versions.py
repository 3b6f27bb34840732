"""Batch upserts of job versions into Gold, equivalent to applying them sequentially in arrival order.

Applied sequentially, a version is inserted if its job is absent and updates the row only if its source timestamp
is strictly later. A null timestamp never replaces and is never replaced. Each job therefore has two candidates:
the first version, which is permanent if its timestamp is null, and the newest, with ties broken by earliest arrival.
Both are ``min`` aggregates, so they can be combined before a shuffle and across batches in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from smeltery.functions.times import epoch, micros_between
from smeltery.operators.arrivals import ARRIVAL, ARRIVAL_TYPE
from smeltery.operators.gold import derived_columns
from smeltery.operators.merge import (
    change_metadata_columns,
    incoming,
    is_new_key,
    join_on_key,
    stored,
)
from smeltery.schemas import CYCLE, GOLD, JOB_FIELDS, KEY, STAMP, UPDATED

FIRST, NEWEST = "first_version", "newest_version"

_FIELDS = {column: sql_type for column, sql_type in JOB_FIELDS.items() if column != KEY}
_JOB_TYPE = f"struct<{', '.join(f'{column}: {sql_type}' for column, sql_type in _FIELDS.items())}>"
_VERSION_TYPE = f"struct<age: bigint, arrival: {ARRIVAL_TYPE}, job: {_JOB_TYPE}>"

# Gold plus the candidate versions seen so far. Both are null in rows from another writer, which are
# treated as preceding every arrival; FIRST stays null when such a row is replaced.
TRACKED_GOLD = GOLD.plus(**{FIRST: _VERSION_TYPE, NEWEST: _VERSION_TYPE})


def select_candidate_versions(arrivals_df: DataFrame) -> DataFrame:
    """Return each job's first and newest versions. The first includes job fields only if its timestamp is null."""
    updated_at = col(UPDATED)
    job = struct(*_FIELDS)
    null_age = lit(None).cast("bigint")
    by_arrival = struct(
        null_age.alias("age"), ARRIVAL, when(updated_at.isNull(), job).alias("job")
    )
    by_recency = struct(
        micros_between(updated_at, epoch()).alias("age"), ARRIVAL, job.alias("job")
    )
    return arrivals_df.groupBy(KEY).agg(
        F.min(by_arrival).alias(FIRST),
        F.min(when(updated_at.isNotNull(), by_recency)).alias(NEWEST),
    )


def compute_version_changes(
    tracked_gold_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return the rows changed by the candidates, with derived columns and the selected version's cycle as ``STAMP``.

    A job field that is a top-level column of ``candidates_df`` overrides the value from the selected version.
    """
    first = when(
        is_new_key() | stored(FIRST).isNotNull(), least(stored(FIRST), incoming(FIRST))
    )
    newest = least(stored(NEWEST), incoming(NEWEST))
    from_other_writer = ~is_new_key() & stored(FIRST).isNull() & stored(NEWEST).isNull()
    candidates_unchanged = first.eqNullSafe(stored(FIRST)) & newest.eqNullSafe(
        stored(NEWEST)
    )
    is_newer = incoming(NEWEST)["job"][UPDATED] > stored(UPDATED)
    selected_version = when(col(FIRST)["job"].isNotNull(), col(FIRST)).otherwise(
        col(NEWEST)
    )
    override_cols = [
        incoming(field) for field in _FIELDS if field in candidates_df.columns
    ]
    version_cols = [
        f"winner.job.{field}" for field in _FIELDS if field not in candidates_df.columns
    ]
    return (
        join_on_key(candidates_df, tracked_gold_df, "left")
        .filter(when(from_other_writer, is_newer).otherwise(~candidates_unchanged))
        .select(
            incoming(KEY),
            *override_cols,
            first.alias(FIRST),
            newest.alias(NEWEST),
            *change_metadata_columns(),
        )
        .withColumn("winner", selected_version)
        .select("*", *version_cols, col("winner")[ARRIVAL][CYCLE].alias(STAMP))
        .withColumns(derived_columns(col))
        .drop("winner")
    )
