"""Load arrivals into Bronze in insert-only (first-write-wins) or upsert (last-write-wins) mode."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from smeltery.functions.times import as_timestamp_ntz
from smeltery.functions.variants import to_json_text
from smeltery.operators.arrivals import ARRIVAL, ARRIVAL_TYPE
from smeltery.operators.merge import (
    first_per_key,
    incoming,
    kept,
    compute_upsert_changes,
    stored,
    overwrite_if,
)
from smeltery.schemas import (
    BRONZE,
    CONTACTS,
    CREATED,
    CYCLE,
    FIRST_LOADED,
    JOB_FIELDS,
    KEY,
    LAST_LOADED,
    NAME,
    PAYLOAD,
    PROMOTED,
    STATUS,
    TYPE,
    UPDATED,
    WORKSPACE,
)

# An upsert takes insert-only columns from a job's first arrival, and update columns from its last,
# even if those values are null or stale.
INSERT_ONLY_COLUMNS = (WORKSPACE, CREATED)
UPDATE_COLUMNS = (NAME, CONTACTS, TYPE, STATUS, UPDATED)

# A stream may read arrivals out of order, so each row it writes tracks its first and last arrival keys.
# These are null in rows from other writers, which are treated as older than every arrival.
FIRST_ARRIVAL = "first_arrival"
LAST_ARRIVAL = "last_arrival"
TRACKED_BRONZE = BRONZE.plus(
    **{FIRST_ARRIVAL: ARRIVAL_TYPE, LAST_ARRIVAL: ARRIVAL_TYPE}
)


def add_audit_columns(
    arrivals: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Add Bronze's audit columns to each arrival. ``load_time`` defaults to the arrival's cycle timestamp."""
    return arrivals.withColumns(_audit_columns(col(ARRIVAL), col(ARRIVAL), load_time))


def get_first_row_per_job(
    arrivals: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Return each job's first arrival as a Bronze row. Without a payload column, the job fields are used as JSON."""
    first_arrivals = first_per_key(arrivals, [KEY], [ARRIVAL])
    if PAYLOAD not in first_arrivals.columns:
        first_arrivals = first_arrivals.withColumn(
            PAYLOAD, to_json_text(struct(*JOB_FIELDS))
        )
    return add_audit_columns(first_arrivals, load_time).select(*TRACKED_BRONZE.columns)


def merge_arrivals_per_job(
    arrivals: DataFrame, load_time: datetime | None = None, **extra: Column
) -> DataFrame:
    """Return one Bronze row per job, as if its arrivals were upserted in order, plus the ``extra`` aggregates.

    Uses a single aggregation, so the arrivals of a hot key are partially aggregated before the shuffle.
    """
    aggregated = arrivals.groupBy(KEY).agg(
        F.min(struct(ARRIVAL, *INSERT_ONLY_COLUMNS)).alias("first"),
        F.max(struct(ARRIVAL, *UPDATE_COLUMNS)).alias("last"),
        *(aggregate.alias(name) for name, aggregate in extra.items()),
    )
    first, last = col("first"), col("last")
    return aggregated.withColumns(
        {
            **{column: first[column] for column in INSERT_ONLY_COLUMNS},
            **{column: last[column] for column in UPDATE_COLUMNS},
            PAYLOAD: lit(None).cast("string"),
            **_audit_columns(first[ARRIVAL], last[ARRIVAL], load_time),
        }
    ).select(*TRACKED_BRONZE.columns, *extra)


def insert_new(bronze: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the change set for an insert-only load: new jobs are inserted and existing jobs are ignored."""
    return compute_upsert_changes(bronze, rows, update_when=lit(False))


def upsert(bronze: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the change set for an upsert.

    Existing jobs retain their insert-only columns, payload, promoted flag and first load time.
    """
    preserved = kept(*INSERT_ONLY_COLUMNS, PAYLOAD, PROMOTED, FIRST_LOADED)
    return compute_upsert_changes(
        bronze, rows, update_when=lit(True), on_update=preserved
    )


def insert_new_in_any_order(tracked_bronze: DataFrame, rows: DataFrame) -> DataFrame:
    """Like ``insert_new``, but an earlier arrival processed out of order replaces the stored row."""
    return compute_upsert_changes(
        tracked_bronze,
        rows,
        update_when=incoming(FIRST_ARRIVAL) < stored(FIRST_ARRIVAL),
    )


def upsert_in_any_order(
    tracked_bronze: DataFrame, rows: DataFrame, **on_update: Column
) -> DataFrame:
    """Like ``upsert``, but the result does not depend on how arrivals are split into batches."""
    is_earlier = incoming(FIRST_ARRIVAL) < stored(FIRST_ARRIVAL)
    is_later = stored(LAST_ARRIVAL).isNull() | (
        incoming(LAST_ARRIVAL) > stored(LAST_ARRIVAL)
    )
    assignments = {
        **overwrite_if(is_earlier, *INSERT_ONLY_COLUMNS, FIRST_LOADED, FIRST_ARRIVAL),
        **overwrite_if(is_later, *UPDATE_COLUMNS, LAST_LOADED, LAST_ARRIVAL),
        **kept(PAYLOAD, PROMOTED),
        **on_update,
    }
    return compute_upsert_changes(
        tracked_bronze, rows, update_when=lit(True), on_update=assignments
    )


def mark_promoted(
    bronze: DataFrame, run_time: datetime, jobs: DataFrame | None = None
) -> DataFrame:
    """Flag Bronze rows as promoted and set their last load time to ``run_time``.

    Flags all rows by default, or only those whose key is in ``jobs``. Keys in ``jobs`` must be unique.
    """
    updates = {PROMOTED: lit(True), LAST_LOADED: as_timestamp_ntz(run_time)}
    if jobs is None:
        return bronze.withColumns(updates)
    return (
        bronze.join(jobs.select(KEY, lit(True).alias("listed")), KEY, "left")
        .withColumns(
            {
                name: when(col("listed"), value).otherwise(col(name))
                for name, value in updates.items()
            }
        )
        .drop("listed")
    )


def _audit_columns(
    first_arrival: Column, last_arrival: Column, load_time: datetime | None
) -> dict[str, Column]:
    return {
        PROMOTED: lit(False),
        FIRST_LOADED: (
            as_timestamp_ntz(load_time) if load_time else first_arrival[CYCLE]
        ),
        LAST_LOADED: as_timestamp_ntz(load_time) if load_time else last_arrival[CYCLE],
        FIRST_ARRIVAL: first_arrival,
        LAST_ARRIVAL: last_arrival,
    }
