"""Job status history, reconstructed from deliveries because Bronze overwrites earlier statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    sequence,
    struct,
    zeroifnull,
)

from smeltery.functions.numbers import safe_mean, percentage
from smeltery.functions.times import day_of, seconds_between
from smeltery.operators.arrivals import ARRIVAL, deliveries_to_arrivals
from smeltery.operators.ordered import Ordering, count_before, next_row, previous_row
from smeltery.schemas import CONTACTS, CYCLE, KEY, STATUS, UPDATED
from smeltery.session import materialize


def job_status_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per job and period of unchanged status, in source time."""
    return _build_status_periods(deliveries).select(
        KEY,
        (col("earlier_spells") + 1).cast("int").alias("spell_no"),
        STATUS,
        col(UPDATED).alias("valid_from"),
        col("next")[UPDATED].alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def status_transitions(deliveries: DataFrame) -> DataFrame:
    """Count transitions between non-null statuses, with the mean time spent in the previous status."""
    next_period = col("next")
    transition_count = col("transitions")
    transitions = (
        _build_status_periods(deliveries.filter(col(STATUS).isNotNull()))
        .filter(next_period.isNotNull())
        .groupBy(
            col(STATUS).alias("from_status"), next_period[STATUS].alias("to_status")
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct(KEY).alias("jobs"),
            F.sum(seconds_between(col(UPDATED), next_period[UPDATED]))
            .cast("decimal(24,6)")
            .alias("seconds"),
        )
    )
    total_outgoing = F.sum(transition_count).over(Window.partitionBy("from_status"))
    return transitions.withColumns(
        {
            "percentual": percentage(transition_count, total_outgoing),
            "mean_stay_minutes": safe_mean(
                col("seconds"), transition_count * 60, "decimal(14,2)"
            ),
        }
    ).drop("seconds")


def status_as_of_daily(deliveries: DataFrame) -> DataFrame:
    """Build end-of-day snapshots of job and contact counts per status from the deliveries.

    To avoid forward-filling every job across days, a job's last delivery of the day increments its new
    status and decrements its previous one, and only the net deltas are summed cumulatively. Each window
    partition has at most one row per calendar day.
    """
    arrivals = deliveries_to_arrivals(deliveries).withColumn("as_of_day", day_of(CYCLE))
    state = struct(STATUS, zeroifnull(CONTACTS).cast("bigint").alias("contacts"))
    net_deltas = (
        arrivals.groupBy(KEY, "as_of_day")
        .agg(max_by(state, ARRIVAL).alias("entered"))
        .withColumn(
            "left", lag("entered").over(Window.partitionBy(KEY).orderBy("as_of_day"))
        )
        .selectExpr("as_of_day", "stack(2, 1, entered, -1, left) AS (sign, state)")
        .filter("state IS NOT NULL")
        .groupBy("as_of_day", col("state")[STATUS].alias(STATUS))
        .agg(
            F.sum("sign").alias("jobs"),
            expr("sum(sign * state.contacts)").alias(CONTACTS),
        )
    )
    deltas = materialize(net_deltas, "movements").rows
    days = deltas.select("as_of_day").distinct()
    status_window = Window.partitionBy(STATUS).orderBy("as_of_day")
    last_day = coalesce(
        lead("as_of_day").over(status_window) - 1, days.agg(F.max("as_of_day")).scalar()
    )
    running_totals = deltas.withColumns(
        {
            "jobs": F.sum("jobs").over(status_window),
            CONTACTS: F.sum(CONTACTS).over(status_window),
            "last_day": last_day,
        }
    )
    return (
        running_totals.filter("jobs > 0")
        .select(
            explode(sequence("as_of_day", "last_day")).alias("as_of_day"),
            STATUS,
            "jobs",
            CONTACTS,
        )
        .join(days, "as_of_day", "left_semi")
    )


def _build_status_periods(deliveries: DataFrame) -> DataFrame:
    """Return the first version of each status period, with the ``earlier_spells`` count and the ``next`` period.

    Versions of a job with the same source timestamp are deduplicated to the first arrival, as in Gold.
    """
    timestamped = deliveries_to_arrivals(deliveries).filter(col(UPDATED).isNotNull())
    ordering = Ordering(timestamped, [KEY], [UPDATED])
    versions = (
        ordering.colocate(timestamped)
        .groupBy(KEY, UPDATED)
        .agg(min_by(STATUS, ARRIVAL).alias(STATUS))
    )
    period_starts = ordering.running(
        ordering.slice(versions), before=previous_row(STATUS)
    ).filter(col("before").isNull() | ~col("before")[STATUS].eqNullSafe(col(STATUS)))
    return ordering.running(
        period_starts, earlier_spells=count_before(), next=next_row(STATUS, UPDATED)
    )
