"""Data quality reports for typed deliveries: duplicates, missing values, and late or stale versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, stack, trim, when

from smeltery.functions.numbers import sum_or_zero
from smeltery.functions.times import day_of, epoch, micros_between, seconds_between
from smeltery.operators.arrivals import is_valid_delivery
from smeltery.operators.ordered import Ordering, max_before
from smeltery.operators.skew import repartition_unless_skewed
from smeltery.schemas import CYCLE, JOB_FIELDS, KEY, UPDATED

LONG_DELAY_SECONDS = 3600


def duplicate_keys(deliveries: DataFrame) -> DataFrame:
    """Return duplicated job keys with their row, arrival and distinct version counts.

    ``conflicting_times`` counts source timestamps shared by multiple versions, which a source-time merge
    cannot resolve. Aggregation runs in stages so that a hot key's rows never all end up in one task.
    """
    keyed = repartition_unless_skewed(deliveries.filter(col(KEY).isNotNull()), [KEY])
    arrivals = keyed.groupBy("arrival_id", *JOB_FIELDS).count()
    versions = arrivals.groupBy(*JOB_FIELDS).agg(
        F.sum("count").alias("rows"), F.count("*").alias("arrivals")
    )
    counts_by_timestamp = versions.groupBy(KEY, UPDATED).agg(
        F.sum("rows").alias("rows"),
        F.sum("arrivals").alias("arrivals"),
        F.count("*").alias("versions"),
    )
    return (
        counts_by_timestamp.groupBy(KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("arrivals").alias("arrivals"),
            F.sum("versions").alias("versions"),
            count_if(col(UPDATED).isNotNull() & (col("versions") > 1)).alias(
                "conflicting_times"
            ),
        )
        .filter("row_count > 1")
    )


def feed_column_profile(deliveries: DataFrame) -> DataFrame:
    """Profile each job field per day: null, blank and exact distinct counts, and the top value's frequency."""
    unpivoted = stack(
        lit(len(JOB_FIELDS)),
        *(expr for field in JOB_FIELDS for expr in _field_name_and_value(field)),
    )
    frequencies = (
        deliveries.distinct()
        .select(
            day_of(CYCLE).alias("cycle_day"),
            unpivoted.alias("field_name", "text", "number"),
        )
        .groupBy("cycle_day", "field_name", "text", "number")
        .count()
    )
    count = col("count")
    has_value = col("text").isNotNull() | col("number").isNotNull()
    return frequencies.groupBy("cycle_day", "field_name").agg(
        F.sum(count).alias("arrivals"),
        sum_or_zero(when(~has_value, count)).alias("null_count"),
        sum_or_zero(when(trim("text") == "", count)).alias("blank_count"),
        count_if(has_value).alias("distinct_count"),
        F.max(when(has_value, count).otherwise(0)).alias("top_count"),
    )


def late_arrival_report(deliveries: DataFrame) -> DataFrame:
    """Summarize daily arrivals by kind: first for the job, newer, same timestamp, stale or missing a timestamp.

    Stale arrivals are those that overwrite a newer version in a last-arrival-wins load.
    """
    updated = col(UPDATED)
    prev_max_updated = col("newest_before")
    valid_deliveries = deliveries.filter(is_valid_delivery()).select(
        KEY, CYCLE, "arrival_id", UPDATED
    )
    ordering = Ordering(valid_deliveries, [KEY], [CYCLE, "arrival_id"])
    with_prev_max = ordering.running(
        ordering.slice(ordering.colocate(valid_deliveries).distinct()),
        newest_before=max_before(updated),
    )
    arrival_kind = (
        when(updated.isNull(), "untimed")
        .when(prev_max_updated.isNull(), "first")
        .when(updated > prev_max_updated, "newer")
        .when(updated == prev_max_updated, "same_time")
        .otherwise("stale")
    )
    delay = seconds_between(updated, col(CYCLE))
    return with_prev_max.groupBy(
        day_of(CYCLE).alias("cycle_day"), arrival_kind.alias("arrival_kind")
    ).agg(
        F.count("*").alias("arrivals"),
        count_distinct(KEY).alias("jobs"),
        count_if(delay > LONG_DELAY_SECONDS).alias("over_one_hour"),
        F.max(delay).alias("max_delay_seconds"),
    )


def _field_name_and_value(field: str) -> tuple[Column, Column, Column]:
    """Return (name, text value, numeric value) columns for a field, with the unused value set to null."""
    name = lit(field)
    value = col(field)
    null_value = lit(None)
    if JOB_FIELDS[field] == "string":
        return name, value, null_value
    return (
        name,
        null_value,
        (
            value.cast("bigint")
            if JOB_FIELDS[field] == "int"
            else micros_between(epoch(), value)
        ),
    )
