"""Data quality reports for the paginated feed: failed requests, incomplete pulls and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    split,
    struct,
    transform_values,
    try_parse_json,
    when,
)

from smeltery.functions.numbers import is_true, sum_or_zero
from smeltery.functions.times import day_of, floor_time, descending_time_key
from smeltery.functions.variants import json_kind, strict_cast
from smeltery.operators.ordered import max_before, with_running_measures
from smeltery.operators.responses import (
    ENVELOPE,
    EXACT,
    HTTP_THROTTLED,
    summarize_responses,
    deduplicate_responses,
    flatten_pages,
)
from smeltery.operators.skew import lookup_join
from smeltery.schemas import ALIASES, CYCLE, JOB_FIELDS
from smeltery.session import materialize


def pull_completeness_audit(responses: DataFrame) -> DataFrame:
    """Compare the page and record counts in the feed's metadata with those received, per pull.

    Only the first successful response for each page is counted.
    """
    reported_totals = {}
    for name in ("total_pages", "total_items"):
        value = strict_cast(col(ENVELOPE)["meta"][name], "bigint")
        reported_totals[name] = when(value >= 0, value)
    first_success = F.min(
        when(
            col("good"), struct(CYCLE, "response_id", "record_count", *reported_totals)
        )
    )
    pages = materialize(
        summarize_responses(responses, **reported_totals)
        .groupBy("pull_id", "page")
        .agg(first_success.alias("first"))
        .select(
            "pull_id",
            "page",
            "first.record_count",
            "first.total_pages",
            "first.total_items",
        ),
        "pulls",
    )
    expected_pages = pages.rows.groupBy("pull_id").agg(
        F.max("total_pages").alias("pages_expected")
    )
    is_received_in_range = col("record_count").isNotNull() & col("page").between(
        1, col("pages_expected")
    )
    return (
        lookup_join(pages.rows, expected_pages, ["pull_id"], "page", pages.count)
        .groupBy("pull_id", "pages_expected")
        .agg(
            count("record_count").alias("pages_received"),
            (col("pages_expected") - count_if(is_received_in_range)).alias(
                "pages_missing"
            ),
            F.max("total_items").alias("items_expected"),
            sum_or_zero("record_count").alias("records_received"),
        )
        .withColumn(
            "is_complete",
            is_true(expr("pages_missing = 0 AND records_received = items_expected")),
        )
    )


def feed_health_hourly(responses: DataFrame) -> DataFrame:
    """Count successful, throttled and failed requests per hour, and unsuccessful ones recovered by a retry."""
    is_success = col("good")
    descending_order = [descending_time_key(col(CYCLE)), bitwise_not("response_id")]
    parsed = materialize(summarize_responses(responses), "responses")
    with_recovery = with_running_measures(
        parsed, ["pull_id", "page"], descending_order, made_good=max_before(is_success)
    )
    is_throttled = col("http_status").eqNullSafe(HTTP_THROTTLED)
    return with_recovery.groupBy(floor_time(col(CYCLE), 60).alias("hour_start")).agg(
        count("*").alias("responses"),
        count_if(is_success).alias("good"),
        count_if(is_throttled).alias("throttled"),
        count_if(~is_success & ~is_throttled).alias("failed"),
        count_if(~is_success & col("made_good")).alias("recovered"),
        F.sum("record_count").alias("record_count"),
    )


def feed_schema_drift(responses: DataFrame) -> DataFrame:
    """Return the record count and first and last seen times for each top-level field and JSON type."""
    values = try_parse_json("record_json").try_cast("map<string, variant>")
    json_types = coalesce(
        col(EXACT)["kinds"], transform_values(values, lambda _, value: json_kind(value))
    )
    name = col("field_name")
    role = when(name.isin(*JOB_FIELDS), "job_field").when(
        name.isin(*ALIASES.values()), "alias"
    )
    return (
        flatten_pages(deduplicate_responses(responses))
        .select(CYCLE, explode(json_types).alias("field_name", "json_kind"))
        .groupBy(name, "json_kind")
        .agg(
            role.otherwise("unknown").alias("field_role"),
            count("*").alias("record_count"),
            F.min(CYCLE).alias("first_seen"),
            F.max(CYCLE).alias("last_seen"),
        )
    )


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Count quarantined records and their responses per day and reason, and locate the first occurrence.

    ``only_reason`` counts records rejected for this reason alone, which would pass if it were fixed at the source.
    """
    first_occurrence = F.min(struct(CYCLE, "response_id", "pos"))
    return (
        rejected.withColumn("reason", explode(split("reasons", ",")))
        .groupBy(day_of(CYCLE).alias("cycle_day"), "reason")
        .agg(
            count("*").alias("record_count"),
            count_if(~col("reasons").contains(",")).alias("only_reason"),
            count_distinct("response_id").alias("responses"),
            first_occurrence["response_id"].alias("first_response_id"),
            first_occurrence["pos"].alias("first_pos"),
        )
    )
