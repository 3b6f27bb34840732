"""Jobs that process raw feed responses before any records are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from smeltery.functions.variants import strict_cast
from smeltery.operators.responses import (
    ENVELOPE,
    HTTP_OK,
    HTTP_THROTTLED,
    summarize_responses,
    deduplicate_responses,
)
from smeltery.plans.steps import replace_tables
from smeltery.schemas import META_FIELDS, RESPONSES, Table
from smeltery.session import run_concurrently, materialize
from smeltery.sources.http_feed import PullOptions
from smeltery.sources.recorded_feed import replay_pulls
from smeltery.sources.warehouse import Warehouse

FETCHED_PAGES = Table("fetched_pages", RESPONSES.columns, key=("response_id",))
MALFORMED_PAGES = Table("malformed_pages", RESPONSES.columns, key=("response_id",))
FAILED_PULLS = Table("failed_pulls", {"pull_id": "bigint", "pages_unfetched": "bigint"})

# Aliases for ``meta`` fields whose names would be ambiguous as columns.
_META_COLUMNS = {"page": "meta_page", "limit": "meta_limit"}


def fetch_recorded_pulls(
    warehouse: Warehouse, responses: DataFrame, options: PullOptions = PullOptions()
) -> DataFrame:
    """Replay every recorded pull and return one row per requested page.

    Successful responses are written to ``FETCHED_PAGES``, and pulls with unfetched pages to ``FAILED_PULLS``.
    """
    with warehouse.update() as txn:
        pages = replace_tables(txn, page_requests=replay_pulls(responses, options))[
            "page_requests"
        ]
        ok_responses = deduplicate_responses(responses).join(
            pages.filter("fetched"), "response_id", "left_semi"
        )
        unfetched = (
            pages.filter("NOT fetched")
            .groupBy("pull_id")
            .agg(count("*").alias("pages_unfetched"))
        )
        fetched, failed = run_concurrently(
            txn.spark,
            lambda: txn.upsert(FETCHED_PAGES, ok_responses),
            lambda: txn.replace(FAILED_PULLS, unfetched),
        )
        txn.note(
            "fetch_recorded_pulls",
            {"pages_fetched": fetched.count, "pulls_failed": failed.count},
        )
    return pages


def inspect_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Return each response's outcome and pagination fields, and write malformed bodies to ``malformed_pages``."""
    status = col("http_status")
    envelope = col(ENVELOPE)
    fields = {
        _META_COLUMNS.get(name, name): strict_cast(envelope["meta"][name], sql_type)
        for name, sql_type in META_FIELDS.items()
    }
    fields["retry_after"] = strict_cast(envelope["retry_after"], "int")
    failure = (
        when(status.isNull(), "no_answer")
        .when(status == HTTP_THROTTLED, "throttled")
        .when(status != HTTP_OK, "http_error")
        .when(envelope.isNull(), "malformed")
    )
    malformed_body = when(failure == "malformed", col("body"))
    summaries = materialize(
        summarize_responses(
            responses, failure=failure, unreadable=malformed_body, **fields
        ),
        "responses",
    ).rows
    with warehouse.update() as txn:
        malformed = summaries.filter("failure = 'malformed'").withColumnRenamed(
            "unreadable", "body"
        )
        txn.upsert(MALFORMED_PAGES, malformed)
    outcome = coalesce(
        "failure", when(col("record_count") > 0, "ok").otherwise("no_data")
    )
    return summaries.select(
        "response_id", outcome.alias("outcome"), "record_count", *fields
    )
