"""Replay recorded pulls with the live reader's pagination and retry rules, to see what given options would fetch.

Successive requests for a pull's page get that page's recorded responses in order. All pulls are replayed
together. Recorded pages keep their original size regardless of the ``page_size`` option.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    when,
    zeroifnull,
)

from smeltery.functions.variants import strict_cast
from smeltery.operators.merge import top_per_key
from smeltery.operators.responses import (
    ENVELOPE,
    HTTP_OK,
    HTTP_SERVER_ERROR,
    HTTP_THROTTLED,
    summarize_responses,
    is_answer,
)
from smeltery.schemas import CYCLE
from smeltery.session import Stage, materialize
from smeltery.sources.http_feed import PullOptions

_PAGE_KEY = ["pull_id", "page"]
_PAGES_PER_BLOCK = 10_000


@dataclass(frozen=True)
class PullReplay:
    """Replay state: the ``attempts`` each recorded page would consume, and the pages actually ``requested``."""

    attempts: DataFrame
    requested: DataFrame

    @classmethod
    def of(
        cls, responses: DataFrame, options: PullOptions, stage: Stage = materialize
    ) -> PullReplay:
        """Build a replay, parsing the responses once and materializing the result with ``stage``."""
        attempts = stage(_select_attempts(responses, options.attempts), "attempts").rows
        return cls(attempts, _requested_pages(attempts, options))

    def received(self) -> DataFrame:
        """Return the responses for the requested pages, without their bodies."""
        return self.attempts.join(self.requested, _PAGE_KEY, "left_semi")

    def pages(self) -> DataFrame:
        """Summarize each requested page: attempt count, successful response (if any) and last ``http_status``."""
        is_success = col("is_answer")
        return (
            self.requested.join(self.attempts, _PAGE_KEY, "left")
            .groupBy(*_PAGE_KEY)
            .agg(
                count("attempt").cast("int").alias("attempts"),
                (count_if(is_success) > 0).alias("fetched"),
                F.max(when(is_success, col("response_id"))).alias("response_id"),
                zeroifnull(F.max("record_count")).alias("record_count"),
                max_by("http_status", "attempt").alias("http_status"),
            )
        )


def replay_pulls(responses: DataFrame, options: PullOptions) -> DataFrame:
    """Return one row per requested page, with its attempt count and successful response, if any."""
    return PullReplay.of(responses, options).pages().drop("http_status")


def _select_attempts(responses: DataFrame, max_attempts: int) -> DataFrame:
    """Select each page's responses through the first success or non-retryable error, up to ``max_attempts``."""
    status = col("http_status")
    total_pages = when(
        is_answer(), strict_cast(col(ENVELOPE)["meta"]["total_pages"], "int")
    )
    summary_df = summarize_responses(
        responses, is_answer=is_answer(), total_pages=total_pages
    )
    is_terminal = col("is_answer") | (
        ~status.isin(HTTP_OK, HTTP_THROTTLED) & (status < HTTP_SERVER_ERROR)
    )
    cutoff = F.min(when(is_terminal, col("attempt")).otherwise(max_attempts)).over(
        Window.partitionBy(*_PAGE_KEY)
    )
    ranked_df = top_per_key(
        summary_df, _PAGE_KEY, [CYCLE, "response_id"], max_attempts, "attempt"
    )
    return (
        ranked_df.withColumn("final", cutoff).filter("attempt <= final").drop("final")
    )


def _requested_pages(attempts: DataFrame, options: PullOptions) -> DataFrame:
    """Generate each pull's requested page numbers in blocks, so large pulls are distributed across tasks."""
    first_page = lit(options.first_page)
    total_pages = F.max(when(col("page") == first_page, col("total_pages")))
    last_page = least(greatest(total_pages, first_page), lit(options.last_page))
    block_end = col("block") + least(
        col("last") - col("block"), lit(_PAGES_PER_BLOCK - 1)
    )
    return (
        attempts.groupBy("pull_id")
        .agg(last_page.alias("last"))
        .withColumn(
            "block", explode(sequence(first_page, "last", lit(_PAGES_PER_BLOCK)))
        )
        .repartition("pull_id", "block")
        .select("pull_id", explode(sequence("block", block_end)).alias("page"))
    )
