"""Jobs that load and log live or recorded feed polls.

Any number of polls is processed in a fixed number of passes and one commit. Polls already in the run log are
skipped, so these jobs are safe to rerun after an interruption. A failed poll loads nothing and does not block others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    format_string,
    lit,
    struct,
    when,
    zeroifnull,
)

from smeltery.functions.times import as_timestamp_ntz
from smeltery.operators import bronze
from smeltery.operators.bronze import FIRST_ARRIVAL, TRACKED_BRONZE
from smeltery.operators.gold import FORCE_COMPLETE, LOAD_TIME
from smeltery.operators.merge import first_per_key, incoming
from smeltery.operators.ordered import sum_before, with_running_measures
from smeltery.operators.records import validate_without_aliases, validate_with_aliases
from smeltery.operators.responses import HTTP_OK, summarize_responses, is_answer
from smeltery.operators.skew import broadcast_if_small, lookup_join
from smeltery.plans.promote import compute_pending_changes
from smeltery.plans.run_log import build_log_entries, run_id
from smeltery.plans.steps import admit_records, upsert_changes
from smeltery.schemas import (
    BRONZE,
    CYCLE,
    GOLD,
    KEY,
    LAST_LOADED,
    RESPONSES,
    RUN_FAILED,
    RUN_LOG,
    RUN_SUCCEEDED,
)
from smeltery.session import Stage, materialize, staging
from smeltery.sources.files import WriteResult
from smeltery.sources.http_feed import PullOptions
from smeltery.sources.recorded_feed import PullReplay
from smeltery.sources.warehouse import Transaction, Warehouse

# The insert-only loader requests only the first page, with no retries.
LOADER_OPTIONS = PullOptions(last_page=1, attempts=1)

_ORDER = (CYCLE, "response_id")


def ingest_polls(
    warehouse: Warehouse,
    responses: DataFrame,
    options: PullOptions = PullOptions(),
    promote: bool = False,
    land: bool = False,
) -> DataFrame:
    """Upsert the successful responses of each fully fetched pull into Bronze, and return the new run log entries.

    An incomplete pull is logged with an error identifying its first failed page. With ``promote``, a successful poll
    is followed by a merge into Gold by load time. With ``land``, all received responses, including failures, are
    appended to ``RESPONSES``; live polls have already done this.
    """
    with warehouse.update() as txn, staging() as stage:
        replay = PullReplay.of(
            _filter_unlogged_responses(txn, responses, stage), options, stage
        )
        polls = stage(
            _summarize_pulls(replay),
            "polls",
            latest=F.max(when(col("error").isNull(), _start_text())),
        )
        received = stage(
            replay.received().join(polls.rows.select("pull_id", "error"), "pull_id"),
            "received",
        )

        def filter_responses(condition: str) -> DataFrame:
            response_ids = broadcast_if_small(
                received.rows.filter(condition).select("response_id"), received.count
            )
            return responses.join(response_ids, "response_id", "left_semi")

        if land:
            txn.append(RESPONSES, filter_responses("true"))
        with admit_records(
            txn, validate_with_aliases(filter_responses("is_answer AND error IS NULL"))
        ) as batch:
            merged = bronze.merge_arrivals_per_job(batch.arrivals)
            changes = bronze.upsert_in_any_order(
                batch.stored_rows(txn, TRACKED_BRONZE), merged
            )
            upsert_changes(txn, TRACKED_BRONZE, changes)

        gold_rows = lit(None).cast("bigint")
        if promote and (latest_start := polls.metrics["latest"]):
            written = upsert_changes(
                txn,
                GOLD,
                compute_pending_changes(txn, LOAD_TIME, as_timestamp_ntz(latest_start)),
            ).count
            gold_rows = when(
                col("error").isNull() & (_start_text() == latest_start),
                lit(written).cast("bigint"),
            )
        rejected = _count_by_response(batch.quarantined.result().rows, "rejected").join(
            received.rows, "response_id"
        )
        runs = polls.rows.join(
            rejected.groupBy("pull_id").agg(F.sum("rejected").alias("rejected")),
            "pull_id",
            "left",
        )
        accepted = when(col("error").isNull(), col("records") - zeroifnull("rejected"))
        return _log_polls(
            txn, runs.withColumns({"accepted": accepted, "gold_rows": gold_rows})
        )


def loader_polls(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Run the insert-only loader on each pull's first response for page 1, and return a summary row per poll.

    A poll fails unless that response has status 200 and a non-empty JSON object. A successful poll inserts its
    new jobs into Bronze, and every running job in Bronze is then marked as completed in Gold.
    """
    with warehouse.update() as txn, staging() as stage:
        first_pages = _filter_unlogged_responses(
            txn, responses.filter("page = 1"), stage
        )
        attempts = summarize_responses(
            first_pages, fetched=is_answer() & ~col("body").rlike(r"\A\s*\{\s*\}\s*\z")
        )
        polls = stage(first_per_key(attempts, ["pull_id"], _ORDER), "polls")
        fetched = polls.rows.filter("fetched")
        ok_responses = responses.join(
            broadcast_if_small(fetched.select("response_id"), polls.count),
            "response_id",
            "semi",
        )

        bronze_before = txn.read(BRONZE)
        with admit_records(txn, validate_without_aliases(ok_responses)) as batch:
            new_jobs = bronze.get_first_row_per_job(batch.arrivals).join(
                batch.stored_rows(txn, BRONZE), KEY, "anti"
            )
            inserted = stage(
                new_jobs.withColumn("response_id", col(FIRST_ARRIVAL)["source_id"]),
                "inserted",
            ).rows
            txn.upsert(BRONZE, inserted)
        completed_counts = _complete_running_jobs(txn, bronze_before, inserted, fetched)

        poll_counts = polls.rows.join(completed_counts, "response_id", "left")
        for name, df in {
            "inserted": inserted,
            "rejected": batch.quarantined.result().rows,
        }.items():
            poll_counts = poll_counts.join(
                _count_by_response(df, name), "response_id", "left"
            )
        summary = materialize(
            _build_loader_summary(stage(poll_counts, "counts")), "polls"
        ).rows
        _log_polls(txn, _build_loader_runs(summary))
    return summary


def _filter_unlogged_responses(
    txn: Transaction, responses: DataFrame, stage: Stage
) -> DataFrame:
    pulls = (
        responses.select("pull_id").distinct().withColumn("id", run_id(_poll_name()))
    )
    logged = stage(
        pulls.join(txn.read(RUN_LOG), "id", "left_semi").select("pull_id"), "logged"
    )
    return lookup_join(
        responses, logged.rows, ["pull_id"], "response_id", logged.count, "left_anti"
    )


def _summarize_pulls(replay: PullReplay) -> DataFrame:
    """Return each pull's ``start``, ``end``, count of fetched ``records``, and an ``error`` if any page failed."""
    failed_count = count_if(~col("fetched"))
    first_failure = F.min(when(~col("fetched"), struct("page", "http_status")))
    details = [
        failed_count,
        count("*"),
        first_failure["page"],
        _failure_reason(first_failure["http_status"]),
    ]
    error = when(
        failed_count > 0,
        format_string("%d of %d pages unanswered; page %d: %s", *details),
    )
    page_stats = (
        replay.pages()
        .groupBy("pull_id")
        .agg(F.sum("record_count").alias("records"), error.alias("error"))
    )
    time_ranges = replay.attempts.groupBy("pull_id").agg(
        F.min(CYCLE).alias("start"), F.max(CYCLE).alias("end")
    )
    return page_stats.join(time_ranges, "pull_id")


def _complete_running_jobs(
    txn: Transaction, before: DataFrame, inserted: DataFrame, fetched: DataFrame
) -> DataFrame:
    """Force-complete running jobs in Gold, and return per-poll counts of first-seen running jobs and Gold inserts."""
    first_poll = fetched.agg(F.min(struct(*_ORDER))).scalar()
    existing_jobs = before.withColumns(
        {"response_id": first_poll["response_id"], LAST_LOADED: first_poll[CYCLE]}
    )
    all_jobs = existing_jobs.dropna(subset="response_id").unionByName(
        inserted.select(existing_jobs.columns)
    )
    running_jobs = all_jobs.filter(FORCE_COMPLETE.takes(col))
    gold = txn.read(GOLD)
    upsert_changes(
        txn, GOLD, FORCE_COMPLETE.changes(running_jobs, gold, incoming(LAST_LOADED))
    )
    return (
        running_jobs.join(gold.select(KEY, lit(True).alias("known")), KEY, "left")
        .groupBy("response_id")
        .agg(
            count("*").alias("newly_running"),
            count_if(col("known").isNull()).alias("gold_inserted"),
        )
    )


def _build_loader_summary(poll_counts: WriteResult) -> DataFrame:
    inserted, rejected, gold_inserted = (
        zeroifnull(name) for name in ("inserted", "rejected", "gold_inserted")
    )
    running_job_count = col("running_before") + zeroifnull("newly_running")
    return with_running_measures(
        poll_counts, [], _ORDER, running_before=sum_before(col("newly_running"))
    ).select(
        "pull_id",
        CYCLE,
        "http_status",
        when(col("fetched"), RUN_SUCCEEDED).otherwise(RUN_FAILED).alias("status"),
        inserted.alias("inserted"),
        (col("record_count") - inserted - rejected).alias("ignored"),
        rejected.alias("rejected"),
        gold_inserted.alias("gold_inserted"),
        when(col("fetched"), running_job_count - gold_inserted)
        .otherwise(0)
        .alias("gold_updated"),
    )


def _build_loader_runs(summary: DataFrame) -> DataFrame:
    is_failed = col("status") == RUN_FAILED
    return summary.withColumns(
        {
            "start": col(CYCLE),
            "end": col(CYCLE),
            "accepted": col("inserted") + col("ignored"),
            "keys_inserted": col("inserted"),
            "gold_rows": when(~is_failed, col("gold_inserted") + col("gold_updated")),
            "error": when(
                is_failed, concat(lit("page 1: "), _failure_reason(col("http_status")))
            ),
        }
    )


def _log_polls(txn: Transaction, polls: DataFrame) -> DataFrame:
    return txn.append(
        RUN_LOG, build_log_entries(polls.withColumn("name", _poll_name()))
    ).rows


def _count_by_response(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("response_id").agg(count("*").alias(name))


def _poll_name() -> Column:
    return concat(lit("poll/"), col("pull_id").cast("string"))


def _start_text() -> Column:
    return col("start").cast("string")


def _failure_reason(status: Column) -> Column:
    http_error = concat(lit("HTTP "), status.cast("string"))
    return (
        when(status.isNull(), "no answer")
        .when(status == HTTP_OK, "unusable body")
        .otherwise(http_error)
    )
