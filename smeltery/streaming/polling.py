"""Poll the live feed: fetch its pages, land the raw responses, then load and log the poll."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltery.plans.polls import LOADER_OPTIONS, ingest_polls, loader_polls
from smeltery.schemas import RESPONSES
from smeltery.sources.http_feed import FeedClient, PullOptions, pull_feed
from smeltery.sources.tables import read_table
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming.runner import EVERY_CYCLE, Schedule, start_stream, utc_now

# Jobs that can process a poll: upsert into Bronze, also merge into Gold, or run the insert-only loader.
POLLED_JOBS: dict[str, Callable[[Warehouse, DataFrame, PullOptions], DataFrame]] = {
    "ingest": ingest_polls,
    "cycle": lambda warehouse, responses, options: ingest_polls(
        warehouse, responses, options, promote=True
    ),
    "loader": lambda warehouse, responses, _: loader_polls(warehouse, responses),
}

_UNFINISHED_POLL = "unfinished_poll"


def start_polling(
    warehouse: Warehouse,
    client: FeedClient,
    schedule: Schedule = EVERY_CYCLE,
    job: str = "ingest",
) -> StreamingQuery:
    """Poll once per interval. If the feed is down, the poll is logged as an error and polling continues."""

    def poll(tick: DataFrame, _: int) -> None:
        poll_once(
            Warehouse(tick.sparkSession, warehouse.location),
            client,
            utc_now().replace(microsecond=0),
            job,
        )

    ticks = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_stream(warehouse, "polling", ticks, poll, schedule)


def poll_once(
    warehouse: Warehouse, client: FeedClient, cycle_at: datetime, job: str = "ingest"
) -> DataFrame:
    """Fetch the feed, run one of the ``POLLED_JOBS`` on the responses, and return the job's summary.

    The feed is not replayable, so responses are committed before the job starts. If an earlier poll was
    landed but not completed, it is processed first.
    """
    if job == "loader":
        client = replace(client, options=LOADER_OPTIONS)
    if pending_folder := warehouse.snapshot().notes.get(_UNFINISHED_POLL):
        POLLED_JOBS[job](
            warehouse,
            read_table(warehouse.spark, RESPONSES, pending_folder),
            client.options,
        )
    with warehouse.update() as txn:
        write_result = txn.append(RESPONSES, pull_feed(txn.spark, client, cycle_at))
        txn.note(_UNFINISHED_POLL, write_result.folder)
    summary = POLLED_JOBS[job](warehouse, write_result.rows, client.options)
    with warehouse.update() as txn:
        txn.note(_UNFINISHED_POLL, None)
    return summary
