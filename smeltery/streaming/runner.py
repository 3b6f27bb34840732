"""Exactly-once streaming writes to the warehouse.

Spark may replay a micro-batch after a restart. Each batch's tables are committed atomically with its
name, so a committed batch is skipped and an uncommitted one leaves no partial results.

No job here may drop late data, which rules out watermarks, and without them a state store would grow
without bound. Job state is therefore kept in warehouse tables, where a batch reads the rows matching
its keys and writes only those it changes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltery.schemas import CYCLE_SECONDS, Table
from smeltery.sources.tables import stream_table
from smeltery.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class Schedule:
    """A stream's trigger interval and maximum number of files per batch.

    Without an interval, the stream processes all available input and then stops.
    """

    interval_seconds: int | None = CYCLE_SECONDS
    files_per_batch: int | None = None


EVERY_CYCLE = Schedule()
AVAILABLE_NOW = Schedule(interval_seconds=None)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the transaction that it writes to. Its ``name`` is unique and stable across retries."""

    name: str
    number: int
    rows: DataFrame
    started: datetime
    update: Transaction


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in the warehouse."""
    return datetime.now(UTC).replace(tzinfo=None)


def start_file_stream(
    warehouse: Warehouse,
    job: str,
    table: Table,
    folder: str,
    process_batch: Callable[[MicroBatch], object],
    schedule: Schedule,
) -> StreamingQuery:
    """Stream ``table`` from ``folder`` and apply ``process_batch`` exactly once to each micro-batch.

    Spark reads all of the table's columns each time a batch is used, so declare only the required columns.
    """

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        target = Warehouse(batch_df.sparkSession, warehouse.location)
        # Batch IDs restart from 0 if the checkpoint is lost, but the query then gets a new ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_name = f"{job}/{query_id}/{batch_id}"
        if target.snapshot().notes.get(job, {}).get("batch") == batch_name:
            return
        with target.update() as txn:
            report = process_batch(
                MicroBatch(batch_name, batch_id, batch_df, utc_now(), txn)
            )
            txn.note(job, {"batch": batch_name, "report": report})

    stream_df = stream_table(warehouse.spark, table, folder, schedule.files_per_batch)
    return start_stream(warehouse, job, stream_df, commit_once, schedule)


def start_stream(
    warehouse: Warehouse,
    job: str,
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    schedule: Schedule,
) -> StreamingQuery:
    """Start ``job``, or resume it from its checkpoint in the warehouse."""
    writer = stream_df.writeStream.foreachBatch(on_batch)
    if schedule.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.interval_seconds} seconds")
    return writer.start(checkpointLocation=f"{warehouse.location}/_streams/{job}")
