"""Streaming ingestion into Bronze. Load times come from each arrival's cycle, so read order does not matter."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from smeltery.operators import bronze
from smeltery.operators.arrivals import deliveries_to_arrivals
from smeltery.operators.bronze import TRACKED_BRONZE
from smeltery.operators.records import validate_without_aliases
from smeltery.plans.steps import admit_records, quarantine_deliveries, upsert_changes
from smeltery.schemas import DELIVERIES, KEY, RESPONSES
from smeltery.session import meanwhile
from smeltery.sources.files import WriteResult
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming.runner import (
    EVERY_CYCLE,
    MicroBatch,
    Schedule,
    start_file_stream,
)


def start_loader(
    warehouse: Warehouse, responses_folder: str, schedule: Schedule = EVERY_CYCLE
) -> StreamingQuery:
    """Start a stream that inserts new jobs from landed responses. Failed or malformed responses yield no records."""
    return start_file_stream(
        warehouse, "loader", RESPONSES, responses_folder, insert_records, schedule
    )


def start_upserts(
    warehouse: Warehouse, deliveries_folder: str, schedule: Schedule = EVERY_CYCLE
) -> StreamingQuery:
    """Start a stream that upserts landed deliveries into Bronze."""
    return start_file_stream(
        warehouse,
        "bronze_upserts",
        DELIVERIES,
        deliveries_folder,
        upsert_deliveries,
        schedule,
    )


def insert_records(batch: MicroBatch) -> dict[str, int]:
    """Load a micro-batch of responses into Bronze with insert-only semantics."""
    with admit_records(batch.update, validate_without_aliases(batch.rows)) as ingested:
        existing_df = ingested.stored_rows(batch.update, TRACKED_BRONZE)
        changes = bronze.insert_new_in_any_order(
            existing_df, bronze.get_first_row_per_job(ingested.arrivals)
        )
        result = upsert_changes(batch.update, TRACKED_BRONZE, changes)
    return {
        "accepted": ingested.accepted,
        "rejected": ingested.rejected,
        **key_counts(result),
    }


def upsert_deliveries(batch: MicroBatch) -> dict[str, int]:
    """Upsert a micro-batch of deliveries into Bronze. The latest arrival for each job takes precedence."""
    transaction = batch.update
    with meanwhile(
        transaction.spark, lambda: quarantine_deliveries(transaction, batch.rows)
    ) as quarantine_future:
        existing_df = transaction.read_matching(TRACKED_BRONZE, batch.rows.select(KEY))
        changes = bronze.upsert_in_any_order(
            existing_df,
            bronze.merge_arrivals_per_job(deliveries_to_arrivals(batch.rows)),
        )
        result = upsert_changes(transaction, TRACKED_BRONZE, changes)
    return {"rejected": quarantine_future.result(), **key_counts(result)}


def key_counts(result: WriteResult) -> dict[str, int]:
    """Return the number of jobs that a write inserted and updated, keyed by run log column name."""
    inserted = result.metrics["inserted"]
    return {"keys_inserted": inserted, "keys_updated": result.count - inserted}
