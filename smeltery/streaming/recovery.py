"""A Bronze load with an audit ledger of every delivery, and a fault injection drill that verifies its recovery."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators.arrivals import is_valid_delivery
from smeltery.operators.ordered import sum_before, with_running_measures
from smeltery.plans.run_log import build_log_entry
from smeltery.plans.steps import append_new_rows
from smeltery.schemas import BRONZE, CYCLE, DELIVERIES, FIRST_LOADED, RUN_LOG, Table
from smeltery.session import run_concurrently, materialize, create_scratch_folder
from smeltery.sources.files import count_matching
from smeltery.sources.tables import read_table
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming.bronze import upsert_deliveries
from smeltery.streaming.runner import (
    AVAILABLE_NOW,
    EVERY_CYCLE,
    MicroBatch,
    Schedule,
    start_file_stream,
    utc_now,
)

LEDGER = Table(
    "delivery_ledger",
    {"arrival_id": "bigint", CYCLE: "timestamp_ntz", "usable": "boolean"},
)


class InjectedFailure(Exception):
    """Raised by a recovery drill to stop its stream."""


def start_accounted_load(
    warehouse: Warehouse,
    deliveries_folder: str,
    schedule: Schedule = EVERY_CYCLE,
    before_logging: Callable[[MicroBatch], None] | None = None,
) -> StreamingQuery:
    """Upsert deliveries into Bronze, record each arrival in the ``LEDGER`` exactly once, and log each batch."""

    def process_batch(batch: MicroBatch) -> dict[str, int]:
        txn = batch.update
        arrivals = batch.rows.withColumn("usable", is_valid_delivery())
        ledger_result, upsert_counts = run_concurrently(
            txn.spark,
            lambda: append_new_rows(
                txn, LEDGER, arrivals, "arrival_id", accepted=count_if("usable")
            ),
            lambda: upsert_deliveries(batch),
        )
        accepted_count = ledger_result.metrics["accepted"]
        counts = upsert_counts | {
            "accepted": accepted_count,
            "rejected": ledger_result.count - accepted_count,
        }
        if before_logging:
            before_logging(batch)
        log_entry = build_log_entry(
            txn.spark, batch.name, batch.started, utc_now(), gold_rows=None, **counts
        )
        txn.append(RUN_LOG, log_entry)
        return counts

    return start_file_stream(
        warehouse,
        "accounted_load",
        DELIVERIES,
        deliveries_folder,
        process_batch,
        schedule,
    )


def summarize_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return per-cycle counts of accepted and rejected arrivals, and of new and cumulative job keys."""
    snapshot = warehouse.snapshot()
    jobs = snapshot.read(BRONZE).select(
        col(FIRST_LOADED).alias(CYCLE), lit(True).alias("is_job")
    )
    cycle_counts = (
        snapshot.read(LEDGER)
        .unionByName(jobs, allowMissingColumns=True)
        .groupBy(CYCLE)
        .agg(
            count_if("usable").alias("accepted"),
            count_if(~col("usable")).alias("rejected"),
            count("is_job").alias("new_keys"),
        )
    )
    summary = with_running_measures(
        materialize(cycle_counts, "account"),
        [],
        [CYCLE],
        keys_so_far=sum_before(col("new_keys")),
    )
    return summary.withColumn("keys_so_far", col("keys_so_far") + col("new_keys"))


def run_recovery_drill(
    warehouse: Warehouse,
    deliveries_folder: str,
    num_batches: int = 3,
    fail_at_batch: int = 1,
) -> DataFrame:
    """Load deliveries in roughly ``num_batches`` batches, failing once between a Bronze write and its log entry.

    The stream fails in batch ``fail_at_batch`` (zero-based) and is restarted from its checkpoint.
    Returns the result of ``summarize_deliveries``.
    """
    folder = _ensure_min_files(warehouse.spark, deliveries_folder, num_batches)
    schedule = replace(
        AVAILABLE_NOW,
        files_per_batch=math.ceil(
            _count_data_files(warehouse.spark, folder) / num_batches
        ),
    )
    failure_injected = threading.Event()

    def inject_failure(batch: MicroBatch) -> None:
        if batch.number == fail_at_batch:
            failure_injected.set()
            raise InjectedFailure(f"stopped on purpose in batch {batch.name}")

    try:
        start_accounted_load(
            warehouse, folder, schedule, before_logging=inject_failure
        ).awaitTermination()
    except StreamingQueryException:
        if not failure_injected.is_set():
            raise
    start_accounted_load(warehouse, folder, schedule).awaitTermination()
    return summarize_deliveries(warehouse)


def _ensure_min_files(spark: SparkSession, location: str, min_files: int) -> str:
    """Return ``location``, or a scratch copy split into more files if it has too few, since batches read whole files."""
    if _count_data_files(spark, location) >= min_files:
        return location
    deliveries = read_table(spark, DELIVERIES, location)
    scratch_path = f"{create_scratch_folder(spark, 'drill')}/deliveries"
    deliveries.write.option(
        "maxRecordsPerFile", max(1, math.ceil(deliveries.count() / min_files))
    ).parquet(scratch_path)
    return scratch_path


def _count_data_files(spark: SparkSession, folder: str) -> int:
    return count_matching(spark, f"{folder}/[^_.]*")
