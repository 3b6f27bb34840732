"""End-to-end batch jobs that run a single cycle or backfill missed cycles."""

from __future__ import annotations

import time
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smeltery.operators import bronze
from smeltery.operators.arrivals import ARRIVAL, deliveries_to_arrivals
from smeltery.operators.gold import LOAD_TIME
from smeltery.operators.merge import first_per_key
from smeltery.operators.versions import (
    TRACKED_GOLD,
    select_candidate_versions,
    compute_version_changes,
)
from smeltery.plans.load import LoadReport, upsert_responses
from smeltery.plans.promote import compute_pending_changes
from smeltery.plans.run_log import append_entries, build_log_entry
from smeltery.plans.steps import get_fetch_error, quarantine_deliveries, upsert_changes
from smeltery.schemas import BRONZE, CYCLE, GOLD, KEY, RUN_FAILED, RUN_SUCCEEDED
from smeltery.session import meanwhile
from smeltery.sources.warehouse import Transaction, Warehouse

_UNFINISHED_RUN = "unfinished_run"


@dataclass(frozen=True)
class RunReport:
    """Load and promotion metrics, duration and status of one orchestrated run."""

    ingestion: LoadReport
    gold_rows_written: int
    seconds: float
    status: str = RUN_SUCCEEDED
    error: str | None = None


def run_cycle(
    warehouse: Warehouse, responses: DataFrame, run_time: datetime
) -> RunReport:
    """Upsert all pages into Bronze, merge Bronze into Gold by load time, and log the run.

    Bronze is committed first, then Gold together with the log entry. A run interrupted between the two commits is
    resumed first, without re-ingesting. If it has the same ``run_time``, no new run is started.

    If no response succeeded, the run is logged as failed and Gold is left unchanged.
    """
    if checkpoint := warehouse.snapshot().notes.get(_UNFINISHED_RUN):
        resumed_run_time = datetime.fromisoformat(checkpoint["run_time"])
        report = _finish_run(
            warehouse,
            resumed_run_time,
            LoadReport(**checkpoint["ingestion"]),
            checkpoint["seconds"],
        )
        if resumed_run_time == run_time:
            return report
    start_time = time.monotonic()
    with warehouse.update() as txn:
        ingestion = upsert_responses(txn, responses, run_time)
        seconds = time.monotonic() - start_time
        if error := get_fetch_error(responses, ingestion.accepted + ingestion.rejected):
            return _log_run(
                txn,
                run_time,
                RunReport(ingestion, 0, round(seconds, 3), RUN_FAILED, error),
            )
        txn.note(
            _UNFINISHED_RUN,
            {
                "run_time": str(run_time),
                "ingestion": asdict(ingestion),
                "seconds": seconds,
            },
        )
    return _finish_run(warehouse, run_time, ingestion, seconds)


def replay_cycles(warehouse: Warehouse, deliveries: DataFrame) -> dict[str, int]:
    """Backfill Bronze and Gold as if each cycle had been upserted and then promoted by source time.

    The number of passes is independent of the number of cycles. Gold receives only each job's latest version
    per cycle, with the workspace and creation time stored in Bronze. Returns the counts of rows written.
    """
    arrivals = deliveries_to_arrivals(deliveries)
    latest_per_cycle = first_per_key(arrivals, [KEY, CYCLE], [col(ARRIVAL).desc()])
    with warehouse.update() as txn:
        with meanwhile(
            txn.spark, lambda: quarantine_deliveries(txn, deliveries)
        ) as rejected_future:
            upserts = bronze.upsert(
                txn.read(BRONZE), bronze.merge_arrivals_per_job(arrivals)
            )
            loaded = upsert_changes(txn, BRONZE, upserts)
            candidates = select_candidate_versions(latest_per_cycle).join(
                loaded.rows.select(KEY, *bronze.INSERT_ONLY_COLUMNS), KEY
            )
            promoted = upsert_changes(
                txn, GOLD, compute_version_changes(txn.read(TRACKED_GOLD), candidates)
            )
        report = {
            "bronze": loaded.count,
            "gold": promoted.count,
            "rejected": rejected_future.result(),
        }
        txn.note("replay_cycles", report)
    return report


def _finish_run(
    warehouse: Warehouse,
    run_time: datetime,
    ingestion: LoadReport,
    elapsed_seconds: float,
) -> RunReport:
    start_time = time.monotonic()
    with warehouse.update() as txn:
        gold_rows = upsert_changes(
            txn, GOLD, compute_pending_changes(txn, LOAD_TIME, run_time)
        ).count
        txn.note(_UNFINISHED_RUN, None)
        seconds = round(elapsed_seconds + time.monotonic() - start_time, 3)
        return _log_run(txn, run_time, RunReport(ingestion, gold_rows, seconds))


def _log_run(txn: Transaction, run_time: datetime, report: RunReport) -> RunReport:
    """Log the run. A failed run gets a distinct name so a retry of the same ``run_time`` can log a success."""
    entry = build_log_entry(
        txn.spark,
        name=f"{run_time}/failed" if report.error else str(run_time),
        start=run_time,
        end=run_time + timedelta(seconds=report.seconds),
        error=report.error,
        accepted=report.ingestion.accepted,
        rejected=report.ingestion.rejected,
        keys_inserted=report.ingestion.inserted,
        keys_updated=report.ingestion.updated,
        gold_rows=None if report.error else report.gold_rows_written,
    )
    append_entries(txn, entry)
    txn.note("run_cycle", asdict(report))
    return report
