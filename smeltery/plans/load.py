"""Jobs that load Bronze from feed responses or typed deliveries.

An invalid record never fails its page or batch: it is quarantined with its rejection reasons in the same
commit as the valid records. Jobs are idempotent for the same input and run time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from smeltery.operators import bronze
from smeltery.operators.arrivals import deliveries_to_arrivals
from smeltery.operators.gold import FORCE_COMPLETE
from smeltery.operators.records import validate_without_aliases, validate_with_aliases
from smeltery.operators.responses import deduplicate_responses
from smeltery.plans.promote import write_gold
from smeltery.plans.steps import (
    MergeReport,
    admit_records,
    merge_into,
    quarantine_deliveries,
)
from smeltery.schemas import BRONZE, CYCLE, JOB_FIELDS, Table
from smeltery.session import run_concurrently
from smeltery.sources.warehouse import Transaction, Warehouse

_RECORD_KEY = {"response_id": "bigint", "pos": "int"}

# All valid records, typed, for both new and existing jobs. The first table stores them as Bronze rows,
# the second with aliases resolved.
LANDED_RECORDS = Table(
    "landed_records", {**_RECORD_KEY, **BRONZE.columns}, key=tuple(_RECORD_KEY)
)
ACCEPTED_RECORDS = Table(
    "accepted_records",
    {**_RECORD_KEY, CYCLE: "timestamp_ntz", **JOB_FIELDS},
    key=tuple(_RECORD_KEY),
)

# Takes the existing Bronze rows, the arrivals and the run time, and returns the changes to apply.
MergeStrategy = Callable[[DataFrame, DataFrame, datetime], DataFrame]


@dataclass(frozen=True, kw_only=True)
class LoadReport(MergeReport):
    """Bronze merge metrics plus input counts. ``ignored`` is the accepted arrivals minus the rows written."""

    accepted: int
    ignored: int
    rejected: int


def run_loader(
    warehouse: Warehouse, responses: DataFrame, run_time: datetime, page: int = 1
) -> LoadReport:
    """Insert new jobs from the given page of every pull, then mark all running jobs as completed in Gold."""
    with warehouse.update() as txn:
        validated = validate_without_aliases(
            responses.filter(responses["page"] == page)
        )
        report = _load_records(txn, validated, _merge_first_wins, run_time)
        gold_report = write_gold(txn, FORCE_COMPLETE, run_time)
        txn.note("run_loader", {"bronze": asdict(report), "gold": asdict(gold_report)})
    return report


def ingest_feed(
    warehouse: Warehouse, responses: DataFrame, run_time: datetime
) -> LoadReport:
    """Upsert records from all pages into Bronze, with aliases resolved."""
    with warehouse.update() as txn:
        report = upsert_responses(txn, responses, run_time)
        txn.note("ingest_feed", asdict(report))
    return report


def upsert_responses(
    txn: Transaction, responses: DataFrame, run_time: datetime
) -> LoadReport:
    """Run the ``ingest_feed`` upsert within an existing transaction."""
    return _load_records(
        txn, validate_with_aliases(responses), _merge_last_wins, run_time
    )


def insert_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, run_time: datetime
) -> LoadReport:
    """Insert the first delivery of each new job into Bronze."""
    return _load_deliveries(
        warehouse, "insert_deliveries", deliveries, _merge_first_wins, run_time
    )


def upsert_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, run_time: datetime
) -> LoadReport:
    """Upsert deliveries into Bronze with last-write-wins semantics per job."""
    return _load_deliveries(
        warehouse, "upsert_deliveries", deliveries, _merge_last_wins, run_time
    )


def land_records(warehouse: Warehouse, responses: DataFrame) -> dict[str, int]:
    """Write one Bronze row per valid record to ``LANDED_RECORDS``, using its cycle as the load time."""
    validated = validate_without_aliases(deduplicate_responses(responses))
    with warehouse.update() as txn, admit_records(txn, validated) as batch:
        txn.upsert(LANDED_RECORDS, bronze.add_audit_columns(batch.arrivals))
    return {"accepted": batch.accepted, "rejected": batch.rejected}


def sort_out_records(warehouse: Warehouse, responses: DataFrame) -> dict[str, int]:
    """Resolve aliases, write valid records to ``accepted_records`` and quarantine the rest."""
    validated = validate_with_aliases(deduplicate_responses(responses))
    with warehouse.update() as txn, admit_records(txn, validated) as batch:
        txn.upsert(ACCEPTED_RECORDS, batch.arrivals)
    return {"accepted": batch.accepted, "rejected": batch.rejected}


def _merge_first_wins(
    stored: DataFrame, arrivals: DataFrame, run_time: datetime
) -> DataFrame:
    return bronze.insert_new(stored, bronze.get_first_row_per_job(arrivals, run_time))


def _merge_last_wins(
    stored: DataFrame, arrivals: DataFrame, run_time: datetime
) -> DataFrame:
    return bronze.upsert(stored, bronze.merge_arrivals_per_job(arrivals, run_time))


def _load_records(
    txn: Transaction, validated: DataFrame, strategy: MergeStrategy, run_time: datetime
) -> LoadReport:
    with admit_records(txn, validated) as batch:
        merge_report = merge_into(
            txn,
            BRONZE,
            strategy(batch.stored_rows(txn, BRONZE), batch.arrivals, run_time),
        )
    return _build_load_report(merge_report, batch.accepted, batch.rejected)


def _load_deliveries(
    warehouse: Warehouse,
    job_name: str,
    deliveries: DataFrame,
    strategy: MergeStrategy,
    run_time: datetime,
) -> LoadReport:
    arrivals = deliveries_to_arrivals(deliveries)
    with warehouse.update() as txn:
        merge_report, accepted, rejected = run_concurrently(
            txn.spark,
            lambda: merge_into(
                txn, BRONZE, strategy(txn.read(BRONZE), arrivals, run_time)
            ),
            arrivals.select("arrival_id").distinct().count,
            lambda: quarantine_deliveries(txn, deliveries),
        )
        report = _build_load_report(merge_report, accepted, rejected)
        txn.note(job_name, asdict(report))
    return report


def _build_load_report(
    merge_report: MergeReport, accepted: int, rejected: int
) -> LoadReport:
    return LoadReport(
        **asdict(merge_report),
        accepted=accepted,
        ignored=accepted - merge_report.written,
        rejected=rejected,
    )
