"""Jobs that promote data from Bronze to Gold."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if

from smeltery.operators.bronze import mark_promoted
from smeltery.operators.gold import LOAD_TIME, REPAIR, SOURCE_TIME, GoldWriter
from smeltery.operators.merge import to_change_feed, prune_previous_columns
from smeltery.operators.totals import (
    MEASURE_COLUMNS,
    apply_changes_to_totals,
    mean_minutes,
    total_contacts,
    totals_by,
    define_totals_table,
)
from smeltery.plans.steps import MergeReport, merge_into, replace_tables, upsert_changes
from smeltery.reports.audits import completeness_audit
from smeltery.reports.listing import recent_bronze, recent_gold
from smeltery.schemas import BRONZE, GOLD, PROMOTED, STATUS, WORKSPACE, Table
from smeltery.session import cached, run_concurrently, meanwhile
from smeltery.sources.files import WriteResult
from smeltery.sources.warehouse import Snapshot, Transaction, Warehouse

SUMMARY_GROUPS = (WORKSPACE, STATUS)
STATUS_SUMMARY = define_totals_table("workspace_status_totals", SUMMARY_GROUPS)


@dataclass(frozen=True, kw_only=True)
class RepairReport(MergeReport):
    """Merge metrics for a repair, plus a completeness audit and the latest rows of the repaired table."""

    completeness: dict[str, int]
    latest: list[dict[str, Any]]


def compute_pending_changes(
    snapshot: Snapshot, writer: GoldWriter, run_time: datetime | Column
) -> DataFrame:
    """Return the changes that the writer would apply to Gold."""
    return writer.changes(snapshot.read(BRONZE), snapshot.read(GOLD), run_time)


def write_gold(txn: Transaction, writer: GoldWriter, run_time: datetime) -> MergeReport:
    """Merge the writer's changes into Gold within an existing transaction."""
    return merge_into(txn, GOLD, compute_pending_changes(txn, writer, run_time))


def merge_gold(
    warehouse: Warehouse, writer: GoldWriter, run_time: datetime
) -> MergeReport:
    """Run a single Gold writer in its own transaction."""
    with warehouse.update() as txn:
        report = write_gold(txn, writer, run_time)
        txn.note(f"merge_gold_{writer.name}", asdict(report))
    return report


def promote(warehouse: Warehouse, run_time: datetime) -> MergeReport:
    """Merge by source time and mark every Bronze row as promoted, in one commit."""
    with warehouse.update() as txn:
        changes = compute_pending_changes(txn, SOURCE_TIME, run_time)
        with meanwhile(txn.spark, lambda: _mark_bronze_promoted(txn, run_time)):
            report = merge_into(txn, GOLD, changes)
        txn.note("promote", asdict(report))
    return report


def process_loaded(warehouse: Warehouse, run_time: datetime) -> MergeReport:
    """Merge by load time and write the most recently loaded Bronze rows to ``bronze_preview``."""
    with warehouse.update() as txn:
        with meanwhile(
            txn.spark,
            lambda: replace_tables(txn, bronze_preview=recent_bronze(txn.read(BRONZE))),
        ):
            report = write_gold(txn, LOAD_TIME, run_time)
        txn.note("process_loaded", asdict(report))
    return report


def repair(
    warehouse: Warehouse, run_time: datetime, writer: GoldWriter = REPAIR
) -> RepairReport:
    """Recompute incomplete Gold rows, insert missing ones, and audit the result.

    Pass a different ``writer`` to change which rows are selected for repair.
    """
    with warehouse.update() as txn:
        merge_report = write_gold(txn, writer, run_time)
        gold = txn.read(GOLD)
        audit, latest = run_concurrently(
            txn.spark, completeness_audit(gold).first, recent_gold(gold).collect
        )
        report = RepairReport(
            **asdict(merge_report),
            completeness=audit.asDict(),
            latest=[row.asDict() for row in latest],
        )
        txn.note("repair", asdict(report))
    return report


def mark_processed(warehouse: Warehouse, run_time: datetime) -> dict[str, int]:
    """Mark only the Bronze rows whose job exists in Gold as promoted, and return the total count of marked rows."""
    with warehouse.update() as txn:
        return _mark_bronze_promoted(txn, run_time, jobs=txn.read(GOLD)).metrics


def publish_change_feed(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Write the before and after images of the rows a promotion would change to ``gold_changes``."""
    with warehouse.update() as txn:
        change_feed = to_change_feed(
            compute_pending_changes(txn, SOURCE_TIME, run_time), list(GOLD.columns)
        )
        return replace_tables(txn, gold_changes=change_feed)["gold_changes"]


def merge_with_totals(
    txn: Transaction, gold: Table, changes: DataFrame, totals: Table
) -> DataFrame:
    """Upsert changes into Gold, incrementally update the totals, and return them with ``jobs_change`` per group.

    ``totals`` comes from ``define_totals_table``. It is fully recomputed if another job has modified Gold
    since it was last written.
    """
    previous = (
        txn.read(totals)
        if txn.is_current(totals, gold)
        else totals_by(txn.read(gold), totals.key)
    )
    with cached(
        prune_previous_columns(changes, [*totals.key, *MEASURE_COLUMNS])
    ) as pruned:
        upsert_changes(txn, gold, pruned)
        updated = txn.replace(
            totals.plus(jobs_change="bigint"),
            apply_changes_to_totals(previous, pruned, totals.key),
        )
    txn.note_derived(totals, gold)
    return updated.rows


def summarize(warehouse: Warehouse) -> None:
    """Aggregate Gold by workspace and status, and write the totals to ``STATUS_SUMMARY``."""
    with warehouse.update() as txn:
        txn.replace(STATUS_SUMMARY, totals_by(txn.read(GOLD), SUMMARY_GROUPS))
        txn.note_derived(STATUS_SUMMARY, GOLD)


def promote_with_summary(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Merge by source time and incrementally update the stored summary from the changed rows.

    Returns the updated summary with the change in job count for each group.
    """
    if not warehouse.snapshot().is_current(STATUS_SUMMARY, GOLD):
        summarize(warehouse)
    with warehouse.update() as txn:
        summary = merge_with_totals(
            txn,
            GOLD,
            compute_pending_changes(txn, SOURCE_TIME, run_time),
            STATUS_SUMMARY,
        )
    job_count = summary["jobs"].alias("quantidade")
    count_delta = summary["jobs_change"].alias("quantidade_change")
    return summary.select(
        *SUMMARY_GROUPS, job_count, total_contacts(), mean_minutes(), count_delta
    )


def _mark_bronze_promoted(
    txn: Transaction, run_time: datetime, jobs: DataFrame | None = None
) -> WriteResult:
    table = txn.as_stored(BRONZE)
    return txn.replace(
        table, mark_promoted(txn.read(table), run_time, jobs), marked=count_if(PROMOTED)
    )
