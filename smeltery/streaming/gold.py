"""Streams that incrementally update Gold and the dashboard tables from job versions.

A running count over versions would count a job once per update. Instead each batch adjusts the stored
totals by the delta between the Gold rows that it replaced and those that it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators.arrivals import deliveries_to_arrivals
from smeltery.operators.totals import define_totals_table
from smeltery.operators.versions import (
    TRACKED_GOLD,
    select_candidate_versions,
    compute_version_changes,
)
from smeltery.plans.promote import merge_with_totals
from smeltery.plans.steps import replace_tables, upsert_changes
from smeltery.reports import kpis
from smeltery.schemas import DELIVERIES, KEY
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming.runner import (
    EVERY_CYCLE,
    MicroBatch,
    Schedule,
    start_file_stream,
)

OVERVIEW_TOTALS = define_totals_table("overview_totals", kpis.OVERVIEW_GROUPS)
WORKSPACE_TOTALS = define_totals_table("workspace_totals", kpis.RANKING_GROUPS)


def start_gold_updates(
    warehouse: Warehouse, deliveries_folder: str, schedule: Schedule = EVERY_CYCLE
) -> StreamingQuery:
    """Upsert landed deliveries into Gold, ignoring stale versions and inserting new jobs even if they arrive late."""

    def process_batch(batch: MicroBatch) -> int:
        return upsert_changes(
            batch.update, TRACKED_GOLD, _compute_batch_changes(batch)
        ).count

    return start_file_stream(
        warehouse,
        "gold_updates",
        DELIVERIES,
        deliveries_folder,
        process_batch,
        schedule,
    )


def start_overview(
    warehouse: Warehouse, deliveries_folder: str, schedule: Schedule = EVERY_CYCLE
) -> StreamingQuery:
    """Update Gold and refresh the KPIs and distributions in the ``overview`` table."""

    def process_batch(batch: MicroBatch) -> None:
        totals = merge_with_totals(
            batch.update, TRACKED_GOLD, _compute_batch_changes(batch), OVERVIEW_TOTALS
        )
        replace_tables(batch.update, overview=kpis.overview_sections(totals))

    return start_file_stream(
        warehouse,
        "gold_overview",
        DELIVERIES,
        deliveries_folder,
        process_batch,
        schedule,
    )


def start_ranking(
    warehouse: Warehouse, deliveries_folder: str, schedule: Schedule = EVERY_CYCLE
) -> StreamingQuery:
    """Update Gold and refresh the ``workspace_measures`` and ``top_workspaces`` tables."""

    def process_batch(batch: MicroBatch) -> None:
        totals = merge_with_totals(
            batch.update, TRACKED_GOLD, _compute_batch_changes(batch), WORKSPACE_TOTALS
        )
        measures = kpis.ranking_measures(totals)
        replace_tables(
            batch.update,
            workspace_measures=measures,
            top_workspaces=kpis.top_workspaces(measures),
        )

    return start_file_stream(
        warehouse,
        "gold_ranking",
        DELIVERIES,
        deliveries_folder,
        process_batch,
        schedule,
    )


def _compute_batch_changes(batch: MicroBatch) -> DataFrame:
    existing_rows = batch.update.read_matching(TRACKED_GOLD, batch.rows.select(KEY))
    return compute_version_changes(
        existing_rows, select_candidate_versions(deliveries_to_arrivals(batch.rows))
    )
