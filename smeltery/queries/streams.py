"""Queries that run each streaming job in a scratch warehouse until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.steps import read_published
from smeltery.queries.inputs import location, create_scratch_warehouse
from smeltery.schemas import BRONZE, DELIVERIES, GOLD, RESPONSES
from smeltery.streaming import bronze, cycles, events, gold, recovery
from smeltery.streaming.runner import AVAILABLE_NOW


def stream_loader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses, insert the new jobs, and return Bronze."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE)
    bronze.start_loader(
        warehouse, location(data_dir, RESPONSES), AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.read(BRONZE)


def stream_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries as a stream and return Bronze."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE)
    bronze.start_upserts(
        warehouse, location(data_dir, DELIVERIES), AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.read(BRONZE)


def stream_orchestrated_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses into an empty warehouse and return Gold."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    cycles.start_cycles(
        warehouse, location(data_dir, RESPONSES), AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.read(GOLD)


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load mid-batch, restart it, and return a reconciliation of all deliveries."""
    return recovery.run_recovery_drill(
        create_scratch_warehouse(spark, data_dir), location(data_dir, DELIVERIES)
    )


def stream_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job versions into Gold, skipping stale versions, and return Gold."""
    warehouse = create_scratch_warehouse(spark, data_dir, GOLD)
    gold.start_gold_updates(
        warehouse, location(data_dir, DELIVERIES), AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.read(GOLD)


def stream_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs and distributions, refreshed as job versions stream into Gold."""
    warehouse = create_scratch_warehouse(spark, data_dir, GOLD)
    gold.start_overview(
        warehouse, location(data_dir, DELIVERIES), AVAILABLE_NOW
    ).awaitTermination()
    return read_published(warehouse, "overview")


def stream_workspace_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workspace's ranking metrics, refreshed as job versions stream into Gold."""
    warehouse = create_scratch_warehouse(spark, data_dir, GOLD)
    gold.start_ranking(
        warehouse, location(data_dir, DELIVERIES), AVAILABLE_NOW
    ).awaitTermination()
    return read_published(warehouse, "workspace_measures")


def stream_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the delivery stream and return one row per job version."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    events.start_distinct_versions(
        warehouse, location(data_dir, DELIVERIES), AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.read(events.JOB_VERSIONS)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate over a one-hour sliding event-time window, with alerts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    events.start_failure_alerts(
        warehouse, location(data_dir, DELIVERIES), AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.read(events.FAILURE_WINDOWS)


def stream_stalled_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs that started but reported no terminal status within six hours."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    events.start_stall_alerts(
        warehouse, location(data_dir, DELIVERIES), AVAILABLE_NOW
    ).awaitTermination()
    return warehouse.read(events.STALLED_JOBS)
