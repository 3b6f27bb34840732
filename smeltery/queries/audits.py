"""Queries that audit the layers, the deliveries and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.queries.inputs import read
from smeltery.reports import audits, delivery_quality, runs
from smeltery.schemas import (
    BRONZE,
    DELETE_REQUESTS,
    DELIVERIES,
    GOLD,
    LAYERS,
    RESPONSES,
    RUN_LOG,
)


def completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of Gold's size band and time-per-contact columns."""
    return audits.completeness_audit(read(spark, data_dir, GOLD))


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of Bronze, Gold and the run log, one row per table."""
    return audits.table_sizes(
        {label: read(spark, data_dir, table) for label, table in LAYERS.items()}
    )


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze, Gold and run log row counts as columns, reconciled by key."""
    return audits.layer_counts(
        *(read(spark, data_dir, table) for table in (BRONZE, GOLD, RUN_LOG))
    )


def layer_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs missing from Gold and orphaned Gold rows with no match in Bronze."""
    return audits.layer_key_audit(
        read(spark, data_dir, BRONZE), read(spark, data_dir, GOLD)
    )


def erasure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that would not be permanently erased because the source still sends them or they exist only in Gold."""
    tables = (DELETE_REQUESTS, DELIVERIES, RESPONSES, BRONZE, GOLD)
    return audits.erasure_audit(*(read(spark, data_dir, table) for table in tables))


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows that the next Gold merge would write."""
    return audits.pending_changes(
        read(spark, data_dir, BRONZE), read(spark, data_dir, GOLD)
    )


def repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete Gold rows and whether each can be repaired from Bronze."""
    return audits.repair_candidates(
        read(spark, data_dir, BRONZE), read(spark, data_dir, GOLD)
    )


def gold_writer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the changes that the four Gold writers would make to the same tables."""
    return audits.gold_writer_comparison(
        read(spark, data_dir, BRONZE), read(spark, data_dir, GOLD)
    )


def size_band_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs that the three size-band rules classify differently."""
    return audits.size_band_disagreement(read(spark, data_dir, BRONZE))


def gold_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold rows that differ from values recomputed from Bronze, listing the mismatched columns."""
    return audits.gold_drift_audit(
        read(spark, data_dir, BRONZE), read(spark, data_dir, GOLD)
    )


def gold_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row-level consistency violations in Gold per workspace."""
    return audits.gold_rule_violations(read(spark, data_dir, GOLD))


def payload_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how upserts have changed Bronze relative to each job's original payload."""
    return audits.payload_drift_audit(read(spark, data_dir, BRONZE))


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily source-to-Bronze and Bronze-to-Gold latency."""
    return audits.load_freshness(
        read(spark, data_dir, BRONZE), read(spark, data_dir, GOLD)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs delivered more than once, as exact duplicates or conflicting versions."""
    return delivery_quality.duplicate_keys(read(spark, data_dir, DELIVERIES))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks and distinct values per day for each delivered field."""
    return delivery_quality.feed_column_profile(read(spark, data_dir, DELIVERIES))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of first, newer, duplicate and stale deliveries."""
    return delivery_quality.late_arrival_report(read(spark, data_dir, DELIVERIES))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's ingestion results, promotion results and duration."""
    return runs.run_summary(read(spark, data_dir, RUN_LOG))


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily failures, overruns and overlapping runs per workflow."""
    return runs.run_health_daily(read(spark, data_dir, RUN_LOG))


def run_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which no orchestrated run succeeded."""
    return runs.run_outages(read(spark, data_dir, RUN_LOG))


def gold_run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each Gold row to the logged run that was active when it was written."""
    return runs.gold_run_lineage(
        read(spark, data_dir, GOLD), read(spark, data_dir, RUN_LOG)
    )
