"""Queries that serve Gold data to the dashboard, the job listing and SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans import serve
from smeltery.queries.inputs import read, create_scratch_warehouse
from smeltery.reports import kpis, listing, views
from smeltery.schemas import BRONZE, GOLD, LISTING_REQUESTS


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level KPIs: job count, success rate, durations and contacts."""
    return kpis.kpi_summary(read(spark, data_dir, GOLD))


def stats_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job count, share, contacts and mean duration per status."""
    return kpis.stats_by_status(read(spark, data_dir, GOLD))


def stats_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job count, share, contacts and mean duration per size band, in band order."""
    return kpis.stats_by_size(read(spark, data_dir, GOLD))


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven KPIs and both distributions as one nested row from a single scan, with zeros for empty Gold."""
    return kpis.overview(read(spark, data_dir, GOLD))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for every combination of type, status and size band, with subtotals."""
    return kpis.kpi_cube(read(spark, data_dir, GOLD))


def workspace_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all workspaces by contact count."""
    return kpis.workspace_ranking(read(spark, data_dir, GOLD))


def top_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten workspaces by contact count."""
    return kpis.top_workspaces(kpis.workspace_measures(read(spark, data_dir, GOLD)))


def list_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of jobs for each saved listing request."""
    return listing.list_jobs(
        read(spark, data_dir, GOLD), read(spark, data_dir, LISTING_REQUESTS)
    )


def list_jobs_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination metadata for each saved listing request."""
    return listing.compute_page_metadata(
        read(spark, data_dir, GOLD), read(spark, data_dir, LISTING_REQUESTS)
    )


def listing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one listing page of the first five completed jobs, with pagination metadata on each row."""
    return listing.flatten_listing_page(
        listing.listing_page(
            read(spark, data_dir, GOLD), page=1, limit=5, status="CONCLUIDO"
        )
    )


def recent_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most recently loaded Bronze jobs, with metrics and size band."""
    return listing.recent_bronze(read(spark, data_dir, BRONZE))


def recent_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently written Gold jobs."""
    return listing.recent_gold(read(spark, data_dir, GOLD))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three dashboard tables and return the recent jobs table."""
    return serve.refresh_dashboard(create_scratch_warehouse(spark, data_dir, GOLD))[
        "dashboard_recent_jobs"
    ]


def export_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full listing as CSV and read it back."""
    warehouse = create_scratch_warehouse(spark, data_dir, GOLD)
    serve.export_listing(warehouse)
    return serve.read_export(warehouse)


def sql_views_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL views and query how far Gold's status counts lag behind Bronze's."""
    views.register_views(read(spark, data_dir, BRONZE), read(spark, data_dir, GOLD))
    return views.status_lag(spark)
