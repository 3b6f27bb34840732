"""Queries on the feed's raw responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators import arrivals, records, responses
from smeltery.plans import erase, landing, load
from smeltery.queries.inputs import read, create_scratch_warehouse
from smeltery.reports import feed_quality
from smeltery.schemas import (
    CYCLE,
    DELETE_REQUESTS,
    JOB_FIELDS,
    REJECTED_RECORDS,
    RESPONSES,
)
from smeltery.session import create_scratch_folder
from smeltery.sources.archive import archive_responses, read_archive


def fetch_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate through each recorded pull with bounded retries and return one row per requested page."""
    return landing.fetch_recorded_pulls(
        create_scratch_warehouse(spark, data_dir), read(spark, data_dir, RESPONSES)
    )


def read_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the responses, read them back, and classify them as data pages, errors or corrupt bodies."""
    archive_dir = create_scratch_folder(spark, "archive")
    archive_responses(read(spark, data_dir, RESPONSES), archive_dir)
    return landing.inspect_responses(
        create_scratch_warehouse(spark, data_dir), read_archive(spark, archive_dir)
    )


def purge_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the responses, purge the jobs with delete requests, and return the purged archive."""
    archive_dir = create_scratch_folder(spark, "archive")
    purged_dir = create_scratch_folder(spark, "purged")
    archive_responses(read(spark, data_dir, RESPONSES), archive_dir)
    return erase.purge_archive(
        spark, archive_dir, read(spark, data_dir, DELETE_REQUESTS), purged_dir
    )


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten pages into one row per record, with its feed position and raw ID."""
    return records.with_raw_id(_read_distinct_records(spark, data_dir))


def normalize_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job fields of each JSON object record as strings, resolving English field aliases."""
    normalized_df = records.normalize_aliases(_read_distinct_records(spark, data_dir))
    return normalized_df.filter(records.is_json_object()).select(
        "response_id", "pos", *JOB_FIELDS, "aliases_used"
    )


def land_bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records as typed Bronze rows and quarantine the invalid ones."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load.land_records(warehouse, read(spark, data_dir, RESPONSES))
    return warehouse.read(load.LANDED_RECORDS)


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail Bronze validation, each with all its rejection reasons."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load.sort_out_records(warehouse, read(spark, data_dir, RESPONSES))
    return warehouse.read(REJECTED_RECORDS).drop(CYCLE)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records per day and reason, with the first occurrence in each group."""
    validated_df = records.validate_with_aliases(read(spark, data_dir, RESPONSES))
    return feed_quality.quarantine_summary(arrivals.get_rejected_records(validated_df))


def pull_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pull's reported page and record counts with the counts received."""
    return feed_quality.pull_completeness_audit(read(spark, data_dir, RESPONSES))


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, throttled, failed and recovered requests per hour."""
    return feed_quality.feed_health_hourly(read(spark, data_dir, RESPONSES))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types observed in the feed, and when each was first seen."""
    return feed_quality.feed_schema_drift(read(spark, data_dir, RESPONSES))


def _read_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.flatten_pages(
        responses.deduplicate_responses(read(spark, data_dir, RESPONSES))
    )
