"""Normalise input records into arrivals: typed job versions with an ingestion order.

Feed records and typed deliveries are both converted to rows with the eight job fields, ``cycle_at`` and
the sortable struct ``arrival``, so the loaders are independent of the source format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from smeltery.functions.text import concat_matching_labels
from smeltery.operators.records import is_valid
from smeltery.schemas import CYCLE, KEY, PAYLOAD, REJECTED_RECORDS, WORKSPACE

ARRIVAL = "arrival"
ARRIVAL_TYPE = "struct<cycle_at: timestamp_ntz, source_id: bigint, pos: int>"


def is_valid_delivery() -> Column:
    """Return whether a delivery has a non-null job key and workspace, both required for loading."""
    return col(KEY).isNotNull() & col(WORKSPACE).isNotNull()


def deliveries_to_arrivals(deliveries: DataFrame) -> DataFrame:
    """Convert valid deliveries to arrivals. Duplicates are retained because all loaders tolerate them."""
    return deliveries.filter(is_valid_delivery()).withColumn(
        ARRIVAL, _arrival_key(col("arrival_id"), lit(0))
    )


def get_rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return deduplicated invalid deliveries with their rejection reasons."""
    reasons = concat_matching_labels(
        {"bad_id": col(KEY).isNull(), "bad_workspace": col(WORKSPACE).isNull()}
    )
    return (
        deliveries.filter(~is_valid_delivery())
        .distinct()
        .withColumn("reasons", reasons)
    )


def records_to_arrivals(validated_records: DataFrame) -> DataFrame:
    """Convert feed records that passed validation to arrivals, using the record's JSON as the payload."""
    return validated_records.filter(is_valid()).withColumns(
        {
            ARRIVAL: _arrival_key(col("response_id"), col("pos")),
            PAYLOAD: col("record_json"),
        }
    )


def get_rejected_records(validated_records: DataFrame) -> DataFrame:
    """Return deduplicated feed records that failed validation."""
    return (
        validated_records.filter(~is_valid())
        .select(*REJECTED_RECORDS.columns)
        .distinct()
    )


def _arrival_key(source_id: Column, pos: Column) -> Column:
    return struct(CYCLE, source_id.alias("source_id"), pos.alias("pos"))
