"""Build and append run log entries. Ids are derived from the run name, so logging a run is idempotent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    least,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from smeltery.functions.text import name_uuid
from smeltery.functions.times import MICROSECOND_TIMESTAMP_OPTIONS, as_timestamp_ntz
from smeltery.operators.arrivals import is_valid_delivery
from smeltery.schemas import (
    BRONZE,
    CYCLE,
    KEY,
    ORCHESTRATOR,
    RUN_END,
    RUN_FAILED,
    RUN_LOG,
    RUN_START,
    RUN_SUCCEEDED,
)
from smeltery.sources.warehouse import Transaction, Warehouse

MAX_LOGGED_COUNT = 2**31 - 1


def run_id(name: Column) -> Column:
    """Return the deterministic log id for a run name."""
    return name_uuid(lit(ORCHESTRATOR), name)


def build_log_entries(runs: DataFrame) -> DataFrame:
    """Build run log entries for finished runs.

    Each run needs a unique ``name``, ``start``, ``end``, and the counts ``accepted``, ``rejected`` and
    ``gold_rows``. ``keys_inserted``, ``keys_updated`` and ``error`` are optional; a non-null ``error`` marks the run
    as failed. The log's count columns are capped at ``MAX_LOGGED_COUNT``; the details JSON has the exact counts.
    """
    error = col("error") if "error" in runs.columns else lit(None).cast("string")
    status = when(error.isNull(), RUN_SUCCEEDED).otherwise(RUN_FAILED).alias("status")
    start = col("start").alias(RUN_START)
    end = col("end").alias(RUN_END)
    accepted = zeroifnull("accepted")
    rejected = zeroifnull("rejected")
    gold_rows = col("gold_rows")
    key_counts = [
        column for column in ("keys_inserted", "keys_updated") if column in runs.columns
    ]
    ingestion = struct(
        status,
        accepted.alias("registros_processados"),
        rejected.alias("registros_rejeitados"),
        *key_counts,
    )
    promotion = struct(
        lit(RUN_SUCCEEDED).alias("status"), gold_rows.alias("registros_gold")
    )
    steps = [
        ingestion.alias("ingestao"),
        when(gold_rows.isNotNull(), promotion).alias("processamento"),
    ]
    return runs.select(
        run_id(col("name")).alias("id"),
        lit(ORCHESTRATOR).alias("workflow_name"),
        status,
        start,
        end,
        least(accepted, lit(MAX_LOGGED_COUNT))
        .cast("int")
        .alias("quantidade_processada"),
        least(rejected, lit(MAX_LOGGED_COUNT)).cast("int").alias("quantidade_erros"),
        error.alias("mensagem_erro"),
        to_json(struct(start, *steps, end), MICROSECOND_TIMESTAMP_OPTIONS).alias(
            "detalhes"
        ),
    )


def build_log_entry(
    spark: SparkSession,
    name: str,
    start: datetime,
    end: datetime,
    error: str | None = None,
    **counts: int | None,
) -> DataFrame:
    """Build the log entry for a single run. See ``build_log_entries``."""
    literals = {column: lit(value).cast("bigint") for column, value in counts.items()}
    literals |= {
        "name": lit(name),
        "start": as_timestamp_ntz(start),
        "end": as_timestamp_ntz(end),
        "error": lit(error).cast("string"),
    }
    return build_log_entries(spark.range(1, numPartitions=1).withColumns(literals))


def append_entries(txn: Transaction, entries: DataFrame) -> DataFrame:
    """Append entries that are not already in the log, and return the written rows."""
    return txn.append(
        RUN_LOG, entries.join(txn.read(RUN_LOG).select("id"), "id", "left_anti")
    ).rows


def log_cycles(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Log one run per delivery cycle, and return the new entries with their merge counts.

    Counts are computed as if the cycles were upserted in order into the current Bronze table.
    """
    with warehouse.update() as txn:
        appended = append_entries(
            txn, build_log_entries(cycle_counts(deliveries, txn.read(BRONZE)))
        )
    details = from_json(
        "detalhes", "ingestao struct<keys_inserted: bigint, keys_updated: bigint>"
    )
    with_counts = appended.withColumn("counts", details["ingestao"]).select(
        "*", "counts.*"
    )
    return with_counts.drop("counts", RUN_END, "mensagem_erro", "detalhes")


def cycle_counts(deliveries: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compute run counts per cycle. A key not in Bronze counts as inserted in the first cycle that contains it."""
    valid_deliveries = deliveries.filter(is_valid_delivery())
    arrivals = deliveries.select(
        "arrival_id", CYCLE, is_valid_delivery().alias("usable")
    ).distinct()
    first_seen = valid_deliveries.groupBy(KEY).agg(F.min(CYCLE).alias(CYCLE))
    key_counts = valid_deliveries.groupBy(CYCLE).agg(count_distinct(KEY).alias("keys"))
    insert_counts = (
        first_seen.join(bronze, KEY, "left_anti")
        .groupBy(CYCLE)
        .agg(count("*").alias("keys_inserted"))
    )
    return (
        arrivals.groupBy(CYCLE)
        .agg(
            count_if("usable").alias("accepted"),
            count_if(~col("usable")).alias("rejected"),
        )
        .join(key_counts, CYCLE, "left")
        .join(insert_counts, CYCLE, "left")
        .fillna(0)
        .withColumns(dict.fromkeys(("name", "start", "end"), col(CYCLE)))
        .withColumns(
            {
                "keys_updated": col("keys") - col("keys_inserted"),
                "gold_rows": lit(None).cast("bigint"),
            }
        )
    )
