"""Queries that run each batch job in a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from smeltery.operators import gold
from smeltery.plans import (
    by_day,
    erase,
    load,
    maintenance,
    orchestrate,
    polls,
    promote,
    run_log,
    setup,
)
from smeltery.plans.steps import read_with_actions
from smeltery.queries.inputs import (
    RUN_TIME,
    read_existing_layers,
    read,
    create_scratch_warehouse,
)
from smeltery.schemas import (
    BRONZE,
    DELETE_REQUESTS,
    DELIVERIES,
    GOLD,
    KEY,
    LAYERS,
    RESPONSES,
    RUN_LOG,
    STATUS,
    WORKSPACE,
)
from smeltery.session import shuffle_partitions


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, load Bronze, Gold and the run log, rerun setup, and return the row counts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    setup.set_up_warehouse(warehouse, **read_existing_layers(spark, data_dir))
    setup.set_up_warehouse(warehouse)
    return setup.count_layer_rows(warehouse)


def loader_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new jobs from the first pages, force-complete running jobs, and return Gold."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, GOLD)
    load.run_loader(warehouse, read(spark, data_dir, RESPONSES), RUN_TIME)
    return warehouse.read(GOLD)


def loader_poll_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Bronze and Gold changes, or the fetch failure, for each poll of the insert-only loader."""
    return polls.loader_polls(
        create_scratch_warehouse(spark, data_dir, BRONZE, GOLD),
        read(spark, data_dir, RESPONSES),
    )


def poll_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the polling job on recorded pulls (including errors) instead of the live feed, and return Bronze."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE)
    polls.ingest_polls(warehouse, read(spark, data_dir, RESPONSES), land=True)
    return warehouse.read(BRONZE)


def ingest_feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid records from all pages and return Bronze."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE)
    load.ingest_feed(warehouse, read(spark, data_dir, RESPONSES), RUN_TIME)
    return warehouse.read(BRONZE)


def bronze_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first delivery of each new job and return Bronze."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE)
    merge_report = load.insert_deliveries(
        warehouse, read(spark, data_dir, DELIVERIES), RUN_TIME
    )
    return read_with_actions(warehouse, BRONZE, merge_report)


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries and return Bronze."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE)
    merge_report = load.upsert_deliveries(
        warehouse, read(spark, data_dir, DELIVERIES), RUN_TIME
    )
    return read_with_actions(warehouse, BRONZE, merge_report)


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform every Bronze job into a Gold row with its metrics, flags and size band."""
    return gold.bronze_to_gold(read(spark, data_dir, BRONZE))


def promote_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote Bronze rows by source timestamp and return Gold."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, GOLD)
    merge_report = promote.promote(warehouse, RUN_TIME)
    return read_with_actions(warehouse, GOLD, merge_report)


def merge_gold_by_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze rows that are new or were loaded after their Gold row was written, and return Gold."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, GOLD)
    merge_report = promote.process_loaded(warehouse, RUN_TIME)
    return read_with_actions(warehouse, GOLD, merge_report)


def repair_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute incomplete Gold rows, insert missing ones, and return Gold."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, GOLD)
    merge_report = promote.repair(warehouse, RUN_TIME)
    return read_with_actions(warehouse, GOLD, merge_report)


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing jobs without updating existing rows, and return Gold."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, GOLD)
    merge_report = promote.merge_gold(warehouse, gold.BACKFILL, RUN_TIME)
    return read_with_actions(warehouse, GOLD, merge_report)


def gold_force_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark every job that is running in Bronze as completed in Gold, and return Gold."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, GOLD)
    merge_report = promote.merge_gold(warehouse, gold.FORCE_COMPLETE, RUN_TIME)
    return read_with_actions(warehouse, GOLD, merge_report)


def gold_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite Gold rows that have drifted from Bronze, unless they are newer than Bronze, and return Gold."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, GOLD)
    merge_report = promote.merge_gold(warehouse, gold.RESYNC, RUN_TIME)
    return read_with_actions(warehouse, GOLD, merge_report)


def promote_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket both layers by job key, merge by source timestamp without shuffling either, and return Gold."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, GOLD)
    maintenance.bucket_layers(warehouse, shuffle_partitions(spark))
    merge_report = promote.merge_gold(warehouse, gold.SOURCE_TIME, RUN_TIME)
    return read_with_actions(warehouse, GOLD, merge_report)


def bronze_mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark jobs already promoted to Gold as processed and return Bronze."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, GOLD)
    promote.mark_processed(warehouse, RUN_TIME)
    return warehouse.read(BRONZE)


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a promotion's change data feed, with before and after images of each changed row."""
    return promote.publish_change_feed(
        create_scratch_warehouse(spark, data_dir, BRONZE, GOLD), RUN_TIME
    )


def incremental_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary per workspace and status, refreshed incrementally from a promotion's changes."""
    return promote.promote_with_summary(
        create_scratch_warehouse(spark, data_dir, BRONZE, GOLD), RUN_TIME
    )


def orchestrated_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one full cycle (ingest, merge by load time and log) and return Gold."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, GOLD)
    orchestrate.run_cycle(warehouse, read(spark, data_dir, RESPONSES), RUN_TIME)
    return warehouse.read(GOLD)


def replay_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the deliveries and return Gold as if every cycle had run sequentially."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, GOLD)
    orchestrate.replay_cycles(warehouse, read(spark, data_dir, DELIVERIES))
    return warehouse.read(GOLD)


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log rows appended for the delivery cycles, with actual merge counts."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, RUN_LOG)
    return run_log.log_cycles(warehouse, read(spark, data_dir, DELIVERIES))


def refresh_gold_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition Gold by creation date, apply the deliveries, and report which partitions were rewritten."""
    return by_day.refresh_days(
        create_scratch_warehouse(spark, data_dir, GOLD),
        read(spark, data_dir, DELIVERIES),
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested jobs and return the remaining Bronze and Gold rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, GOLD)
    erase.cascade_delete(warehouse, read(spark, data_dir, DELETE_REQUESTS))
    snapshot = warehouse.snapshot()

    def read_remaining_rows(layer: str) -> DataFrame:
        return snapshot.read(LAYERS[layer]).select(
            lit(layer).alias("tabela"), KEY, WORKSPACE, STATUS
        )

    return read_remaining_rows("Bronze").unionByName(read_remaining_rows("Gold"))
