"""Gold partitioned by creation day, where late-arriving deliveries rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from smeltery.functions.times import day_of
from smeltery.operators.arrivals import deliveries_to_arrivals
from smeltery.operators.merge import (
    apply_changes,
    to_change_feed,
    prune_previous_columns,
)
from smeltery.operators.versions import (
    FIRST,
    NEWEST,
    TRACKED_GOLD,
    select_candidate_versions,
    compute_version_changes,
)
from smeltery.schemas import CREATED, GOLD, KEY, UPDATED
from smeltery.session import cached
from smeltery.sources.files import list_matching
from smeltery.sources.partitions import count_partition_rows
from smeltery.sources.tables import read_table
from smeltery.sources.warehouse import Snapshot, Transaction, Warehouse

GOLD_BY_DAY = replace(GOLD, name="gold_by_creation_day")

DAY = "created_day"
UNDATED = "undated"


def store_by_day(warehouse: Warehouse, gold: DataFrame) -> None:
    """Overwrite ``GOLD_BY_DAY`` with the given Gold rows."""
    with warehouse.update() as txn:
        txn.attach(GOLD_BY_DAY, _write_day_partitions(txn, gold))
        txn.note_derived(GOLD_BY_DAY, GOLD)


def get_day_partitions(snapshot: Snapshot) -> dict[str, str]:
    """Return the path of each non-empty partition, keyed by ISO date or ``UNDATED``."""
    return {path.rpartition("=")[2]: path for path in snapshot.folders(GOLD_BY_DAY)}


def read_days(snapshot: Snapshot, days: Iterable[str]) -> DataFrame:
    """Read the jobs created on the given days, without accessing other partitions."""
    paths = get_day_partitions(snapshot)
    return read_table(
        snapshot.spark, GOLD_BY_DAY, *(paths[day] for day in days if day in paths)
    )


def refresh_days(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries by source timestamp into Gold and its day-partitioned copy.

    The copy is rebuilt first if it is missing or stale because another job changed Gold. A new version may move a job
    to another day, which rewrites both partitions. Empty partitions are dropped. Returns each day's row counts before
    and after, and whether it was rewritten.
    """
    if not warehouse.snapshot().is_current(GOLD_BY_DAY, GOLD):
        store_by_day(warehouse, warehouse.read(GOLD))
    with warehouse.update() as txn:
        paths_before = txn.folders(GOLD_BY_DAY)
        existing_df = txn.read(replace(TRACKED_GOLD, name=GOLD_BY_DAY.name))
        # Prune columns explicitly; otherwise Spark would shuffle and sort every column of the replaced rows.
        target_df = existing_df.select(KEY, CREATED, UPDATED, FIRST, NEWEST)
        changes_df = compute_version_changes(
            target_df, select_candidate_versions(deliveries_to_arrivals(deliveries))
        )
        with cached(
            prune_previous_columns(changes_df.drop(FIRST, NEWEST), [CREATED])
        ) as pruned_df:
            change_feed_df = to_change_feed(pruned_df, [CREATED])
            affected_days = rewrite_day_partitions(
                txn, change_feed_df, lambda rows: apply_changes(rows, pruned_df)
            )
            txn.upsert(GOLD, pruned_df)
        txn.note_derived(GOLD_BY_DAY, GOLD)
    return _count_rows_by_day(txn, paths_before, set(affected_days))


def rewrite_day_partitions(
    txn: Transaction, jobs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Rewrite the partitions for the creation days in ``jobs`` using ``transform``, and return those days."""
    affected_days = [
        day for (day,) in jobs.select(_day_partition_value()).distinct().collect()
    ]
    unchanged_paths = [
        path
        for day, path in get_day_partitions(txn).items()
        if day not in affected_days
    ]
    txn.attach(
        GOLD_BY_DAY,
        unchanged_paths
        + _write_day_partitions(txn, transform(read_days(txn, affected_days))),
    )
    return affected_days


def _count_rows_by_day(
    snapshot: Snapshot, paths_before: list[str], affected_days: set[str]
) -> DataFrame:
    """Count each day's rows before and after a rewrite. Unaffected partitions keep their files and are counted once."""
    rewritten_paths = [
        path
        for day, path in get_day_partitions(snapshot).items()
        if day in affected_days
    ]
    old_counts, new_counts = (
        count_partition_rows(snapshot.spark, paths, DAY)
        for paths in (paths_before, rewritten_paths)
    )
    days = sorted(old_counts.keys() | new_counts.keys())
    stats = {
        DAY: days,
        "rows_before": [old_counts.get(day, 0) for day in days],
        "rows_after": [
            (new_counts if day in affected_days else old_counts).get(day, 0)
            for day in days
        ],
        "rewritten": [day in affected_days for day in days],
    }
    schema = f"{DAY} string, rows_before bigint, rows_after bigint, rewritten boolean"
    return snapshot.spark.createDataFrame(pa.table(stats), schema).withColumn(
        DAY, col(DAY).try_cast("date")
    )


def _day_partition_value() -> Column:
    return coalesce(day_of(CREATED).cast("string"), lit(UNDATED))


def _write_day_partitions(txn: Transaction, rows: DataFrame) -> list[str]:
    """Write rows partitioned by day and return the partition paths.

    Rebalancing keeps a small partition in one file and splits a large one across as many tasks as needed.
    """
    output_path = txn.new_folder(GOLD_BY_DAY)
    output_df = rows.select(*GOLD.columns, _day_partition_value().alias(DAY))
    output_df.hint("rebalance", DAY).write.partitionBy(DAY).parquet(output_path)
    return [
        f"{output_path}/{name}"
        for name in list_matching(txn.spark, f"{output_path}/{DAY}=*")
    ]
