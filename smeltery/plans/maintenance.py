"""Warehouse maintenance: compaction, bucketing and finding folders to expire."""

from __future__ import annotations

from functools import partial

from smeltery.plans.by_day import GOLD_BY_DAY
from smeltery.plans.serve import LISTING_EXPORT
from smeltery.schemas import BRONZE, GOLD, Table
from smeltery.session import run_concurrently
from smeltery.sources.files import list_matching
from smeltery.sources.warehouse import Warehouse


def compact(
    warehouse: Warehouse, table: Table | str, buckets: int | None = None
) -> str:
    """Rewrite a table into a single Parquet folder so reads need no join, and return its path.

    Extra columns that merges and streams wrote beyond the declared schema are preserved.
    """
    with warehouse.update() as txn:
        return txn.rewrite(table, buckets).folder


def compact_all(warehouse: Warehouse) -> dict[str, str]:
    """Compact tables fragmented across multiple folders, and return the new folders by table name."""
    excluded_tables = (GOLD_BY_DAY.name, LISTING_EXPORT.name)
    return {
        name: compact(warehouse, name)
        for name, layout in warehouse.snapshot().tables.items()
        if len(layout.base + layout.changes) > 1 and name not in excluded_tables
    }


def bucket_layers(warehouse: Warehouse, buckets: int) -> list[str]:
    """Bucket Bronze and Gold identically by job key, and return their new folders.

    Subsequent loads shuffle only their input, and promotions, repairs and audits use a bucketed join between
    the two layers. Each bucket is read by one task, so aim for a few hundred megabytes per bucket.
    """
    return run_concurrently(
        warehouse.spark,
        *(partial(compact, warehouse, table, buckets) for table in (BRONZE, GOLD)),
    )


def superseded_folders(warehouse: Warehouse) -> list[str]:
    """List the warehouse folders that the latest commit does not reference.

    They can be expired once no running job or reader of an older snapshot needs them.
    """
    snapshot = warehouse.snapshot()
    superseded = []
    for name in list_matching(warehouse.spark, f"{warehouse.location}/[^_]*"):
        # A table references either a write's output folder or a day partition inside it.
        in_use = {
            part
            for folder in snapshot.folders(Table(name, {}))
            for part in folder.split("/")[-2:]
        }
        subfolders = list_matching(warehouse.spark, f"{warehouse.location}/{name}/*")
        superseded += [
            f"{warehouse.location}/{name}/{subfolder}"
            for subfolder in subfolders
            if subfolder not in in_use
        ]
    return superseded
