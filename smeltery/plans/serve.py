"""Jobs that publish Gold to downstream consumers as dashboard tables and a CSV listing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from smeltery.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from smeltery.plans.steps import replace_tables
from smeltery.reports import kpis, listing
from smeltery.schemas import GOLD, Table
from smeltery.sources.warehouse import Warehouse

LISTING_EXPORT = Table(
    "listing_csv", {listing.POSITION: "bigint", "page_no": "bigint", **GOLD.columns}
)

# RFC 4180 quoting, with no trimming or rounding. Null is written as an empty field and the empty string as "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **MICROSECOND_TIMESTAMP_OPTIONS,
}


def refresh_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Atomically publish the overview, top workspaces and recent jobs tables from a single Gold snapshot."""
    with warehouse.update() as txn:
        gold = txn.read(GOLD)
        return replace_tables(
            txn,
            dashboard_overview=kpis.overview(gold),
            dashboard_top_workspaces=kpis.top_workspaces(kpis.workspace_measures(gold)),
            dashboard_recent_jobs=listing.recent_jobs_panel(gold),
        )


def export_listing(warehouse: Warehouse) -> str:
    """Export the full listing as CSV, replacing the previous export, and return the output folder.

    Reading the files in filename order yields the jobs in listing order.
    """
    with warehouse.update() as txn:
        folder = txn.new_folder(LISTING_EXPORT)
        listing.numbered_listing(txn.read(GOLD)).write.options(**_CSV_OPTIONS).csv(
            folder
        )
        txn.attach(LISTING_EXPORT, [folder])
    return folder


def read_export(warehouse: Warehouse) -> DataFrame:
    """Read the latest CSV export, preserving the Gold values exactly."""
    # Spark reads a field equal to nullValue as null even when quoted, so use a sentinel that won't occur in the data.
    reader = warehouse.spark.read.options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.schema(LISTING_EXPORT.ddl).csv(
        warehouse.snapshot().folders(LISTING_EXPORT)
    )
