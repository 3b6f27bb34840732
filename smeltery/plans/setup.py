"""Create a warehouse and load existing rows into it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from smeltery.errors import InvalidInputError
from smeltery.reports.audits import table_sizes
from smeltery.reports.views import register_views
from smeltery.schemas import BRONZE, GOLD, LAYERS, RUN_LOG, Table
from smeltery.session import run_concurrently, shuffle_partitions
from smeltery.sources.warehouse import Transaction, Warehouse


def set_up_warehouse(
    warehouse: Warehouse, buckets: int | None = None, **initial_data: DataFrame
) -> None:
    """Create Bronze, Gold and the run log if they do not exist, load initial data, and register the views.

    ``initial_data`` maps table names to DataFrames. Rows whose key already exists are skipped, so setup is
    idempotent. If any table's rows fail validation, nothing is loaded.

    New Bronze and Gold tables are bucketed identically by job key so that no cycle has to shuffle either table.
    The bucket count defaults to the number of shuffle partitions.
    """
    tables = {table.name: table for table in LAYERS.values()}
    if unknown_tables := initial_data.keys() - tables.keys():
        raise InvalidInputError(f"unknown tables: {sorted(unknown_tables)}")
    with warehouse.update() as update:
        for table in tables.values():
            if table.name not in update.tables:
                update.attach(
                    table,
                    [],
                    (
                        None
                        if table is RUN_LOG
                        else buckets or shuffle_partitions(update.spark)
                    ),
                )
        run_concurrently(
            update.spark,
            *(
                partial(_insert_new_rows, update, tables[name], df)
                for name, df in initial_data.items()
            ),
        )
    register_views(update.read(BRONZE), update.read(GOLD))


def count_layer_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row counts of Bronze, Gold and the run log."""
    snapshot = warehouse.snapshot()
    return table_sizes({label: snapshot.read(table) for label, table in LAYERS.items()})


def validate_rows(table: Table, rows: DataFrame) -> None:
    """Raise ``InvalidInputError`` on a schema mismatch, a duplicate primary key or a null in a required column."""
    if mismatched_columns := set(rows.dtypes) ^ set(table.columns.items()):
        raise InvalidInputError(
            f"{table.name}: columns differ from the declared ones in {sorted(mismatched_columns)}"
        )
    has_null = expr(
        " OR ".join(f"{column} IS NULL" for column in (*table.key, *table.required))
    )
    key_counts_df = rows.groupBy(*table.key).agg(
        count("*").alias("rows"), count_if(has_null).alias("nulls")
    )
    duplicate_key_count, null_row_count = key_counts_df.agg(
        count_if(col("rows") > 1), F.sum("nulls")
    ).first()
    if null_row_count:
        raise InvalidInputError(
            f"{table.name}: {null_row_count} rows have a null in a required column"
        )
    if duplicate_key_count:
        raise InvalidInputError(
            f"{table.name}: {duplicate_key_count} primary keys are repeated"
        )


def _insert_new_rows(update: Transaction, table: Table, rows: DataFrame) -> None:
    validate_rows(table, rows)
    update.append(
        table,
        rows.join(update.read(table).select(*table.key), list(table.key), "left_anti"),
    )
