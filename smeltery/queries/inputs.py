"""Helpers for reading query inputs from a data directory.

As the queries' entry point to the data, this module also configures externally created Spark sessions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.schemas import LAYERS, Table
from smeltery.session import allow_duplicate_json_keys, create_scratch_folder
from smeltery.sources.tables import read_table
from smeltery.sources.warehouse import Warehouse

# Queries run their jobs with a fixed timestamp so that results are reproducible.
RUN_TIME = datetime(2025, 4, 7)


def location(data_dir: str, table: Table) -> str:
    """Return the table's Parquet path under ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the table with its declared schema."""
    allow_duplicate_json_keys(spark)
    return read_table(spark, table, location(data_dir, table))


def read_existing_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return Bronze, Gold and the run log by name, inferring schemas from the files so they can be validated."""
    return {
        table.name: spark.read.parquet(location(data_dir, table))
        for table in LAYERS.values()
    }


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in scratch space and attach the given tables without copying their data."""
    allow_duplicate_json_keys(spark)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    if tables:
        with warehouse.update() as update:
            for table in tables:
                update.attach(table, [location(data_dir, table)])
    return warehouse
