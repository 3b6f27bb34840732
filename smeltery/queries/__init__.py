"""Expose every job and report as a named query over a directory of tables.

A query is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` holds one Parquet file
or directory per table, named ``<table>.parquet``, and is treated as read-only: a query that runs a job uses
a temporary warehouse in shared scratch space and returns the job's output from there.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from smeltery.queries import analytics, audits, dashboard, feed, jobs, models, streams

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (feed, jobs, streams, dashboard, audits, analytics, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
