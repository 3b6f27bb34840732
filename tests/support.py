"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from smeltery import schemas
from smeltery.schemas import Table
from smeltery.sources.warehouse import Warehouse

Record = dict[str, Any]

INPUT_TABLES = (
    schemas.RESPONSES,
    schemas.DELIVERIES,
    schemas.BRONZE,
    schemas.GOLD,
    schemas.RUN_LOG,
    schemas.DELETE_REQUESTS,
    schemas.LISTING_REQUESTS,
)

# One hour before daylight saving time starts in the test session's time zone.
START = datetime(2025, 3, 9, 1)

MAX_CONCURRENCY = 6

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def job_key(number: int) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_OID, str(number)))


def job(key: str | None, **fields: Any) -> Record:
    """Build a row for any job table, with defaults for the required columns."""
    default_timestamps = dict.fromkeys(
        (schemas.FIRST_LOADED, schemas.LAST_LOADED, schemas.STAMP), START
    )
    return {schemas.KEY: key, schemas.WORKSPACE: "w", **default_timestamps, **fields}


def make_response(response_id: int, body: Any, **columns: Any) -> Record:
    """Build a response row, for page 1 by default. The body is serialized as JSON unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {"pull_id": 1, "cycle_at": START, "page": 1, "http_status": 200}
    return {"response_id": response_id, "body": body_text, **defaults, **columns}


def make_arrow_table(table: Table, rows: Iterable[Record]) -> pa.Table:
    arrow_types = {
        column: _ARROW_TYPES.get(sql_type)
        or pa.decimal128(*map(int, re.findall(r"\d+", sql_type)))
        for column, sql_type in table.columns.items()
    }
    return pa.Table.from_pylist(list(rows), pa.schema(arrow_types))


def make_df(spark: SparkSession, table: Table, rows: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def seed_table(warehouse: Warehouse, table: Table, rows: Iterable[Record]) -> None:
    with warehouse.update() as update:
        update.replace(table, make_df(warehouse.spark, table, rows).coalesce(1))


def write_tables(data_dir: Path, rows_by_table: Mapping[str, list[Record]]) -> Path:
    """Write each input table as Parquet and return ``data_dir``. Tables not in ``rows_by_table`` are written empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return data_dir


def records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def by_key(df: DataFrame, column: str, key: str = schemas.KEY) -> dict[Any, Any]:
    rows = records(df.select(key, column))
    assert len(rows) == len({row[key] for row in rows}), "a key is repeated"
    return {row[key]: row[column] for row in rows}


def run_duckdb_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(
                str(data_dir / f"{table.name}.parquet")
            ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result, ignoring row order."""
    actual = df.toArrow()
    expected = run_duckdb_sql(sql, data_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_records(actual.to_pylist(), expected.to_pylist())


def assert_same_records(actual: Iterable[Record], expected: Iterable[Record]) -> None:
    def to_hashable(row: Record) -> tuple:
        return tuple(
            repr(value) if isinstance(value, list | dict) else value
            for value in row.values()
        )

    actual_counts, expected_counts = (
        Counter(map(to_hashable, rows)) for rows in (actual, expected)
    )
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected: {unexpected[:2]}\n{len(missing)} missing: {missing[:2]}"


def run_checks_concurrently(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    check: Callable[[SparkSession, str], None],
) -> dict[str, Future]:
    """Run ``check`` for each selected test using the requesting fixture; return completed futures by ``name`` param.

    On small tables, single-threaded query planning dominates the runtime, so the checks run concurrently.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENCY) as pool:
        return {name: pool.submit(check, spark.newSession(), name) for name in names}
