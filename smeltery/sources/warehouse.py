"""Named Parquet tables under one location, with atomic multi-table commits.

Parquet supports neither row updates nor multi-table transactions, and a job must not overwrite its own
input. Jobs therefore only write new folders, then commit by publishing a small JSON manifest that lists
the folders of every table. Readers use the latest manifest, so they see all of a job's writes or none,
and a failed job needs no rollback. This module never deletes data.

Upserts are merge-on-read: only changed rows are written, and they override older rows with the same key.
A five-minute cycle's write volume therefore scales with its input, not with the warehouse. If a table's base is
bucketed by its key, so does the shuffle volume. As folders accumulate, a write compacts the newest ones of
similar size, and occasionally the whole table, so each row is rewritten a logarithmic number of times.
"""

from __future__ import annotations

import bisect
import json
import logging
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from smeltery.errors import WriteConflictError
from smeltery.operators.merge import apply_changes, first_per_key
from smeltery.operators.skew import can_broadcast, is_small
from smeltery.schemas import Table
from smeltery.sources import files
from smeltery.sources.buckets import read_bucketed, write_bucketed
from smeltery.sources.tables import read_table

# Compact when a table exceeds this many append or change folders, to bound read amplification.
MAX_CHANGE_FOLDERS = 12

# A folder is compacted with all newer folders once their total size reaches this fraction of its own.
COMBINED_AT_SHARE = 0.5

logger = logging.getLogger(__name__)

_commit_lock = threading.Lock()


@dataclass(frozen=True)
class TableLayout:
    """A table's stored columns and its folders, oldest first. With ``buckets``, the base is one bucketed folder."""

    columns: dict[str, str] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    base: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    buckets: int | None = None


class Snapshot:
    """A point-in-time view of the tables and job metadata (``notes``), pinned to the latest commit at creation."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.version = _find_latest_version(spark, location)
        manifest = (
            json.loads(files.read_text(spark, _commit_file(location, self.version)))
            if self.version
            else {}
        )
        self.tables = {
            name: TableLayout(**layout)
            for name, layout in manifest.get("tables", {}).items()
        }
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def layout(self, table: Table) -> TableLayout:
        """Return the table's storage layout, or an empty layout if it has never been written."""
        return self.tables.get(table.name, TableLayout())

    def folders(self, table: Table) -> list[str]:
        """Return the table's base and change folders, oldest first."""
        return self.layout(table).base + self.layout(table).changes

    def as_stored(self, table: Table | str) -> Table:
        """Return the definition of a table or table name, extended with every column that any job has stored."""
        if isinstance(table, str):
            table = Table(table, {}, key=tuple(self.tables[table].key))
        return table.plus(**self.layout(table).columns)

    def is_current(self, derived: Table, source: Table) -> bool:
        """Return whether ``source`` is unchanged since ``derived`` was recorded as built from it."""
        return self.notes.get(derived.name) == {source.name: self.folders(source)}

    def read(self, table: Table) -> DataFrame:
        """Read the table as of this snapshot."""
        return self._read(table, keys=None)

    def read_matching(
        self, table: Table, keys: DataFrame, key_count: int | None = None
    ) -> DataFrame:
        """Read a superset of the rows matching ``keys``, for a subsequent join on those keys.

        Small key sets are broadcast to filter the scans, so a small batch never shuffles or sorts a large table.
        The key count is checked first unless ``key_count`` is given. Keys are broadcast as fixed-size hashes.
        """
        use_broadcast = self.folders(table) and (
            is_small(keys) if key_count is None else can_broadcast(key_count)
        )
        return self._read(table, keys if use_broadcast else None)

    def _read(self, table: Table, keys: DataFrame | None) -> DataFrame:
        layout = self.layout(table)
        if layout.buckets and layout.base:
            base_df = read_bucketed(self.spark, table, layout.base[0], layout.buckets)
        else:
            base_df = read_table(self.spark, table, *layout.base)
        if not layout.changes:
            return _filter_by_key_hash(base_df, keys)
        changes_df = self._newest(table, layout.changes, keys)
        if layout.buckets:
            changes_df = changes_df.repartition(layout.buckets, *table.key)
        return apply_changes(_filter_by_key_hash(base_df, keys), changes_df, table.key)

    def _newest(
        self, table: Table, folders: list[str], keys: DataFrame | None
    ) -> DataFrame:
        layers = [
            _filter_by_key_hash(read_table(self.spark, table, folder), keys)
            for folder in reversed(folders)
        ]
        if len(layers) == 1:
            return layers[0]
        layers_with_age = [
            layer.withColumn("age", lit(age)) for age, layer in enumerate(layers)
        ]
        return first_per_key(
            reduce(DataFrame.unionByName, layers_with_age), table.key, ["age"]
        ).drop("age")


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to other jobs until it commits.

    Each write accepts aggregate metrics to compute in the same pass, and returns them with the output folder.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._tables_at_start, self._notes_at_start = dict(self.tables), dict(
            self.notes
        )

    def new_folder(self, table: Table) -> str:
        """Return a unique path for a new data folder of the table."""
        return f"{self.location}/{table.name}/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def attach(
        self, table: Table, folders: Iterable[str], buckets: int | None = None
    ) -> None:
        """Register existing folders as the table's data without copying. ``buckets`` may be set for an empty table."""
        self._lay_out(table, base=list(folders), buckets=buckets)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        buckets: int | None = None,
        **metrics: Column,
    ) -> files.WriteResult:
        """Overwrite the table, keeping its current bucket count unless ``buckets`` overrides it."""
        buckets = buckets or self.layout(table).buckets
        result = self._write_base(
            table, rows.select(*table.columns), buckets, **metrics
        )
        self._lay_out(table, base=[result.folder], buckets=buckets)
        return result

    def rewrite(
        self, table: Table | str, buckets: int | None = None
    ) -> files.WriteResult:
        """Compact the table into a single folder, preserving every stored column."""
        stored_table = self.as_stored(table)
        return self.replace(stored_table, self.read(stored_table), buckets)

    def append(
        self, table: Table, rows: DataFrame, **metrics: Column
    ) -> files.WriteResult:
        """Append rows. If the table has a key, their keys must not already exist in it."""
        layout = self.layout(table)
        stored_table = self.as_stored(table)
        if layout.buckets:
            return self.upsert(table, rows, **metrics)
        result = self._write(table, rows, **metrics)
        if result.count:
            base, to_compact = self._divide([[folder] for folder in layout.base])
            if to_compact:
                base.append(
                    self._write(
                        stored_table, read_table(self.spark, stored_table, *to_compact)
                    ).folder
                )
            self._lay_out(
                stored_table, base=[*base, result.folder], changes=layout.changes
            )
        return result

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        extra_columns: Sequence[str] = (),
        **metrics: Column,
    ) -> files.WriteResult:
        """Insert rows, replacing any existing row with the same key. Input keys must be unique.

        ``extra_columns`` are included in this write's output but are not added to the table schema.
        """
        layout = self.layout(table)
        stored_table = self.as_stored(table)
        df = rows.select(*table.columns, *extra_columns)
        if not layout.base:
            result = self._write_base(table, df, layout.buckets, **metrics)
            if result.count:
                self._lay_out(
                    stored_table, base=[result.folder], buckets=layout.buckets
                )
            return result
        result = files.write_parquet(df, self.new_folder(table), **metrics)
        if result.count:
            to_keep, to_compact = self._divide(
                [layout.base, *([folder] for folder in layout.changes)]
            )
            base = layout.base
            changes = to_keep[len(layout.base) :]
            if not to_keep:
                base = [self.rewrite(stored_table).folder]
            elif to_compact:
                changes.append(
                    self._write(
                        stored_table, self._newest(stored_table, to_compact, keys=None)
                    ).folder
                )
            self._lay_out(
                stored_table,
                base=base,
                changes=[*changes, result.folder],
                buckets=layout.buckets,
            )
        return result

    def note(self, job: str, value: Any) -> None:
        """Record a job's latest report or progress as JSON metadata, in the same commit as its data."""
        self.notes[job] = value
        logger.info("%s: %s", job, value)

    def note_derived(self, derived: Table, source: Table) -> None:
        """Record that ``derived`` is up to date with the current state of ``source``."""
        self.notes[derived.name] = {source.name: self.folders(source)}

    def commit(self) -> None:
        """Commit the changes on top of any concurrent commits to other tables."""
        tables = _changed_entries(self.tables, self._tables_at_start)
        notes = _changed_entries(self.notes, self._notes_at_start)
        with _commit_lock:
            latest = Snapshot(self.spark, self.location)
            if (
                conflicts := tables.keys()
                & _changed_entries(latest.tables, self._tables_at_start).keys()
            ):
                raise WriteConflictError(f"another job has changed {sorted(conflicts)}")
            version = latest.version + 1
            layouts = {
                name: asdict(layout)
                for name, layout in (latest.tables | tables).items()
            }
            manifest = json.dumps(
                {"version": version, "tables": layouts, "notes": latest.notes | notes},
                default=str,
            )
            try:
                files.publish_text(
                    self.spark, _commit_file(self.location, version), manifest
                )
            except FileExistsError as error:
                raise WriteConflictError(
                    "another application committed at the same moment"
                ) from error

    def _divide(self, layers: list[list[str]]) -> tuple[list[str], list[str]]:
        """Split ``layers``, ordered oldest first, into folders to keep and folders to compact."""
        split_index = len(layers)
        if len(layers) > MAX_CHANGE_FOLDERS:
            sizes = [
                sum(files.size_in_bytes(self.spark, folder) for folder in layer)
                for layer in layers
            ]
            candidates = (
                i
                for i, size in enumerate(sizes)
                if sum(sizes[i + 1 :]) >= COMBINED_AT_SHARE * size
            )
            split_index = next(candidates, len(layers) - 2)
        return list(chain(*layers[:split_index])), list(chain(*layers[split_index:]))

    def _write_base(
        self, table: Table, rows: DataFrame, buckets: int | None, **metrics: Column
    ) -> files.WriteResult:
        if buckets:
            return write_bucketed(
                rows, table, self.new_folder(table), buckets, **metrics
            )
        sorted_df = (
            rows.sortWithinPartitions(*table.sorted_by) if table.sorted_by else rows
        )
        return files.write_parquet(sorted_df, self.new_folder(table), **metrics)

    def _lay_out(self, table: Table, **layout_fields: Any) -> None:
        self.tables[table.name] = TableLayout(
            dict(table.columns), list(table.key), **layout_fields
        )

    def _write(
        self, table: Table, rows: DataFrame, **metrics: Column
    ) -> files.WriteResult:
        return files.write_parquet(
            rows.select(*table.columns), self.new_folder(table), **metrics
        )


class Warehouse:
    """A collection of tables under one location. A location with no commits is an empty warehouse."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.to_absolute_path(spark, location).rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current state, isolated from later commits."""
        return Snapshot(self.spark, self.location)

    def read(self, table: Table) -> DataFrame:
        """Read the table's latest version. Use ``snapshot`` for consistent reads across multiple tables."""
        return self.snapshot().read(table)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits normally. May raise ``WriteConflictError``."""
        transaction = Transaction(self.spark, self.location)
        yield transaction
        transaction.commit()


def _commit_file(location: str, version: int) -> str:
    return f"{location}/_commits/{version:010d}.json"


def _find_latest_version(spark: SparkSession, location: str) -> int:
    """Find the latest commit version by binary search, since versions are consecutive from 1.

    Fall back to listing commit files only if the oldest have expired, in which case the listing is short.
    """

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _commit_file(location, version))

    if is_missing(1):
        names = files.list_matching(spark, f"{location}/_commits/*.json")
        return int(names[-1].removesuffix(".json")) if names else 0
    upper_bound = 2
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect.bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
        )
        - 1
    )


def _filter_by_key_hash(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    if keys is None:
        return rows
    key_hash = xxhash64(*keys.columns)
    return rows.join(
        broadcast(keys.select(key_hash.alias("_key_hash"))),
        key_hash == col("_key_hash"),
        "left_semi",
    )


def _changed_entries(
    after: Mapping[str, Any], before: Mapping[str, Any]
) -> dict[str, Any]:
    return {
        name: value
        for name, value in after.items()
        if name not in before or value != before[name]
    }
