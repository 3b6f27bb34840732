"""Pipeline steps and reports shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from smeltery.operators.arrivals import (
    records_to_arrivals,
    get_rejected_deliveries,
    get_rejected_records,
)
from smeltery.operators.merge import ACTION, INSERTED, UNCHANGED
from smeltery.operators.responses import summarize_responses, is_answer
from smeltery.operators.skew import broadcast_if_small
from smeltery.schemas import (
    JOB_FIELDS,
    KEY,
    REJECTED_DELIVERIES,
    REJECTED_RECORDS,
    RUN_SUCCEEDED,
    Table,
)
from smeltery.session import run_concurrently, meanwhile, staged
from smeltery.sources.files import WriteResult
from smeltery.sources.tables import read_table
from smeltery.sources.warehouse import Snapshot, Transaction, Warehouse


@dataclass(frozen=True, kw_only=True)
class MergeReport:
    """Row counts for a merge. The ``change_set`` folder stores each written row's ``merge_action``."""

    status: str = RUN_SUCCEEDED
    inserted: int
    updated: int
    unchanged: int
    change_set: str = field(default="", compare=False)

    @property
    def written(self) -> int:
        """The number of rows inserted or updated."""
        return self.inserted + self.updated


@dataclass(frozen=True)
class ValidatedBatch:
    """Valid records from a batch of responses. ``arrivals`` has at most ``bound`` rows, including duplicates.

    While the arrivals load, background tasks write the invalid records (``quarantined``) and count all distinct
    records (``counted``).
    """

    arrivals: DataFrame
    bound: int
    quarantined: Future[WriteResult]
    counted: Future[int]

    @property
    def accepted(self) -> int:
        """The number of distinct valid records."""
        return self.counted.result() - self.rejected

    @property
    def rejected(self) -> int:
        """The number of distinct invalid records."""
        return self.quarantined.result().count

    def stored_rows(self, snapshot: Snapshot, table: Table) -> DataFrame:
        """Return the table's existing rows for this batch's job keys. The result may also include other rows."""
        return snapshot.read_matching(table, self.arrivals.select(KEY), self.bound)


@contextmanager
def admit_records(update: Transaction, checked: DataFrame) -> Iterator[ValidatedBatch]:
    """Yield the records that passed validation, and quarantine the rest in the background while the block runs.

    Parsing is the most expensive part of a load, so its result is staged to avoid recomputation. Duplicate
    responses affect only the quarantine and the counts, so only those steps deduplicate them.
    """
    with staged(
        checked.select(*REJECTED_RECORDS.columns, *JOB_FIELDS), "records"
    ) as records:
        page_lengths_df = records.rows.groupBy("response_id").agg(
            (F.max("pos") + 1).alias("length")
        )
        with (
            meanwhile(
                update.spark,
                partial(
                    update.upsert, REJECTED_RECORDS, get_rejected_records(records.rows)
                ),
            ) as quarantine_future,
            meanwhile(
                update.spark,
                lambda: page_lengths_df.agg(F.sum("length")).first()[0] or 0,
            ) as count_future,
        ):
            yield ValidatedBatch(
                records_to_arrivals(records.rows),
                records.count,
                quarantine_future,
                count_future,
            )


def get_fetch_error(responses_df: DataFrame, record_count: int) -> str | None:
    """Return an error message for the run log if feed requests were made and all failed, otherwise ``None``.

    Any record implies a successful request, so the responses are only scanned when ``record_count`` is zero.
    """
    if record_count:
        return None
    summary_df = summarize_responses(responses_df, is_answer=is_answer())
    request_count, success_count, max_status = summary_df.agg(
        count("*"), count_if("is_answer"), F.max("http_status")
    ).first()
    if success_count or not request_count:
        return None
    return f"none of {request_count} requests was answered" + (
        f"; highest status: HTTP {max_status}" if max_status else ""
    )


def quarantine_deliveries(update: Transaction, deliveries_df: DataFrame) -> int:
    """Upsert invalid deliveries into the quarantine table and return their count."""
    return update.upsert(
        REJECTED_DELIVERIES, get_rejected_deliveries(deliveries_df)
    ).count


def upsert_changes(
    update: Transaction, table: Table, changes_df: DataFrame
) -> WriteResult:
    """Upsert a change set and count its ``inserted`` rows. ``merge_action`` is not added to the table schema."""
    return update.upsert(
        table, changes_df, [ACTION], inserted=count_if(col(ACTION) == INSERTED)
    )


def merge_into(update: Transaction, table: Table, changes_df: DataFrame) -> MergeReport:
    """Upsert a change set and return the table's inserted, updated and unchanged row counts.

    The new row count is cached in the commit notes, so the next merge recounts the table only if another kind of
    job has modified it since.
    """
    size_key = f"{table.name}_size"
    cached_size = update.notes.get(size_key, {})
    count_rows = (
        (lambda: cached_size["rows"])
        if cached_size.get("folders") == update.folders(table)
        else update.read(table).count
    )
    with meanwhile(update.spark, count_rows) as initial_count_future:
        write_result = upsert_changes(update, table, changes_df)
    inserted = write_result.metrics["inserted"]
    updated = write_result.count - inserted
    unchanged = initial_count_future.result() - updated
    update.note(
        size_key,
        {"rows": unchanged + write_result.count, "folders": update.folders(table)},
    )
    return MergeReport(
        inserted=inserted,
        updated=updated,
        unchanged=unchanged,
        change_set=write_result.folder,
    )


def append_new_rows(
    update: Transaction,
    table: Table,
    df: DataFrame,
    lookup_column: str,
    **metrics: Column,
) -> WriteResult:
    """Append distinct rows that are not already in the table. ``lookup_column`` narrows the read of existing rows."""
    incoming_df = df.select(*table.columns)
    existing_df = update.read_matching(
        table, incoming_df.select(lookup_column)
    ).withColumn("seen", lit(True))
    grouped = incoming_df.unionByName(existing_df, allowMissingColumns=True).groupBy(
        *table.columns
    )
    return update.append(
        table, grouped.agg(count("seen").alias("seen")).filter("seen = 0"), **metrics
    )


def read_with_actions(
    warehouse: Warehouse, table: Table, merge_report: MergeReport
) -> DataFrame:
    """Read the table with each row's ``merge_action`` from the given merge."""
    actions_table = table.only(*table.key).plus(**{ACTION: "string"})
    actions_df = broadcast_if_small(
        read_table(warehouse.spark, actions_table, merge_report.change_set),
        merge_report.written,
    )
    return (
        warehouse.read(table)
        .join(actions_df, list(table.key), "left")
        .fillna({ACTION: UNCHANGED})
    )


def replace_tables(update: Transaction, **tables: DataFrame) -> dict[str, DataFrame]:
    """Create or overwrite the named derived tables and return their stored contents by name."""
    write_tasks = [
        partial(update.replace, Table(name, dict(df.dtypes)), df)
        for name, df in tables.items()
    ]
    return {
        name: write_result.rows
        for name, write_result in zip(
            tables, run_concurrently(update.spark, *write_tasks)
        )
    }


def read_published(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table written by ``replace_tables``."""
    snapshot = warehouse.snapshot()
    return snapshot.read(snapshot.as_stored(name))


def publish(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Write one derived table in its own transaction and return its stored contents."""
    with warehouse.update() as update:
        return replace_tables(update, **{name: df})[name]
