"""Tests that streaming results match batch results regardless of batching, arrival order and restarts."""

from __future__ import annotations

import os
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from smeltery import schemas as s
from smeltery.plans.maintenance import bucket_layers
from smeltery.plans.steps import read_published
from smeltery.queries.inputs import create_scratch_warehouse
from smeltery.queries.sql import load_statements
from smeltery.sources.warehouse import MAX_CHANGE_FOLDERS, Warehouse
from smeltery.streaming import bronze, cycles, events, gold, recovery
from smeltery.streaming.runner import AVAILABLE_NOW, Schedule, start_file_stream
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at_minute,
    by_key,
    job,
    records,
    run_checks_concurrently,
)

ONE_FILE_PER_BATCH = Schedule(interval_seconds=None, files_per_batch=1)


def table(table_def):
    return partial(Warehouse.read, table=table_def)


def make_published_reader(name):
    return partial(read_published, name=name)


# Query name -> (stream start function, source table, seed tables, result reader).
STREAMS = {
    "stream_loader": (bronze.start_loader, s.RESPONSES, [s.BRONZE], table(s.BRONZE)),
    "stream_bronze_upsert": (
        bronze.start_upserts,
        s.DELIVERIES,
        [s.BRONZE],
        table(s.BRONZE),
    ),
    "stream_orchestrated_cycles": (cycles.start_cycles, s.RESPONSES, [], table(s.GOLD)),
    "stream_late_updates": (
        gold.start_gold_updates,
        s.DELIVERIES,
        [s.GOLD],
        table(s.GOLD),
    ),
    "stream_overview": (
        gold.start_overview,
        s.DELIVERIES,
        [s.GOLD],
        make_published_reader("overview"),
    ),
    "stream_workspace_ranking": (
        gold.start_ranking,
        s.DELIVERIES,
        [s.GOLD],
        make_published_reader("workspace_measures"),
    ),
    "stream_distinct_versions": (
        events.start_distinct_versions,
        s.DELIVERIES,
        [],
        table(events.JOB_VERSIONS),
    ),
    "stream_failure_alerts": (
        events.start_failure_alerts,
        s.DELIVERIES,
        [],
        table(events.FAILURE_WINDOWS),
    ),
    "stream_stalled_jobs": (
        events.start_stall_alerts,
        s.DELIVERIES,
        [],
        table(events.STALLED_JOBS),
    ),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_inbox_file(inbox, table_def, rows):
    pq.write_table(
        make_arrow_table(table_def, rows),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )


def check_in_three_batches(spark, awkward, awkward_dir, inbox, name):
    """Run a stream over three micro-batches with a restart and compare it with the reference SQL.

    The edge-case rows are shuffled, so every batch has early, late and duplicate records.
    """
    start_stream, source, seed_tables, read_result = STREAMS[name]
    warehouse = create_scratch_warehouse(spark, str(awkward_dir), *seed_tables)
    rows = awkward[source.name]
    write_inbox_file(inbox, source, rows[0::3])
    write_inbox_file(inbox, source, rows[1::3])
    start_stream(warehouse, str(inbox), ONE_FILE_PER_BATCH).awaitTermination()
    write_inbox_file(inbox, source, rows[2::3])
    start_stream(warehouse, str(inbox), ONE_FILE_PER_BATCH).awaitTermination()
    assert warehouse.snapshot().version == 3 + bool(seed_tables)
    assert_matches_sql(read_result(warehouse), load_statements()[name], awkward_dir)


@pytest.fixture(scope="module")
def in_three_batches(request, spark, awkward, awkward_dir, tmp_path_factory):
    inboxes = {name: tmp_path_factory.mktemp(name) for name in STREAMS}
    return run_checks_concurrently(
        request,
        spark,
        lambda session, name: check_in_three_batches(
            session, awkward, awkward_dir, inboxes[name], name
        ),
    )


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_with_restart(in_three_batches, name):
    in_three_batches[name].result()


@pytest.mark.parametrize("name", ["stream_late_updates", "stream_stalled_jobs"])
def test_batches_too_large_to_broadcast(
    spark, awkward, awkward_dir, inbox, nothing_is_small, name
):
    check_in_three_batches(spark, awkward, awkward_dir, inbox, name)


@pytest.mark.thorough
def test_concurrent_streams_share_bucketed_warehouse_over_many_batches(
    spark, awkward, awkward_dir, inbox
):
    warehouse = create_scratch_warehouse(spark, str(awkward_dir), s.BRONZE, s.GOLD)
    bucket_layers(warehouse, 3)
    num_batches = MAX_CHANGE_FOLDERS + 2
    for batch_index in range(num_batches):
        write_inbox_file(
            inbox, s.DELIVERIES, awkward[s.DELIVERIES.name][batch_index::num_batches]
        )
    names = ["stream_bronze_upsert", "stream_overview", "stream_stalled_jobs"]
    for stream in [
        STREAMS[name][0](warehouse, str(inbox), ONE_FILE_PER_BATCH) for name in names
    ]:
        stream.awaitTermination()
    assert (
        len(warehouse.snapshot().folders(s.BRONZE)) < num_batches
    ), "change folders were combined"
    for name in [*names, "stream_late_updates"]:
        assert_matches_sql(
            STREAMS[name][-1](warehouse), load_statements()[name], awkward_dir
        )


def test_skips_committed_batch_missing_from_checkpoint(warehouse, inbox):
    def run_stream():
        def append_batch(batch):
            batch.update.append(s.DELIVERIES, batch.rows)

        start_file_stream(
            warehouse, "copy", s.DELIVERIES, str(inbox), append_batch, AVAILABLE_NOW
        ).awaitTermination()

    write_inbox_file(inbox, s.DELIVERIES, [job("a", arrival_id=1)])
    run_stream()
    checkpoint_commits_dir = Path(warehouse.location, "_streams", "copy", "commits")
    for file in checkpoint_commits_dir.iterdir():
        file.unlink()
    run_stream()
    assert (checkpoint_commits_dir / "0").exists()
    assert warehouse.read(s.DELIVERIES).count() == 1


def test_no_data_is_skipped_after_checkpoint_loss(warehouse, inbox, tmp_path):
    write_inbox_file(inbox, s.DELIVERIES, [job("a", arrival_id=1)])
    events.start_distinct_versions(
        warehouse, str(inbox), AVAILABLE_NOW
    ).awaitTermination()
    restored = Warehouse(warehouse.spark, str(tmp_path / "restored"))
    shutil.copytree(
        warehouse.location, restored.location, ignore=shutil.ignore_patterns("_streams")
    )
    write_inbox_file(inbox, s.DELIVERIES, [job("b", arrival_id=2)])
    events.start_distinct_versions(
        restored, str(inbox), AVAILABLE_NOW
    ).awaitTermination()
    assert by_key(restored.read(events.JOB_VERSIONS), s.WORKSPACE) == {
        "a": "w",
        "b": "w",
    }


def test_reads_new_file_with_old_modification_time(warehouse, inbox):
    write_inbox_file(inbox, s.DELIVERIES, [job("a", arrival_id=1)])
    events.start_distinct_versions(
        warehouse, str(inbox), AVAILABLE_NOW
    ).awaitTermination()
    write_inbox_file(inbox, s.DELIVERIES, [job("b", arrival_id=2)])
    os.utime(inbox / "1.parquet", (0, 0))
    events.start_distinct_versions(
        warehouse, str(inbox), AVAILABLE_NOW
    ).awaitTermination()
    assert warehouse.read(events.JOB_VERSIONS).count() == 2


@pytest.mark.parametrize("files", [1, 3])
def test_recovery_drill_logs_batches_and_quarantines_rows_exactly_once(
    warehouse, awkward, inbox, files
):
    rows = awkward[s.DELIVERIES.name]
    for file_index in range(files):
        write_inbox_file(inbox, s.DELIVERIES, rows[file_index::files])
    recovery.run_recovery_drill(warehouse, str(inbox))
    rejected_ids = {
        row["arrival_id"] for row in rows if None in (row[s.KEY], row[s.WORKSPACE])
    }
    run_log = records(warehouse.read(s.RUN_LOG))
    assert len({entry["id"] for entry in run_log}) == len(run_log) == 3
    assert sum(entry["quantidade_erros"] for entry in run_log) == len(rejected_ids)
    assert (
        by_key(
            warehouse.read(s.REJECTED_DELIVERIES), "reasons", key="arrival_id"
        ).keys()
        == rejected_ids
    )
    assert (
        len(list(Path(warehouse.location, s.BRONZE.name).iterdir())) == 4
    ), "only the stopped batch runs twice"


def test_stalled_job_raises_alert_and_late_terminal_status_retracts_it(
    warehouse, inbox
):
    def ingest_and_get_alerts(key, status, source_minute, cycle_minute):
        version = job(
            key, status_processamento=status, data_atualizacao=at_minute(source_minute)
        )
        write_inbox_file(
            inbox,
            s.DELIVERIES,
            [version | {"arrival_id": cycle_minute, s.CYCLE: at_minute(cycle_minute)}],
        )
        events.start_stall_alerts(
            warehouse, str(inbox), AVAILABLE_NOW
        ).awaitTermination()
        return by_key(warehouse.read(events.STALLED_JOBS), "deadline")

    assert ingest_and_get_alerts("a", "PROCESSING", 0, 360) == {}
    assert ingest_and_get_alerts(None, None, 0, 365) == {"a": at_minute(360)}
    assert ingest_and_get_alerts("a", "FAILED", 360, 900) == {}
    assert (
        warehouse.read(events.OPEN_JOBS).count() == 0
    ), "later batches do not scan a settled job"
    assert ingest_and_get_alerts("a", "PROCESSING", -1, 905) == {"a": at_minute(359)}
