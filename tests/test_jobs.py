"""Tests for batch job reporting, quarantine, idempotency and failure recovery.

All test data is synthetic, including the deliberately corrupted response bodies.
"""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from smeltery import schemas as s
from smeltery.errors import InvalidInputError
from smeltery.operators.gold import BACKFILL, RESYNC, SOURCE_TIME
from smeltery.plans import (
    by_day,
    erase,
    landing,
    load,
    orchestrate,
    polls,
    promote,
    run_log,
    setup,
)
from smeltery.plans.steps import MergeReport, read_published, read_with_actions
from smeltery.queries.inputs import read, create_scratch_warehouse
from smeltery.queries.sql import load_statements
from smeltery.reports.runs import run_summary
from smeltery.sources.archive import archive_responses, read_archive
from smeltery.sources.http_feed import PullOptions
from smeltery.sources.partitions import count_partition_rows
from tests.support import (
    assert_matches_sql,
    assert_same_records,
    at_minute,
    by_key,
    seed_table,
    make_df,
    job,
    job_key,
    records,
    make_response,
)

A, B, C, D = map(job_key, range(4))
NOW = at_minute(600)
MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def filled(warehouse):
    """Seed the warehouse so that A is newer in Bronze than in Gold, B is only in Bronze and C is only in Gold."""
    running = {
        s.STATUS: "PROCESSING",
        s.TYPE: "PERSON",
        s.CONTACTS: 5,
        s.CREATED: at_minute(0),
        s.UPDATED: at_minute(10),
    }
    seed_table(warehouse, s.BRONZE, [job(A, **running), job(B, **running)])
    seed_table(warehouse, s.GOLD, [job(A, data_atualizacao=at_minute(5)), job(C)])
    return warehouse


@pytest.fixture
def pages(spark):
    """Return one page, landed twice, with an existing job, two versions of a new job and an invalid record."""
    feed_records = [
        (A, "FAILED"),
        (D.upper(), "PROCESSING"),
        (D, "COMPLETED"),
        ("no uuid", "FAILED"),
    ]
    page = make_response(
        1,
        {
            "data": [
                {s.KEY: key, s.WORKSPACE: "w", s.STATUS: status}
                for key, status in feed_records
            ]
        },
    )
    return make_df(
        spark, s.RESPONSES, [page, page, make_response(2, None, http_status=None)]
    )


@pytest.fixture
def deliveries(spark):
    arrivals = [
        (1, A, 20),
        (2, D, 30),
        (2, D, 30),
        (3, D, 25),
        (4, None, 0),
        (4, None, 0),
    ]
    rows = [
        job(
            key,
            arrival_id=n,
            cycle_at=at_minute(100 * n),
            data_atualizacao=at_minute(minute),
        )
        for n, key, minute in arrivals
    ]
    return make_df(spark, s.DELIVERIES, rows)


@pytest.mark.parametrize(
    ("run", "source", "quarantine", "counts"),
    [
        (
            load.run_loader,
            "pages",
            s.REJECTED_RECORDS,
            {"updated": 0, "unchanged": 2, "ignored": 2},
        ),
        (
            load.ingest_feed,
            "pages",
            s.REJECTED_RECORDS,
            {"updated": 1, "unchanged": 1, "ignored": 1},
        ),
        (
            load.insert_deliveries,
            "deliveries",
            s.REJECTED_DELIVERIES,
            {"updated": 0, "unchanged": 2, "ignored": 2},
        ),
        (
            load.upsert_deliveries,
            "deliveries",
            s.REJECTED_DELIVERIES,
            {"updated": 1, "unchanged": 1, "ignored": 1},
        ),
    ],
)
def test_load_reports_correct_counts_and_is_idempotent(
    request, filled, run, source, quarantine, counts
):
    source_df = request.getfixturevalue(source)
    assert run(filled, source_df, NOW) == load.LoadReport(
        inserted=1, accepted=3, rejected=1, **counts
    )
    loaded = records(filled.read(s.BRONZE))
    assert run(filled, source_df, NOW).inserted == 0
    assert_same_records(records(filled.read(s.BRONZE)), loaded)
    assert [row.reasons for row in filled.read(quarantine).collect()] == ["bad_id"]


def test_promote_flags_all_bronze_rows_in_same_commit(filled):
    version = filled.snapshot().version
    assert promote.promote(filled, NOW) == MergeReport(
        inserted=1, updated=1, unchanged=1
    )
    assert filled.snapshot().version == version + 1
    assert {
        (row[s.PROMOTED], row[s.LAST_LOADED]) for row in records(filled.read(s.BRONZE))
    } == {(True, NOW)}
    rerun_report = promote.promote(filled, at_minute(700))
    assert (
        rerun_report.written == 0
        and filled.snapshot().layout(s.GOLD).columns == s.GOLD.columns
    )
    assert by_key(
        read_with_actions(filled, s.GOLD, rerun_report), "merge_action"
    ) == dict.fromkeys((A, B, C), "unchanged")


def test_resync_never_overwrites_source_timestamp_with_null(spark):
    times = {
        A: (None, at_minute(5)),
        B: (at_minute(5), None),
        C: (at_minute(5), at_minute(5)),
        D: (at_minute(4), at_minute(5)),
        "untimed": (None, None),
    }
    bronze = [
        job(key, data_atualizacao=time, total_contatos=1)
        for key, (time, _) in times.items()
    ]
    gold = [job(key, data_atualizacao=time) for key, (_, time) in times.items()]
    changes = RESYNC.changes(
        make_df(spark, s.BRONZE, bronze), make_df(spark, s.GOLD, gold), NOW
    )
    assert by_key(changes, s.UPDATED) == {
        B: at_minute(5),
        C: at_minute(5),
        "untimed": None,
    }


def test_process_loaded_publishes_bronze_preview(filled):
    assert promote.process_loaded(filled, NOW) == MergeReport(
        inserted=1, updated=0, unchanged=2
    )
    assert by_key(
        read_published(filled, "bronze_preview"), "duracao_min"
    ) == dict.fromkeys((A, B), Decimal(10))


def test_repair_returns_audit_report(filled):
    report = promote.repair(filled, NOW)
    assert (report.inserted, report.updated, report.unchanged) == (1, 1, 1)
    assert list(report.completeness.values()) == [3, 2, 2, 1, 1]
    assert [row[s.KEY] for row in report.latest] == [*sorted((A, B)), C]


def test_stored_summary_is_recomputed_after_another_job_modifies_gold(filled):
    promote.summarize(filled)
    promote.merge_gold(filled, BACKFILL, NOW)
    summary = promote.promote_with_summary(filled, NOW).select(
        s.STATUS, "quantidade", "quantidade_change"
    )
    assert set(map(tuple, summary.collect())) == {
        ("EM_PROCESSAMENTO", 2, 1),
        (None, 1, -1),
    }


@pytest.fixture
def stopped_run(filled, pages, monkeypatch):
    """Simulate a run at ``NOW`` that is interrupted after writing Gold but before logging."""

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(orchestrate, "append_entries", interrupt)
        orchestrate.run_cycle(filled, pages, NOW)


def test_next_run_resumes_interrupted_run_first(spark, filled, stopped_run):
    assert (
        orchestrate.run_cycle(
            filled, make_df(spark, s.RESPONSES, []), at_minute(605)
        ).gold_rows_written
        == 0
    )
    assert by_key(filled.read(s.RUN_LOG), "quantidade_processada", key=s.RUN_START) == {
        NOW: 3,
        at_minute(605): 0,
    }
    assert by_key(filled.read(s.GOLD), s.STAMP)[D] == NOW


def test_interrupted_run_is_resumed_and_logged_once(filled, pages, stopped_run):
    assert (filled.read(s.BRONZE).count(), filled.read(s.GOLD).count()) == (3, 2)

    report = orchestrate.run_cycle(filled, pages, NOW)
    assert (
        report.ingestion.inserted,
        report.ingestion.accepted,
        report.gold_rows_written,
    ) == (1, 3, 3)
    assert orchestrate.run_cycle(filled, pages, NOW).gold_rows_written == 0
    assert by_key(filled.read(s.GOLD), s.STATUS) == {
        A: "FALHOU",
        B: "EM_PROCESSAMENTO",
        C: None,
        D: "CONCLUIDO",
    }
    (log_entry,) = run_summary(filled.read(s.RUN_LOG)).collect()
    assert tuple(log_entry)[1:6] == (s.ORCHESTRATOR, "SUCESSO", 3, "SUCESSO", 3)


def test_run_without_successful_response_logs_error_and_skips_gold(spark, filled):
    report = orchestrate.run_cycle(
        filled,
        make_df(spark, s.RESPONSES, [make_response(1, {}, http_status=401)]),
        NOW,
    )
    (log_entry,) = filled.read(s.RUN_LOG).collect()
    assert (report.status, log_entry.status, filled.read(s.GOLD).count()) == (
        "ERRO",
        "ERRO",
        2,
    )
    assert "HTTP 401" in log_entry.mensagem_erro


def test_log_entry_clamps_overflowing_counts_and_keeps_exact_values_in_details(spark):
    entry = run_log.build_log_entry(
        spark, "big", NOW, NOW, accepted=2**40, rejected=2**31, gold_rows=None
    ).first()
    assert (entry.quantidade_processada, entry.quantidade_erros) == (
        2**31 - 1,
        2**31 - 1,
    )
    counts = {
        "status": "SUCESSO",
        "registros_processados": 2**40,
        "registros_rejeitados": 2**31,
    }
    assert json.loads(entry.detalhes)["ingestao"] == counts


def test_recorded_polls_are_loaded_and_logged_once_across_overlapping_batches(
    spark, awkward, awkward_dir
):
    warehouse = create_scratch_warehouse(spark, str(awkward_dir), s.BRONZE)
    recorded = read(spark, str(awkward_dir), s.RESPONSES)
    for batch in (recorded.filter("pull_id >= 20"), recorded):
        polls.ingest_polls(warehouse, batch, land=True)
    assert_matches_sql(
        warehouse.read(s.BRONZE), load_statements()["poll_live_feed"], awkward_dir
    )
    statuses = by_key(warehouse.read(s.RUN_LOG), "status", key="id")
    assert len(statuses) == len({row["pull_id"] for row in awkward[s.RESPONSES.name]})
    assert set(statuses.values()) == {"SUCESSO", "ERRO"}
    assert {200, 429, 404} <= {
        row.http_status for row in warehouse.read(s.RESPONSES).collect()
    }


def test_replay_keeps_last_arrival_in_bronze_and_latest_version_in_gold(
    filled, deliveries
):
    assert orchestrate.replay_cycles(filled, deliveries) == {
        "bronze": 2,
        "gold": 2,
        "rejected": 1,
    }
    assert by_key(filled.read(s.BRONZE), s.UPDATED) == {
        A: at_minute(20),
        B: at_minute(10),
        D: at_minute(25),
    }
    assert by_key(filled.read(s.GOLD), s.STAMP) == {
        A: at_minute(100),
        C: at_minute(0),
        D: at_minute(200),
    }


def test_cycles_are_logged_once(filled, deliveries):
    assert run_log.log_cycles(filled, deliveries).count() == 4
    assert run_log.log_cycles(filled, deliveries).count() == 0
    assert filled.read(s.RUN_LOG).count() == 4


def test_cascade_delete_reports_unmatched_requests(spark, filled):
    keys = [A.upper(), A, C, None]
    requests = make_df(
        spark,
        s.DELETE_REQUESTS,
        ({"delete_id": n, s.KEY: key} for n, key in enumerate(keys)),
    )
    assert erase.cascade_delete(filled, requests) == erase.EraseReport(1, 1, 2)
    assert by_key(filled.read(erase.UNMATCHED_REQUESTS), s.KEY, key="delete_id") == {
        2: C,
        3: None,
    }
    assert erase.cascade_delete(filled, requests) == erase.EraseReport(0, 0, 4)


def test_refresh_rewrites_only_affected_partitions(spark, warehouse):
    created = {A: at_minute(0), B: at_minute(MINUTES_PER_DAY), C: None}
    gold = [
        job(key, data_criacao=time, data_atualizacao=at_minute(0))
        for key, time in created.items()
    ]
    by_day.store_by_day(warehouse, make_df(spark, s.GOLD, gold))
    before = by_day.get_day_partitions(warehouse.snapshot())
    moved_job = job(
        A, arrival_id=1, cycle_at=NOW, data_criacao=None, data_atualizacao=at_minute(1)
    )
    by_day.refresh_days(warehouse, make_df(spark, s.DELIVERIES, [moved_job]))

    after = by_day.get_day_partitions(warehouse.snapshot())
    assert after.keys() == {"2025-03-10", by_day.UNDATED}
    assert (
        after["2025-03-10"] == before["2025-03-10"]
        and Path(after["2025-03-10"]).is_dir()
    )
    assert by_key(
        by_day.read_days(warehouse.snapshot(), ["2025-03-09", by_day.UNDATED]), s.STAMP
    ) == {A: NOW, C: at_minute(0)}


def test_refresh_reports_edge_case_partitions_without_rescanning(spark, warehouse):
    assert (
        by_day.refresh_days(warehouse, make_df(spark, s.DELIVERIES, [])).collect() == []
    )
    created = [
        (A, at_minute(0)),
        (A, at_minute(0)),
        (B, datetime.min),
        (B, datetime.min),
        (None, at_minute(MINUTES_PER_DAY)),
        (C, None),
    ]
    seed_table(
        warehouse,
        s.GOLD,
        [
            job(key, data_criacao=time, data_atualizacao=at_minute(0))
            for key, time in created
        ],
    )
    arrivals = enumerate(
        {A: None, D: datetime.max, None: at_minute(MINUTES_PER_DAY)}.items()
    )
    late_rows = [
        job(key, arrival_id=n, cycle_at=NOW, data_criacao=time, data_atualizacao=NOW)
        for n, (key, time) in arrivals
    ]
    report = by_day.refresh_days(warehouse, make_df(spark, s.DELIVERIES, late_rows * 2))
    expected = {
        date.min: (2, 2, False),
        date(2025, 3, 9): (2, 0, True),
        date(2025, 3, 10): (1, 1, False),
        date.max: (0, 1, True),
        None: (1, 3, True),
    }
    assert {row.created_day: row[1:] for row in report.collect()} == expected
    rerun_report = by_day.refresh_days(
        warehouse, make_df(spark, s.DELIVERIES, late_rows)
    )
    assert set(rerun_report.collect()) == {
        (day, count, count, False) for day, (_, count, _) in expected.items() if count
    }
    assert not report.inputFiles()


def test_partition_row_counts_use_only_parquet_footers(spark, tmp_path):
    for dir_name, row_count in {"first": 1000, "second": 31}.items():
        spark.range(row_count).selectExpr("id", "id % 2 AS part").write.partitionBy(
            "part"
        ).parquet(str(tmp_path / dir_name))
    # Deliberately corrupt the files so that only the Parquet footers are readable.
    for file in tmp_path.glob("*/*/part-*.parquet"):
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(content[-footer_size:].rjust(len(content), b"\0"))
        file.with_name(f".{file.name}.crc").write_bytes(b"")
    partition_dirs = [f"{tmp_path}/first/part=0", f"{tmp_path}/second/part=1"]
    assert count_partition_rows(spark, partition_dirs, "part") == {"0": 500, "1": 15}
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_merges_and_deletes_propagate_to_gold_by_day(spark, filled):
    empty_df = make_df(spark, s.DELIVERIES, [])
    by_day.refresh_days(filled, empty_df)
    promote.promote(filled, NOW)
    by_day.refresh_days(filled, empty_df)
    assert by_key(filled.read(by_day.GOLD_BY_DAY), s.STAMP) == {
        A: NOW,
        B: NOW,
        C: at_minute(0),
    }
    undated_path = by_day.get_day_partitions(filled.snapshot())[by_day.UNDATED]

    erase.cascade_delete(
        filled, make_df(spark, s.DELETE_REQUESTS, [{"delete_id": 1, s.KEY: A}])
    )
    assert by_key(filled.read(by_day.GOLD_BY_DAY), s.STAMP) == {B: NOW, C: at_minute(0)}
    assert by_day.get_day_partitions(filled.snapshot())[by_day.UNDATED] == undated_path
    assert filled.snapshot().is_current(by_day.GOLD_BY_DAY, s.GOLD)


def test_purge_deletes_only_requested_records_and_is_resumable(spark, tmp_path):
    deleted = [{s.KEY: A.upper()}, {s.KEY: "", "id": A}, {"id": 7}]
    retained = [{s.KEY: B, "id": A}, {"id": f" {A}"}, A, {}]
    page = make_response(
        1,
        {
            "meta": {"page": 1.5},
            "data": [*retained[:2], *deleted, *retained[2:]],
            "more": None,
        },
    )
    unchanged = [
        make_response(2, '{ "data" : [ {"id": "other"} ] }'),
        make_response(3, page["body"][:-1]),
        make_response(4, page["body"], http_status=500),
        make_response(5, None, cycle_at=at_minute(MINUTES_PER_DAY)),
    ]
    requests = make_df(
        spark, s.DELETE_REQUESTS, ({s.KEY: key} for key in (A, A, "7", None))
    )
    archive_dir = str(tmp_path / "archive")
    purged_dir = str(tmp_path / "purged")
    for responses in ([page, page], unchanged):
        archive_responses(make_df(spark, s.RESPONSES, responses), archive_dir)
        first, *others = records(
            erase.purge_archive(spark, archive_dir, requests, purged_dir).orderBy(
                "response_id"
            )
        )

    assert json.loads(first["body"]) == json.loads(page["body"]) | {"data": retained}
    assert (first["records_erased"], first["records_kept"]) == (3, 4)
    assert others == [
        row | {"records_erased": 0, "records_kept": row["response_id"] == 2}
        for row in unchanged
    ]
    rerun_df = erase.purge_archive(
        spark, purged_dir, requests, str(tmp_path / "second")
    )
    assert by_key(rerun_df, "records_erased", key="response_id") == dict.fromkeys(
        range(1, 6), 0
    )
    with pytest.raises(InvalidInputError, match="location of its own"):
        erase.purge_archive(spark, archive_dir, requests, f"{archive_dir}/")


def purge_job_a_from_archive(spark, base_dir, responses):
    archive_responses(make_df(spark, s.RESPONSES, responses), str(base_dir / "archive"))
    requests = make_df(spark, s.DELETE_REQUESTS, [{s.KEY: A}, {s.KEY: None}])
    return records(
        erase.purge_archive(
            spark, str(base_dir / "archive"), requests, str(base_dir / "purged")
        )
    )


def test_purge_scans_archive_exactly_twice(spark, tmp_path, monkeypatch, either_size):
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def read_and_count_rows(spark, path, *args):
        df = read_archive(spark, path, *args)
        return df.filter(count_row_udf()) if path.endswith("archive") else df

    monkeypatch.setattr(erase, "read_archive", read_and_count_rows)
    responses = [
        make_response(response_id, {"data": [{s.KEY: A}, {s.KEY: B}]})
        for response_id in (1, 1, 2)
    ]
    purged = purge_job_a_from_archive(spark, tmp_path, responses)
    assert [(row["records_erased"], row["records_kept"]) for row in purged] == [
        (1, 1),
        (1, 1),
    ]
    assert rows_read.value == 2 * len(responses)


def test_purge_evaluates_edge_case_responses_independently(
    spark, tmp_path, either_size
):
    def make_page(response_id, *keys, **columns):
        body = json.dumps(
            {"data": [{s.KEY: key} for key in keys]}, separators=(",", ":")
        )
        return make_response(response_id, body, **columns)

    def with_counts(row, erased, kept):
        return row | {"records_erased": erased, "records_kept": kept}

    unchanged = [
        make_page(None, A),
        make_page(None, A),
        make_page(1),
        make_response(2, None),
        make_response(3, ""),
    ]
    duplicate_id_pages = [
        make_page(5, A, B),
        make_page(5, B),
        make_page(5, B, A, A),
        make_page(6, A),
        make_page(6, A, http_status=500),
    ]
    purged = purge_job_a_from_archive(
        spark,
        tmp_path,
        [*unchanged, *[make_page(4, None, A, B)] * 50, *duplicate_id_pages],
    )
    *deterministic_rows, response_5, response_6 = sorted(
        purged, key=lambda row: row["response_id"] or 0
    )
    assert deterministic_rows == [
        *(with_counts(row, 0, 0) for row in unchanged),
        with_counts(make_page(4, None, B), 1, 2),
    ]
    assert response_5 in [
        with_counts(make_page(5, B), erased, 1) for erased in range(3)
    ]
    assert response_6 in [
        with_counts(make_page(6), 1, 0),
        with_counts(make_page(6, A, http_status=500), 0, 0),
    ]
    assert purge_job_a_from_archive(spark, tmp_path / "empty", []) == []


def test_setup_is_idempotent(spark, warehouse, awkward):
    input_dfs = {
        table.name: make_df(spark, table, awkward[table.name])
        for table in s.LAYERS.values()
    }
    setup.set_up_warehouse(warehouse, **input_dfs)
    setup.set_up_warehouse(warehouse, **input_dfs)
    for table in s.LAYERS.values():
        assert_same_records(
            records(warehouse.read(table)), records(input_dfs[table.name])
        )
    assert [
        warehouse.snapshot().layout(table).buckets for table in s.LAYERS.values()
    ] == [8, 8, None]
    assert spark.table("vw_kpis_resumo").first().total_jobs == len(awkward[s.GOLD.name])


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda gold: gold.union(gold), "repeated"),
        (lambda gold: gold.replace("w", None), "null"),
        (lambda gold: gold.drop(s.BAND), s.BAND),
        (
            lambda gold: gold.withColumn(s.CONTACTS, gold[s.CONTACTS].cast("bigint")),
            "bigint",
        ),
    ],
)
def test_setup_rejects_invalid_input(spark, warehouse, spoil, complaint):
    with pytest.raises(InvalidInputError, match=complaint):
        setup.set_up_warehouse(
            warehouse, gold_enriquecimentos=spoil(make_df(spark, s.GOLD, [job(A)]))
        )
    assert warehouse.snapshot().version == 0


def test_recorded_pulls_respect_options_and_land_successful_responses(spark, warehouse):
    body = {"meta": {"total_pages": 9}, "data": []}
    recorded = [
        make_response(1, body),
        make_response(2, body, page=2),
        make_response(3, "{", page=3),
        make_response(4, body, page=3),
    ]
    options = PullOptions(first_page=2, last_page=4, attempts=1)
    requested_pages = landing.fetch_recorded_pulls(
        warehouse, make_df(spark, s.RESPONSES, recorded), options
    )
    assert sorted(
        (row.page, row.attempts, row.fetched) for row in requested_pages.collect()
    ) == [
        (2, 1, True),
        (3, 1, False),
        (4, 0, False),
    ]
    assert by_key(warehouse.read(landing.FETCHED_PAGES), "body", key="response_id") == {
        2: recorded[1]["body"]
    }
    assert records(warehouse.read(landing.FAILED_PULLS)) == [
        {"pull_id": 1, "pages_unfetched": 2}
    ]


def test_malformed_bodies_are_quarantined(spark, warehouse):
    responses = [
        make_response(1, {"data": []}),
        make_response(2, '{"data": ['),
        make_response(3, "<html>", http_status=502),
    ]
    landing.inspect_responses(warehouse, make_df(spark, s.RESPONSES, responses))
    assert by_key(
        warehouse.read(landing.MALFORMED_PAGES), "body", key="response_id"
    ) == {2: '{"data": ['}


def test_merge_recounts_table_only_after_non_merge_write(filled, monkeypatch):
    assert promote.merge_gold(filled, SOURCE_TIME, NOW) == MergeReport(
        inserted=1, updated=1, unchanged=1
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            type(filled.read(s.GOLD)),
            "count",
            lambda _: pytest.fail("the table was counted again"),
        )
        assert promote.merge_gold(filled, SOURCE_TIME, NOW) == MergeReport(
            inserted=0, updated=0, unchanged=3
        )
    seed_table(filled, s.GOLD, [job(C), job(D)])
    assert promote.merge_gold(filled, SOURCE_TIME, NOW) == MergeReport(
        inserted=2, updated=0, unchanged=2
    )
