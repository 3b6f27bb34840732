"""End-to-end CLI tests, from warehouse setup to reporting."""

from __future__ import annotations

import inspect
import json

import pytest

from smeltery import schemas as s
from smeltery.cli import BATCH_JOBS, main
from smeltery.queries.inputs import create_scratch_warehouse
from smeltery.reports.index import REPORTS
from tests.support import at_minute


@pytest.fixture
def run(spark, capsys):
    def run_cli(*arguments):
        main(list(map(str, arguments)))
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_load_promote_and_query_end_to_end(run, test_data, tmp_path):
    data_dir = test_data / "sf0.001"
    warehouse = tmp_path / "warehouse"
    deliveries = data_dir / "feed_records.parquet"
    row_counts = {
        row["tabela"]: row["quantidade"]
        for row in run("setup", warehouse, "--load-from", data_dir)
    }
    run("bucket", warehouse, 2)
    (loaded,) = run("upsert", warehouse, deliveries, "--run-time", "2025-04-07")
    (promoted,) = run("promote", warehouse)
    assert promoted["inserted"] >= loaded["inserted"] > 0
    assert run("merge", warehouse, "--writer", "resync")[0]["updated"] > 0
    assert {
        row["direction"] for row in run("report", "gold_drift_audit", warehouse)
    } <= {"ahead"}
    run("stream", "versions", warehouse, deliveries, "--catch-up")
    assert len(run("compact", warehouse)[0]["superseded"]) > 0

    total_jobs = row_counts["Gold"] + promoted["inserted"]
    assert run("overview", warehouse)[0]["kpis"]["total_jobs"] == total_jobs
    statement = "SELECT sum(quantidade) AS jobs FROM vw_stats_por_categoria WHERE EXISTS (SELECT * FROM job_versions)"
    assert run("sql", warehouse, statement) == [{"jobs": total_jobs}]
    assert run("list", warehouse, "--limit", 5)[0]["meta"]["total_items"] == total_jobs
    assert [row["rank_no"] for row in run("top", warehouse, "--count", 2)] == [1, 2]
    assert len(run("dashboard", warehouse)[0]) == 3
    assert run("query", "kpi_summary", data_dir)[0]["total_jobs"] == row_counts["Gold"]


def test_report_reads_input_path_and_writes_parquet(spark, run, test_data, tmp_path):
    log_path = test_data / "sf0.001" / "workflow_logs.parquet"
    output_dir = tmp_path / "summary"
    assert (
        run(
            "--output",
            output_dir,
            "report",
            "run_summary",
            tmp_path / "unused",
            "--input",
            log_path,
        )
        == []
    )
    assert (
        spark.read.parquet(str(output_dir)).count()
        == spark.read.parquet(str(log_path)).count()
    )


def test_trained_model_scores_running_jobs(spark, run, awkward, awkward_dir, tmp_path):
    warehouse = create_scratch_warehouse(spark, str(awkward_dir), s.BRONZE).location
    assert (
        run("train", "duration", warehouse, tmp_path / "model", at_minute(180))[0][
            "jobs"
        ]
        > 0
    )
    running_keys = {
        row[s.KEY] for row in awkward[s.BRONZE.name] if row[s.STATUS] == "PROCESSING"
    }
    scored = run("score", "duration", warehouse, tmp_path / "model")
    assert {
        row[s.KEY] for row in scored if row["predicted_minutes"] > 0
    } == running_keys


def test_invalid_request_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="invalid listing request"):
        run("list", tmp_path, "--page", -1)


def test_batch_job_signatures_match_cli_arguments():
    for job, table, flags in BATCH_JOBS.values():
        param_names = [flag.removeprefix("--").replace("-", "_") for flag in flags]
        inspect.signature(job).bind(
            "warehouse", *(["input"] if table else []), **dict.fromkeys(param_names)
        )


def test_report_signatures_match_registered_tables():
    tables = {
        "bronze": s.BRONZE,
        "gold": s.GOLD,
        "run_log": s.RUN_LOG,
        "responses": s.RESPONSES,
        "deliveries": s.DELIVERIES,
        "rejected": s.REJECTED_RECORDS,
    }
    for name, (report, *input_tables) in REPORTS.items():
        parameters = inspect.signature(report).parameters.values()
        assert (report.__name__, input_tables) == (
            name,
            [tables[p.name] for p in parameters if p.default is p.empty],
        )
