"""Test physical plans for performance problems that small datasets would not reveal."""

from __future__ import annotations

import re

import pytest

from smeltery import schemas as s
from smeltery.operators.arrivals import records_to_arrivals
from smeltery.operators.records import validate_without_aliases
from smeltery.operators.responses import deduplicate_responses
from smeltery.operators.versions import FIRST, NEWEST
from smeltery.plans import by_day, erase
from smeltery.queries import catalogue
from smeltery.queries.inputs import read
from smeltery.reports.listing import filter_jobs
from smeltery.session import cached
from smeltery.sources.archive import archive_responses


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query):
        df = (
            catalogue()[query](spark, str(awkward_dir))
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "list_jobs",
        "list_jobs_meta",
        "gold_run_lineage",
        "status_as_of_daily",
        "layer_counts",
    ],
)
def test_range_and_total_queries_avoid_nested_loop_joins_and_python_udfs(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan_of(name))


@pytest.mark.parametrize(
    "name", ["bronze_to_gold", "run_summary", "payload_drift_audit", "recent_gold"]
)
def test_narrow_transformations_and_short_listings_avoid_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize("name", ["slowest_jobs_per_workspace", "review_sample"])
def test_window_group_limit_applies_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_kpi_summary_prunes_unused_columns(plan_of):
    (schema,) = re.findall("ReadSchema: struct<(.*)>", plan_of("kpi_summary"))
    assert re.findall(r"(\w+):", schema) == [s.CONTACTS, s.DURATION, s.SUCCESS]


def test_listing_filters_are_pushed_down(spark, awkward_dir, plan_of):
    jobs_df = filter_jobs(read(spark, str(awkward_dir), s.GOLD), workspace="hot")
    assert f"EqualTo({s.WORKSPACE},hot)" in plan_of(jobs_df)


def test_filtering_valid_records_does_not_reparse_json(spark, awkward_dir, plan_of):
    arrivals_df = records_to_arrivals(
        validate_without_aliases(read(spark, str(awkward_dir), s.RESPONSES))
    )
    plan = plan_of(arrivals_df)
    assert (
        plan.count("from_json(") == 3
    ), "once per page, once for an unusual page's paging, and once per record"
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1 and "Exchange" not in plan


def test_deduplication_shuffles_only_duplicate_responses(spark, awkward_dir, capsys):
    deduplicate_responses(read(spark, str(awkward_dir), s.RESPONSES)).explain()
    above_shuffle, _, below_shuffle = capsys.readouterr().out.partition(
        "Exchange hashpartitioning"
    )
    assert (
        "LeftAnti" in above_shuffle
        and "LeftSemi" in below_shuffle
        and "hashpartitioning" not in below_shuffle
    )


def test_purge_partially_deduplicates_before_shuffling_bodies_once(
    spark, awkward_dir, capsys, monkeypatch
):
    def explain_and_archive(df, *args):
        df.explain("formatted")
        archive_responses(df, *args)

    monkeypatch.setattr(erase, "archive_responses", explain_and_archive)
    catalogue()["purge_landed_pages"](spark, str(awkward_dir))
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .*body#", plan)) == 1 and re.search(
        r"rank\(.*\), 1, Partial", plan
    )


def test_daily_refresh_scans_only_keys_and_timestamps_to_detect_changes(
    spark, awkward_dir, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        by_day,
        "cached",
        lambda changes_df: plans.append(plan_of(changes_df)) or cached(changes_df),
    )
    catalogue()["refresh_gold_by_day"](spark, str(awkward_dir))
    (scan_output,) = re.findall(rf"Scan parquet *\nOutput (.*{NEWEST}.*)", plans[0])
    assert re.findall(r"(\w+)#", scan_output) == [
        s.KEY,
        s.CREATED,
        s.UPDATED,
        FIRST,
        NEWEST,
    ]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("list_jobs", f"GreaterThanOrEqual({s.STAMP},"),
        ("listing_page", f"EqualTo({s.STATUS},"),
    ],
)
def test_paginated_listings_use_predicate_pushdown(plan_of, name, pushed):
    assert any(
        pushed in filters for filters in re.findall("PushedFilters: .*", plan_of(name))
    )


@pytest.mark.parametrize(
    "name",
    ["approx_duration_quantiles", "approx_distinct_daily", "approx_heavy_workspaces"],
)
def test_sketch_queries_preserve_scan_parallelism(plan_of, name):
    assert "Coalesce" not in plan_of(name)
