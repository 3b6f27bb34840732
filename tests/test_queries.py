"""Test that every exact (non-approximate) query matches its reference SQL."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from smeltery.queries import catalogue
from smeltery.queries.sql import load_statements
from tests.support import assert_matches_sql, run_checks_concurrently, write_tables

QUERIES = catalogue()
SQL_STATEMENTS = load_statements()
MAIN_JOBS = [
    "orchestrated_run",
    "loader_run",
    "promote_gold",
    "repair_gold",
    "list_jobs",
    "overview",
]

parametrize_exact_queries = pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
parametrize_main_jobs_or_thorough = pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=[] if name in MAIN_JOBS else pytest.mark.thorough)
        for name in sorted(SQL_STATEMENTS)
    ],
)


def make_sql_parity_check(data_dir):
    return lambda spark, name: assert_matches_sql(
        QUERIES[name](spark, str(data_dir)), SQL_STATEMENTS[name], data_dir
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    return run_checks_concurrently(request, spark, make_sql_parity_check(awkward_dir))


@pytest.fixture(scope="module")
def on_realistic(request, spark, test_data):
    return run_checks_concurrently(
        request, spark, make_sql_parity_check(test_data / "sf0.01")
    )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_checks_concurrently(request, spark, make_sql_parity_check(empty_dir))


@parametrize_exact_queries
def test_matches_sql_on_edge_case_tables(on_awkward, name):
    on_awkward[name].result()


@parametrize_main_jobs_or_thorough
def test_matches_sql_on_realistic_tables(on_realistic, name):
    on_realistic[name].result()


@parametrize_main_jobs_or_thorough
def test_matches_sql_on_empty_tables(on_empty, name):
    on_empty[name].result()


@pytest.mark.parametrize(
    "name", ["list_jobs", "duration_outliers", "pull_completeness_audit"]
)
def test_matches_sql_without_broadcasts(spark, awkward_dir, nothing_is_small, name):
    make_sql_parity_check(awkward_dir)(spark, name)


def test_documentation_matches_query_docstrings():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented = dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", markdown, re.MULTILINE))
    assert documented == {name: query.__doc__ for name, query in QUERIES.items()}
