"""Tests that bucketed layers give the same results as unbucketed ones and are not shuffled during a merge."""

from __future__ import annotations

import re

import pytest

from smeltery import schemas as s
from smeltery.operators.gold import LOAD_TIME
from smeltery.plans import orchestrate, promote, setup
from smeltery.plans.maintenance import bucket_layers, compact_all
from smeltery.queries.inputs import RUN_TIME, read, create_scratch_warehouse
from smeltery.queries.sql import load_statements
from tests.support import assert_matches_sql, make_df, job

NUM_BUCKETS = 5


@pytest.fixture
def bucketed(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, str(awkward_dir), s.BRONZE, s.GOLD)
    bucket_layers(warehouse, NUM_BUCKETS)
    return warehouse


def get_merge_shuffle_origins(warehouse, capsys):
    promote.compute_pending_changes(warehouse.snapshot(), LOAD_TIME, RUN_TIME).explain()
    return re.findall(
        r"Exchange hashpartitioning\(.*?\), (\w+)", capsys.readouterr().out
    )


def test_cycle_shuffles_only_changed_rows(
    spark, bucketed, awkward_dir, nothing_is_small, capsys
):
    assert get_merge_shuffle_origins(bucketed, capsys) == []
    orchestrate.run_cycle(
        bucketed, read(spark, str(awkward_dir), s.RESPONSES), RUN_TIME
    )
    assert_matches_sql(
        bucketed.read(s.GOLD), load_statements()["orchestrated_run"], awkward_dir
    )
    assert set(get_merge_shuffle_origins(bucketed, capsys)) == {
        "REPARTITION_BY_NUM"
    }, "those of the change folders"
    compact_all(bucketed)
    assert get_merge_shuffle_origins(bucketed, capsys) == []
    assert_matches_sql(
        bucketed.read(s.GOLD), load_statements()["orchestrated_run"], awkward_dir
    )


def test_appends_and_rewrites_preserve_bucketing_without_leaking_catalog_tables(
    spark, bucketed, awkward
):
    setup.set_up_warehouse(
        bucketed, bronze_enriquecimentos=make_df(spark, s.BRONZE, [job("appended")])
    )
    promote.promote(bucketed, RUN_TIME)
    snapshot = bucketed.snapshot()
    assert [snapshot.layout(table).buckets for table in (s.BRONZE, s.GOLD)] == [
        NUM_BUCKETS,
        NUM_BUCKETS,
    ]
    assert (
        snapshot.read(s.BRONZE).join(snapshot.read(s.GOLD), s.KEY).count()
        == len(awkward[s.BRONZE.name]) + 1
    )
    assert [
        table.name for table in spark.catalog.listTables() if not table.isTemporary
    ] == []
