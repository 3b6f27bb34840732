"""Tests for atomic commits, snapshot isolation and successive upserts."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from smeltery.errors import WriteConflictError
from smeltery.plans.maintenance import compact, compact_all, superseded_folders
from smeltery.schemas import Table
from smeltery.session import run_concurrently
from smeltery.sources import warehouse as warehouse_module
from smeltery.sources.warehouse import Warehouse
from tests.support import by_key, seed_table, make_df

STOCK = Table("stock", {"item": "int", "amount": "int"}, key=("item",))
PRICES = Table("prices", STOCK.columns, key=STOCK.key)


def rows(amounts):
    return [{"item": item, "amount": amount} for item, amount in amounts.items()]


def upsert(warehouse, amounts):
    with warehouse.update() as update:
        update.upsert(STOCK, make_df(warehouse.spark, STOCK, rows(amounts)))


def read_amounts_by_item(source, table=STOCK):
    return by_key(source.read(table), "amount", key="item")


def test_new_warehouse_returns_empty_table_with_declared_schema(warehouse):
    assert warehouse.read(STOCK).dtypes == list(STOCK.columns.items())
    assert read_amounts_by_item(warehouse) == {}


def test_relative_location_resolves_to_absolute_uri(spark):
    assert Warehouse(spark, "some/where/").location.startswith("file:/")


def test_latest_upsert_wins_after_change_folder_compaction(warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_FOLDERS", 2)
    expected = {}
    for change in (
        {1: 1, 2: 1, 3: 1},
        {2: 2, 4: 2},
        {2: None, 3: 3},
        {},
        {4: 4},
        {5: 5},
    ):
        upsert(warehouse, change)
        expected |= change
    assert read_amounts_by_item(warehouse) == expected
    assert len(warehouse.snapshot().folders(STOCK)) == 3


def test_folder_count_and_write_amplification_stay_bounded(spark, warehouse):
    for batch_index in range(40):
        batch_df = spark.range(
            2000 * batch_index, 2000 * (batch_index + 1), numPartitions=1
        )
        batch_df = batch_df.selectExpr("int(id) AS item", "hash(id) AS amount")
        with warehouse.update() as update:
            run_concurrently(
                spark,
                partial(update.upsert, STOCK, batch_df),
                partial(update.append, PRICES, batch_df),
            )
        assert all(
            len(update.folders(table)) <= warehouse_module.MAX_CHANGE_FOLDERS + 1
            for table in (STOCK, PRICES)
        )

    snapshot = warehouse.snapshot()
    assert (
        snapshot.version,
        snapshot.read(STOCK).count(),
        snapshot.read(PRICES).count(),
    ) == (40, 80_000, 80_000)
    assert spark.read.parquet(*snapshot.layout(STOCK).changes).count() < 40_000
    assert (
        max(
            file.stat().st_size
            for file in Path(warehouse.location).glob("_commits/*.json")
        )
        < 6000
    )
    for table in (STOCK, PRICES):
        assert (
            spark.read.parquet(f"{warehouse.location}/{table.name}/*").count()
            < 3 * 80_000
        )


def test_small_upserts_do_not_rewrite_large_table(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_FOLDERS", 2)
    seed_table(warehouse, STOCK, rows({item: -item for item in range(10_000)}))
    base = warehouse.snapshot().layout(STOCK).base
    for amount in range(4):
        upsert(warehouse, {0: amount, amount + 1: amount})
    assert (
        warehouse.snapshot().layout(STOCK).base,
        len(warehouse.snapshot().folders(STOCK)),
    ) == (base, 3)
    assert {0: 3, 1: 0, 2: 1, 3: 2, 4: 3, 5: -5}.items() <= read_amounts_by_item(
        warehouse
    ).items()


def test_failed_transaction_leaves_tables_unchanged(spark, warehouse):
    upsert(warehouse, {1: 1})
    with pytest.raises(InterruptedError), warehouse.update() as update:
        update.replace(PRICES, make_df(spark, PRICES, rows({1: 9})))
        update.upsert(STOCK, make_df(spark, STOCK, rows({1: 2})))
        assert (read_amounts_by_item(update), read_amounts_by_item(warehouse)) == (
            {1: 2},
            {1: 1},
        )
        raise InterruptedError
    assert (
        read_amounts_by_item(warehouse),
        read_amounts_by_item(warehouse, PRICES),
    ) == ({1: 1}, {})


def test_snapshot_is_isolated_from_later_commits(warehouse):
    upsert(warehouse, {1: 1})
    snapshot = warehouse.snapshot()
    seed_table(warehouse, STOCK, rows({2: 2}))
    assert (read_amounts_by_item(snapshot), read_amounts_by_item(warehouse)) == (
        {1: 1},
        {2: 2},
    )


def test_finds_latest_commit_after_old_commits_expire(warehouse):
    for amount in range(3):
        upsert(warehouse, {1: amount})
    for file in sorted(Path(warehouse.location).glob("_commits/*.json"))[:2]:
        file.unlink()
    assert (warehouse.snapshot().version, read_amounts_by_item(warehouse)) == (
        3,
        {1: 2},
    )


def test_concurrent_writes_to_same_table_reject_later_commit(spark, warehouse):
    with pytest.raises(WriteConflictError), warehouse.update() as update:
        update.upsert(STOCK, make_df(spark, STOCK, rows({1: 2})))
        upsert(warehouse, {1: 1})
    assert read_amounts_by_item(warehouse) == {1: 1}


def test_concurrent_writes_to_different_tables_both_commit(spark, warehouse):
    upsert(warehouse, {1: 1})
    with warehouse.update() as update:
        update.replace(PRICES, make_df(spark, PRICES, rows({1: 9})))
        update.note("pricing", "done")
        with warehouse.update() as concurrent_update:
            concurrent_update.upsert(STOCK, make_df(spark, STOCK, rows({1: 2})))
            concurrent_update.note("counting", "done")
    assert (
        read_amounts_by_item(warehouse),
        read_amounts_by_item(warehouse, PRICES),
    ) == ({1: 2}, {1: 9})
    assert warehouse.snapshot().notes == {"pricing": "done", "counting": "done"}


def test_auto_compaction_preserves_columns_added_by_another_writer(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_FOLDERS", 2)
    extended_table = STOCK.plus(remark="string")
    upsert(warehouse, {1: 1})
    with warehouse.update() as update:
        update.upsert(
            extended_table,
            make_df(spark, extended_table, [{"item": 2, "remark": "recounted"}]),
        )
    upsert(warehouse, {3: 3})
    upsert(warehouse, {4: 4})
    assert by_key(warehouse.read(extended_table), "remark", key="item") == {
        1: None,
        2: "recounted",
        3: None,
        4: None,
    }


def test_only_fragmented_tables_are_compacted(warehouse):
    seed_table(warehouse, PRICES, rows({1: 9}))
    upsert(warehouse, {1: 1})
    upsert(warehouse, {1: 2})
    assert compact_all(warehouse).keys() == {STOCK.name}
    assert (
        read_amounts_by_item(warehouse),
        len(warehouse.snapshot().folders(STOCK)),
    ) == ({1: 2}, 1)


def test_key_lookup_returns_only_matching_rows(spark, warehouse):
    upsert(warehouse, {1: 1, 2: 1, 3: 1})
    upsert(warehouse, {2: 2, 3: 2})
    keys_df = make_df(spark, STOCK, rows({1: 0, 2: 0, 9: 0})).select("item")
    assert by_key(
        warehouse.snapshot().read_matching(STOCK, keys_df), "amount", key="item"
    ) == {1: 1, 2: 2}


def test_compaction_writes_single_parquet_folder_and_preserves_extra_columns(
    spark, warehouse
):
    extended_table = STOCK.plus(remark="string")
    upsert(warehouse, {1: 1, 2: 1})
    with warehouse.update() as update:
        update.upsert(
            extended_table,
            make_df(
                spark, extended_table, [{"item": 2, "amount": 2, "remark": "recounted"}]
            ),
        )
    original_folders = warehouse.snapshot().folders(STOCK)
    assert superseded_folders(warehouse) == []

    compacted_df = spark.read.parquet(compact(warehouse, STOCK))
    assert sorted(map(tuple, compacted_df.collect())) == [
        (1, 1, None),
        (2, 2, "recounted"),
    ]
    assert superseded_folders(warehouse) == original_folders
    assert all(Path(folder).exists() for folder in original_folders)
