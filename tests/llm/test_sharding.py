"""Tests that shards are contiguous, balanced by size and have no offset gaps."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql.functions import col, length

from smeltery.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents_df,
)
from tests.support import records


def shard_documents(spark, rows, num_shards):
    return assign_shards(
        make_documents_df(spark, rows), num_shards, record_size(col("text"))
    )


def assert_contiguous_offsets(sharded_rows, num_shards):
    """Check each row's offset, shard and slot against a cumulative sum, and return the bytes per shard."""
    sharded_rows = sorted(sharded_rows, key=lambda row: row["byte_offset"])
    ids = [row["doc_id"] for row in sharded_rows]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id))
    sizes = [len((row["text"] or "").encode()) + 8 for row in sharded_rows]
    rows_per_shard = Counter()
    bytes_per_shard = Counter()
    for row, size, offset in zip(sharded_rows, sizes, accumulate(sizes, initial=0)):
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        assert (row["byte_offset"], row["shard"], row["slot"]) == (
            offset,
            shard,
            rows_per_shard[shard],
        )
        rows_per_shard[shard] += 1
        bytes_per_shard[shard] += size
    return bytes_per_shard


def test_shards_are_balanced_with_edge_cases_ties_and_duplicates(spark):
    rng = random.Random(1)
    random_rows = [
        (rng.randrange(-500, 500), "é" * rng.randrange(50)) for _ in range(600)
    ]
    hot_key_rows = [(7, "x" * (size % 90)) for size in range(300)]
    rows = [
        *random_rows,
        *hot_key_rows,
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "same")] * 5,
    ]
    sharded_rows = records(shard_documents(spark, rows, 7))
    assert Counter((row["doc_id"], row["text"]) for row in sharded_rows) == Counter(
        rows
    )
    bytes_per_shard = assert_contiguous_offsets(sharded_rows, 7)
    assert all(
        abs(bytes_per_shard[shard] - bytes_per_shard.total() / 7) <= 108
        for shard in range(7)
    )
    assert_clashing_columns_kept(sharded_rows)


def test_oversized_document_leaves_some_shards_empty(spark):
    sharded_rows = records(
        shard_documents(spark, [(1, "a"), (2, "b" * 2_000_000), (3, None)], 5)
    )
    assert sorted(assert_contiguous_offsets(sharded_rows, 5)) == [0, 2, 4]


def test_empty_input_returns_no_shards(spark):
    assert shard_documents(spark, [], 3).count() == 0


def test_all_null_sizes_assign_rows_to_first_shard(spark):
    sharded_df = assign_shards(
        make_documents_df(spark, [(1, None), (2, None)]), 3, length("text")
    )
    assert sorted(sharded_df.select("doc_id", "shard", "slot").collect()) == [
        (1, 0, 0),
        (2, 0, 1),
    ]


def test_write_shards_writes_rows_in_id_order(spark, tmp_path):
    write_shards(
        shard_documents(spark, [(-doc_id, "text") for doc_id in range(40)], 4),
        str(tmp_path / "shards"),
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert {file.parent.name for file in files} == {
        f"shard={shard}" for shard in range(4)
    }
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(-39, 1))
