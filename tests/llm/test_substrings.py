"""Tests for repeated passage removal against a dictionary-based reference implementation."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from smeltery.llm.count_min import MAX_COUNT, CountMinSketch
from smeltery.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents_df,
    executed_plan,
    generate_text,
    words,
)
from tests.support import records


def naive_remove_repeats(rows, window_size):
    def extract_windows(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]

    def get_rank(doc_id):
        return float("inf") if doc_id is None else doc_id

    min_rank_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: get_rank(row[0])):
        for window in extract_windows(text):
            min_rank_by_window.setdefault(window, get_rank(doc_id))
    for doc_id, text in rows:
        repeat_starts = [
            start
            for start, window in enumerate(extract_windows(text))
            if min_rank_by_window[window] < get_rank(doc_id)
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(window_size)
        }
        remaining_words = tuple(
            word
            for position, word in enumerate(words(text))
            if position not in removed_positions
        )
        yield doc_id, len(words(text)), len(removed_positions), frozenset(
            removed_positions
        ), remaining_words


def make_corpus():
    rng = random.Random(1)
    long_text = generate_text(80_000, 1)
    random_texts = [
        " ".join(rng.choices("abcé", k=rng.randrange(40))) for _ in range(120)
    ]
    shared_passage_texts = [
        f"{generate_text(6, seed)} {generate_text(9, 0)}\n{generate_text(6, -seed - 1000)}"
        for seed in range(10, 200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        *shared_passage_texts,
        long_text,
        f"{generate_text(9, 2)} {long_text[-200:]}",
        "ha " * 500,
        "ha " * 400,
    ]
    ids = rng.sample(range(-1000, 1000), len(texts))
    duplicate_row = (5000, generate_text(20, 3))
    return [
        *zip(ids, texts),
        duplicate_row,
        duplicate_row,
        (None, duplicate_row[1]),
        (None, generate_text(20, 4)),
        (None, generate_text(20, 4)),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"block_bytes": 20_000, "counters_per_window": 0.01}]
)
def test_removal_is_exact_regardless_of_sketch_accuracy(spark, options):
    rows = make_corpus()
    results = records(
        remove_repeated_passages(make_documents_df(spark, rows), window=5, **options)
    )

    def to_comparable_tuple(row):
        removed_positions = frozenset(
            position
            for span in row["removed_spans"]
            for position in range(span["start"], span["stop"])
        )
        return (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            removed_positions,
            tuple(words(row["text"])),
        )

    assert Counter(map(to_comparable_tuple, results)) == Counter(
        naive_remove_repeats(rows, 5)
    )
    assert_clashing_columns_kept(results)


def test_preserves_whitespace_outside_passages_and_scans_input_once(spark, tmp_path):
    texts = [
        "a b c",
        " x\ty\na b\nc  z\n",
        "a  b c\n\nrest ",
        "kept \n a b c\n",
        " a b c ",
        "  un touched\n",
        "",
        None,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents")
    )
    result_df = remove_repeated_passages(
        spark.read.parquet(str(tmp_path / "documents")), window=3
    ).select("doc_id", "text")
    assert executed_plan(result_df).count("FileScan") == 1
    expected = ["a b c", " x\ty\nz\n", "rest ", "kept", "", "  un touched\n", "", None]
    assert [text for _, text in sorted(result_df.collect())] == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_merged_sketch_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(1).integers(2**32, size=30_000, dtype=np.uint32)
    sketch = CountMinSketch(3 * len(keys))
    sketch.merge(keys[:20_000])
    sketch.merge(keys[19_000:])
    assert (sketch.estimate(keys[19_000:20_000]) >= 2).all()
    assert (sketch.estimate(keys[:19_000]) > 1).mean() < 0.04
    sketch.merge(np.repeat(keys[:1], 2**16 - 1))
    assert sketch.estimate(keys[:1]) == MAX_COUNT
