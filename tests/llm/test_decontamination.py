"""Tests that the containment search matches a brute-force comparison of all documents and benchmark items."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest

from smeltery.llm.decontamination import (
    ITEMS_PER_ROW,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents_df,
    edit_words,
    generate_text,
    shingles,
    table,
)
from tests.support import records

BENCHMARK_ITEM = "What is the capital of the Moon, and who lives there these days?"


def make_benchmark_df(spark, rows):
    return table(spark, rows, "item_id long, text string")


def naive_find_leaks(documents, items, containment):
    def build_shingle_sets(rows):
        return [
            (key, shingles(re.findall(r"[^\W_]+", (text or "").lower())))
            for key, text in set(rows)
        ]

    return {
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in build_shingle_sets(documents)
        for item_id, item_shingles in build_shingle_sets(items)
        if item_shingles
        and len(item_shingles & doc_shingles) >= containment * len(item_shingles)
    }


@pytest.mark.parametrize("containment", [Fraction(4, 5), Fraction(1, 2)])
def test_finds_benchmark_items_in_documents_of_any_length(spark, containment):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(n_words, item_id))
        for item_id, n_words in enumerate([5, 6, 9, 14, 14, 30, 60, 200, 900])
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(70_000, 20)} {items[3][1]}",
        edit_words(items[3][1], 1),
        edit_words(items[4][1], 2),
    ]
    for seed in range(100, 220):
        item = rng.choice(items)[1]
        edited_item = edit_words(item, *rng.choices(range(60), k=rng.randrange(4)))
        texts.append(
            f"{generate_text(rng.choice([0, 3, 40, 700]), seed)} {edited_item} {generate_text(rng.randrange(5), seed + 500)}"
        )
    items += [
        (50, None),
        (51, ""),
        (52, "?!"),
        (53, "one"),
        (54, BENCHMARK_ITEM),
        (54, BENCHMARK_ITEM),
        (None, items[0][1]),
    ]
    rows = [
        *enumerate(texts),
        (900, BENCHMARK_ITEM.upper().replace(" ", " \n* ")),
        (901, BENCHMARK_ITEM),
        (901, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
    ]

    actual = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        float(containment),
    ).collect()
    expected = naive_find_leaks(rows, items, containment)
    assert (
        len(actual) == len(expected) > 60
        and {tuple(row[:4]) for row in actual} == expected
    )
    assert (7, 3, 10, 8) in expected, "a tie with the threshold counts"


def test_finds_all_matches_with_document_and_item_skew(spark, either_size):
    items = [
        (item_id, generate_text(12, item_id))
        for item_id in range(2 * ITEMS_PER_ROW + 1)
    ]
    rows = [
        (doc_id, f"{generate_text(20, doc_id)} {items[0][1]}")
        for doc_id in range(1000, 1400)
    ]
    rows.append((1, "\n".join(text for _, text in items)))
    actual = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    assert len(actual) == 400 + len(items)
    assert {tuple(row[:4]) for row in actual} == naive_find_leaks(
        rows, items, Fraction(4, 5)
    )


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, f"{generate_text(50, 1)} {BENCHMARK_ITEM}"),
        (1, "clean"),
        (2, None),
        (2, None),
        (None, BENCHMARK_ITEM),
        (None, ""),
    ]
    clean_rows = records(
        drop_contaminated(
            make_documents_df(spark, rows),
            make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
        )
    )
    assert sorted((repr((row["doc_id"], row["text"])) for row in clean_rows)) == sorted(
        map(repr, [*rows[1:4], rows[5]])
    )
    assert_clashing_columns_kept(clean_rows)


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, BENCHMARK_ITEM)]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )
