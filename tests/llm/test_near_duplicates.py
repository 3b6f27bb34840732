"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list

from smeltery.llm.minhash import TensoredBanding
from smeltery.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from smeltery.llm.resemblance import JaccardMatcher
from smeltery.session import distribute_package
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents_df,
    edit_words,
    executed_plan,
    generate_text,
    shingles,
    table,
    words,
)
from tests.support import records


def naive_group_duplicates(texts, similarity, shingle_size=5):
    """Return each text's shingle count and the lowest index in its connected component."""
    shingle_sets = [
        shingles(words(text and text.encode().lower().decode()), shingle_size)
        for text in texts
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingle_sets[a]
            and labels[a] != labels[b]
            and len(shingle_sets[a] & shingle_sets[b])
            >= similarity * len(shingle_sets[a] | shingle_sets[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return list(zip(map(len, shingle_sets), labels))


def family(base_text, num_variants, seed):
    rng = random.Random(seed)
    positions = range(len(words(base_text)))
    return [
        edit_words(
            base_text, *rng.sample(positions, rng.randint(1, 4)), mark=rng.choice("xyz")
        )
        for _ in range(num_variants)
    ]


def assert_groups_are_exact(spark, texts, similarity, **options):
    groups_df = near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), float(similarity), **options
    )
    actual = sorted(tuple(row.values()) for row in records(groups_df))
    expected = naive_group_duplicates(texts, similarity)
    assert actual == [
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, (n_shingles, component_id) in enumerate(expected)
    ]
    return [component_id for _, component_id in expected]


def test_groups_match_brute_force_for_typical_and_edge_case_texts(spark):
    base_words = words(generate_text(24, 1))
    chain_base = generate_text(200, 2)
    long_text = generate_text(60_000, 3)
    at_threshold = [
        " ".join(base_words),
        " ".join(base_words[:-3]),
        " ".join(base_words[4:]),
    ]
    chain = [
        edit_words(chain_base, *range(0, 20 * step, 10)) for step in reversed(range(8))
    ]
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "É b",
        "é b",
        "a a a a a",
        "a " * 50,
        long_text,
        edit_words(long_text, 59_999).upper(),
    ]
    texts = at_threshold + chain + edge_cases + family(generate_text(150, 4), 60, 4)
    component_ids = assert_groups_are_exact(spark, texts, Fraction(17, 20))
    assert component_ids[:11] == [0, 0, 2, *[3] * 8]


def test_groups_split_across_tasks_stay_connected(spark):
    base_text = generate_text(100, 5)
    boilerplate = generate_text(70, 6)
    variants_without_base = family(generate_text(120, 7), 90, 7)
    boilerplate_texts = [
        f"{boilerplate} {generate_text(seed % 25, seed)}" for seed in range(100, 160)
    ]
    texts = [
        *family(base_text, 120, 5),
        *variants_without_base,
        *boilerplate_texts,
        *[base_text] * 150,
    ]
    component_ids = assert_groups_are_exact(
        spark, texts, Fraction(4, 5), task_bytes=12_000
    )
    assert 50 < len(set(component_ids)) < 200


def test_deduplication_handles_null_ids_and_duplicate_rows(spark, either_size):
    text = generate_text(40, 8)
    other_text = generate_text(40, 9)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (7, text),
        (8, other_text),
        (8, None),
        (9, other_text),
        (10, None),
        (11, None),
    ]
    actual = records(drop_near_duplicates(make_documents_df(spark, rows)))
    expected = [
        (None, text),
        (5, text),
        (8, other_text),
        (8, None),
        (10, None),
        (11, None),
    ]
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert_clashing_columns_kept(actual)


def test_deduplication_is_independent_of_row_order(spark):
    rows = [
        (doc_id, "same", {"crawl": crawl}) for doc_id in (1, None) for crawl in "abc"
    ]
    ddl = "doc_id long, text string, tags map<string, string>"
    results = [
        records(drop_near_duplicates(table(spark, ordered_rows, ddl)).orderBy("doc_id"))
        for ordered_rows in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and [row["doc_id"] for row in results[0]] == [
        None,
        1,
    ]


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(
            spark,
            enumerate([generate_text(9, 1), generate_text(9, 1), generate_text(9, 2)]),
        )
    )
    assert "hashpartitioning" not in executed_plan(deduplicated_df) and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [0, 2]


def test_empty_input_returns_no_groups(spark):
    groups_df = near_duplicate_groups(make_documents_df(spark, []))
    assert (groups_df.columns, groups_df.count()) == (
        ["doc_id", "n_shingles", "component_id", "kept"],
        0,
    )


def test_lsh_collision_rate_matches_theoretical_rate(spark):
    distribute_package(spark)
    banding = TensoredBanding(half_keys=4)
    half_similar_rows = [
        (seed, f"{generate_text(104, seed)} {generate_text(50, seed + seed_offset)}")
        for seed in range(1000)
        for seed_offset in (1000, 2000)
    ]
    signatures_df = make_documents_df(spark, half_similar_rows).select(
        "doc_id", banding.signature(col("text"), 5).alias("signature")
    )
    pairs_df = signatures_df.groupBy("doc_id").agg(
        collect_list(banding.table_keys(col("signature.half_keys")))
    )
    key_pairs = [pair for _, pair in pairs_df.collect()]
    assert {len(keys) for pair in key_pairs for keys in pair} == {16}
    observed_rate = sum(
        bool(set(left) & set(right)) for left, right in key_pairs
    ) / len(key_pairs)
    assert observed_rate == pytest.approx(banding.collision_rate(0.5), abs=0.04)


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1])
def test_banding_meets_target_false_negative_rate(similarity):
    assert (
        1 - TensoredBanding.for_similarity(similarity, 1e-6).collision_rate(similarity)
        <= 1e-6
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abA \n", max_size=16), min_size=1, max_size=12),
    st.sampled_from([(1, 2), (4, 5), (1, 1)]),
)
def test_jaccard_matcher_components_match_brute_force(texts, ratio):
    labels = JaccardMatcher(Fraction(*ratio), 2).components(pa.array(texts))
    assert labels.tolist() == [
        component_id
        for _, component_id in naive_group_duplicates(texts, Fraction(*ratio), 2)
    ]


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        near_duplicate_groups(make_documents_df(spark, []), similarity=0)
