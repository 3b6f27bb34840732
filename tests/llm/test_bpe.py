"""Tests that BPE token IDs match tiktoken and decode back to the original text."""

from __future__ import annotations

import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import bpe
from smeltery.llm.queries import load_standard_vocabulary
from smeltery.llm.rank_queue import PairMerger
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents_df,
    executed_plan,
    generate_text,
    table,
)
from tests.support import records

BYTES = tuple(bytes([byte]) for byte in range(256))


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_standard_vocabulary(spark)


def make_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def naive_bpe_merge(piece, ranks):
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        index = min(pairs)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary):
    rng = random.Random(1)
    fragments = [*"  \n\t\r\x0b\x1c\x85    　'stdlA7٣²!…é中あ😀́\x00", "'ll", " the"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ]
    long_texts = [
        "a" * 100_001,
        "".join(rng.choices("acgt", k=100_000)),
        " " * 5000 + "x",
        generate_text(30_000, 1),
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, *long_texts, "<|endoftext|>"]),
        (None, "twice"),
        (None, "twice"),
    ]

    encoded = bpe.encode(
        make_documents_df(spark, rows), vocabulary, packed=True, and_decode=True
    )
    encoded = encoded.withColumnsRenamed(
        {"token_ids": "packed", "decoded": "decoded_at_once"}
    )
    actual = records(bpe.decode(bpe.encode(encoded, vocabulary), vocabulary))
    reference_encoder = make_tiktoken_encoder(vocabulary)
    assert len(actual) == len(rows)
    for row in actual:
        text, ids = row["text"] or "", row["token_ids"]
        assert ids == reference_encoder.encode_ordinary(text), repr(text[:80])
        assert (row["decoded"], row["packed"]) == (
            text.encode(),
            struct.pack(f"<{len(ids)}I", *ids),
        )
        assert (row["decoded_at_once"], row["n_tokens"]) == (text.encode(), len(ids))
    assert_clashing_columns_kept(actual)


def test_custom_pattern_allows_merges_across_words(spark):
    vocabulary = bpe.Vocabulary((*BYTES, None, b"a ", b"a b"), pattern=r"([^\n])+|\n")
    (row,) = records(
        bpe.encode(make_documents_df(spark, [(1, "a b a b\na")]), vocabulary)
    )
    assert row["token_ids"] == [258, 32, 258, 10, 97]


def test_decode_returns_null_for_unknown_ids_and_raw_bytes_for_partial_utf8(spark):
    ids = [[104, 105], [], None, [104, None], [256], [-1], [0xC3]]
    token_ids_df = table(spark, enumerate(ids), "n int, token_ids array<int>")
    decoded = bpe.decode(token_ids_df.coalesce(1), bpe.Vocabulary(BYTES)).orderBy("n")
    assert [row["decoded"] for row in records(decoded)] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
        b"\xc3",
    ]


def test_encode_evaluates_udf_once_without_shuffle(spark, vocabulary):
    plan = executed_plan(
        bpe.encode(
            make_documents_df(spark, [(1, "text")]), vocabulary, and_decode=True
        ).filter("n_tokens > 0")
    )
    assert (
        plan.count("tokens(text") == plan.count("EvalPython") == 1
        and "Exchange" not in plan
    )


def test_token_ids_are_correct_after_cache_eviction(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", len(vocabulary.tokens) + 300)
    codec = bpe._Codec(vocabulary)
    reference_encoder = make_tiktoken_encoder(vocabulary)
    for seed in [1, 2, 1, 3, 3, 4, 1]:
        texts = [generate_text(200, seed), "the end", ""]
        assert codec.encode(pa.array(texts)).to_pylist() == list(
            map(reference_encoder.encode_ordinary, texts)
        )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        records(
            bpe.decode(bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary)
        )
        == []
    )


def test_vocabulary_requires_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary(BYTES[1:])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=40).map(str.encode), min_size=1, max_size=4),
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.integers(1, 9000),
)
def test_pair_merger_matches_naive_merge_with_out_of_order_ranks(
    pieces, tokens, stride
):
    ranks = {
        token.encode(): rank * stride for rank, token in enumerate(["a", "b", *tokens])
    }
    merged, offsets = PairMerger(ranks).merge(pieces)
    ids_by_piece = [merged[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert ids_by_piece == [naive_bpe_merge(piece, ranks) for piece in pieces]
