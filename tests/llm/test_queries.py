"""End-to-end tests for the corpus queries and pipeline."""

from __future__ import annotations

import base64
import hashlib
import struct
import zlib
from collections import Counter
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from smeltery.llm import queries, sql
from smeltery.session import materialize
from tests.llm.support import run_sql, with_clashing_columns, words
from tests.llm.test_bpe import make_tiktoken_encoder
from tests.support import assert_same_records, records, run_checks_concurrently

STATEMENTS = {
    "benchmark_leaks": sql.CONTAMINATION_SQL,
    "near_duplicates": sql.NEAR_DUPLICATES_SQL,
    "repeated_passages": sql.REPEATED_PASSAGES_SQL,
    "quality_verdicts": sql.QUALITY_COUNTS_SQL,
}


def column_by_id(data_dir, table, column):
    arrow_table = pq.read_table(data_dir / f"{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def check_languages(spark, rows, data_dir):
    lang_by_id = column_by_id(data_dir, "documents", "lang")
    html_by_id = column_by_id(data_dir, "pages", "html")
    assert len(rows) == len(lang_by_id) + len(html_by_id)
    assert sum(
        row["language"] == lang_by_id.get(row["doc_id"]) for row in rows
    ) >= 0.99 * len(lang_by_id)
    assert sum(
        f'lang="{row["language"]}"' in html_by_id.get(row["page_id"], "")
        for row in rows
    ) >= 0.95 * len(html_by_id)


def check_balanced_shards(spark, rows, data_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in column_by_id(data_dir, "documents", "text").items()
    }
    actual = sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
    assert actual == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    shard_sizes = [
        sum(row["size"] for row in rows if row["shard"] == shard) for shard in range(24)
    ]
    assert max(abs(size - sum(shard_sizes) / 24) for size in shard_sizes) <= max(
        row["size"] for row in rows
    )


def check_token_round_trip(spark, rows, data_dir):
    reference_encoder = make_tiktoken_encoder(queries.load_standard_vocabulary(spark))

    def compute_token_count_and_digests(text):
        token_ids = reference_encoder.encode_ordinary(text)
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return len(token_ids), *(
            hashlib.sha256(data).hexdigest() for data in (packed_ids, text.encode())
        )

    expected = [
        (doc_id, *compute_token_count_and_digests(text))
        for doc_id, text in column_by_id(data_dir, "documents", "text").items()
    ]
    assert sorted(tuple(row.values()) for row in rows) == sorted(expected)


def check_warc_round_trip(spark, rows, data_dir):
    pages = {
        page_id: html.encode()
        for page_id, html in column_by_id(data_dir, "pages", "html").items()
    }
    expected = [
        (page_id, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        for page_id, html in pages.items()
    ]
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(expected)


def check_quality_scores(spark, rows, data_dir):
    labels = column_by_id(data_dir, "labels", "quality")
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    )
    assert all(
        confusion_matrix[label, label] >= 9 * confusion_matrix[label, 1 - label]
        and confusion_matrix[label, label]
        for label in (0, 1)
    )


CHECKS = {
    "quality_scores": check_quality_scores,
    "languages": check_languages,
    "balanced_shards": check_balanced_shards,
    "token_round_trip": check_token_round_trip,
    "warc_round_trip": check_warc_round_trip,
}


@pytest.fixture(scope="module")
def on_realistic(request, spark, test_data):
    data_dir = test_data / "sf0.01"

    def check_query(session, name):
        result_df = getattr(queries, name)(session, str(data_dir))
        if name in CHECKS:
            return CHECKS[name](session, records(result_df), data_dir)
        expected = run_sql(STATEMENTS[name], data_dir)
        actual = result_df.select(expected.column_names).toArrow()
        assert actual.schema.types == expected.schema.types
        assert_same_records(actual.to_pylist(), expected.to_pylist())

    return run_checks_concurrently(request, spark, check_query)


@pytest.mark.parametrize("name", [*STATEMENTS, *CHECKS])
def test_query_results_on_realistic_data(on_realistic, name):
    on_realistic[name].result()


def test_pipeline_applies_every_stage(spark, test_data, tmp_path):
    sample = pq.read_table(test_data / "sf0.001" / "documents.parquet").to_pylist()
    unique_words = iter(
        dict.fromkeys(
            word for row in sample if row["lang"] == "en" for word in words(row["text"])
        )
    )
    first, second, third, fourth, passage, benchmark_text = (
        " ".join(islice(unique_words, n)) for n in [200] * 4 + [51, 20]
    )
    texts = [
        first,
        first,
        f"{first} more",
        f"{second}\n{passage}",
        f"{passage}\n{third}",
        f"{fourth} {benchmark_text}",
        passage,
    ]
    rows = [
        {"doc_id": n, "text": text, "lang": "en", "source": "web", "n_chars": 0}
        for n, text in enumerate(texts)
    ]
    edge_case_rows = [
        {"doc_id": 20},
        {"doc_id": 21, "text": ""},
        {"doc_id": 22, "text": "другой язык"},
        {"text": "the end of it"},
    ]
    pq.write_table(
        pa.Table.from_pylist([*rows, rows[0], *edge_case_rows]),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    tokenized_rows = records(corpus_pipeline.run(spark, str(tmp_path)))
    reference_encoder = make_tiktoken_encoder(queries.load_standard_vocabulary(spark))
    actual = Counter(
        (row["doc_id"], reference_encoder.decode(row["token_ids"]))
        for row in tokenized_rows
    )
    assert actual == Counter(
        [(0, first), (3, texts[3]), (4, third), (None, "the end of it")]
    )
    assert all(row["round_trips"] and row["lang"] == "en" for row in tokenized_rows)


@pytest.fixture(scope="module")
def on_odd_input(request, spark, test_data):
    data_dir = test_data / "sf0.001"
    stages = dict(corpus_pipeline.STAGES)

    def check_stage(session, name):
        schema = session.read.parquet(str(data_dir / "documents.parquet")).schema
        long_row = (3, "the " * 100_000, None, None, None)
        blank_rows = [(None,) * 5, (1, None, "en", "a", 0), (2, "", "en", "a", 0)]
        input_df = session.createDataFrame([*blank_rows, long_row, long_row], schema)
        result = materialize(
            stages[name](session, with_clashing_columns(input_df), str(data_dir)), name
        )
        assert result.count == {"language_id": 2, "near_dedup": 4}.get(name, 5)
        assert name == "bpe" or result.rows.dtypes == input_df.dtypes
        assert stages[name](session, input_df.limit(0), str(data_dir)).count() == 0

    return run_checks_concurrently(request, spark, check_stage)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_handle_edge_case_rows_and_empty_input(on_odd_input, name):
    on_odd_input[name].result()
