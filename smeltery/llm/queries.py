"""Queries that run each corpus operator on a directory of tables and return compact, easily compared results.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality) and ``pages`` (page_id, url, html), each stored as ``<table>.parquet``. It is treated as read-only.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
)

from smeltery.llm import bpe, warc
from smeltery.llm.decontamination import find_contamination
from smeltery.llm.language import EvidenceColumns, identify_language
from smeltery.llm.near_duplicates import near_duplicate_groups
from smeltery.llm.quality_rules import apply_quality_rules
from smeltery.llm.rule_ensemble import fit_rule_ensemble, score_quality
from smeltery.llm.sharding import assign_shards, record_size
from smeltery.llm.statistics import split_words
from smeltery.llm.substrings import remove_repeated_passages
from smeltery.llm.trigrams import TrigramModel
from smeltery.session import limit_arrow_batch_size, create_scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Pages have no timestamp, so use a fixed one to keep WARC records reproducible.
CAPTURE_TIME = datetime(2025, 4, 7)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table. Every query starts here, so this also limits the session's Arrow batch size for text."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_standard_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the 50k byte-level BPE vocabulary from ``tokenizer_dir``, by default the local path in ``TOKENIZER_DIR``."""
    vocabulary_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return bpe.Vocabulary.load(spark, f"{vocabulary_dir}/{VOCABULARY_FILE}")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85, and whether it is kept."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), similarity=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return word counts and a hash of the remaining words."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=13
    )
    text_hash = sha2(concat_ws(" ", split_words(col("text"))), 256)
    return deduped.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page and document, using a trigram model trained on the documents."""
    documents = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages")
    model = TrigramModel.fit(documents)
    result_cols = ["language", "confidence", "accepted"]
    doc_languages = identify_language(
        documents, model, EvidenceColumns.of_documents()
    ).select("doc_id", *result_cols)
    page_languages = identify_language(pages, model, EvidenceColumns.of_pages()).select(
        "page_id", *result_cols
    )
    return doc_languages.unionByName(page_languages, allowMissingColumns=True).select(
        "doc_id", "page_id", *result_cols
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 contiguous shards of roughly equal byte size."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size(col("text")).alias("size"),
        checksum.alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    df = assign_shards(doc_sizes, 24, col("size"))
    return df.select(
        *doc_sizes.columns,
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    vocabulary = load_standard_vocabulary(spark)
    return bpe.encode(documents, vocabulary, packed=True, and_decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive with deduplicated payloads, then read them back."""
    archive_dir = create_scratch_folder(spark, "archive")
    index = warc.write_archive(
        read_table(spark, data_dir, "pages"), archive_dir, CAPTURE_TIME
    )
    return warc.read_pages(index, archive_dir).select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest(col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and the result of all rules."""
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(f"statistics.{field}" for field in count_fields),
        arrays_overlap("failed_rules", lit(["n_words", "repeat_word_ratio"])).alias(
            "base_failed"
        ),
        "kept",
        "failed_rules",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a rule ensemble trained on two thirds of the labels, holding out the rest."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_holdout)
        .select("doc_id", col("quality").alias("label"))
    )
    scored = score_quality(documents, fit_rule_ensemble(documents, labels))
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", "predicted")
