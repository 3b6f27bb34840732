"""Prepare training tokens from raw documents: language filtering, deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output, and the data directory. All but the last return the
``documents`` schema. Every stage processes texts of any length without truncation, accepts nulls in any column,
drops extra columns regardless of their names, and returns an empty result for empty input.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from smeltery.llm import bpe
from smeltery.llm.decontamination import drop_contaminated
from smeltery.llm.language import EvidenceColumns, identify_language
from smeltery.llm.near_duplicates import drop_near_duplicates
from smeltery.llm.queries import read_table, load_standard_vocabulary
from smeltery.llm.substrings import remove_repeated_passages
from smeltery.llm.trigrams import TrigramModel
from smeltery.session import build_session, materialize, staged

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is confidently identified, and set ``lang`` to the detected language.

    The model is trained on the labelled documents in ``sf_dir``. Texts that are null, contain no letters, or score
    about equally for two languages are dropped. Duplicate rows get the same result.
    """
    model = TrigramModel.fit(read_table(spark, sf_dir, "documents"))
    accepted_df = identify_language(docs, model, EvidenceColumns.of_documents()).filter(
        "accepted"
    )
    return accepted_df.withColumn("lang", col("language")).select(DOCUMENT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity of 0.8 or more), keeping the first document in each group.

    Rows with null or blank text, or a null id, are always kept. Other duplicate rows are reduced to one.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), similarity=0.8, shingle_words=5
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 words or more that appear in an earlier document, and drop documents this empties.

    Null and short texts are unchanged. Rows with the same id are not deduplicated against each other, and null ids
    sort last.
    """
    deduped = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS), window=50)
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return (
        deduped.filter("n_removed = 0 OR n_removed < n_words")
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 80% or more of the five-word shingles of any benchmark item in ``sf_dir``.

    Each row is evaluated independently, so null and empty texts are kept and duplicate rows get the same result.
    """
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids and flag whether they decode back to the original text.

    Returns one row per input row. Null or empty text produces no tokens.
    """
    encoded_df = bpe.encode(docs, load_standard_vocabulary(spark), and_decode=True)
    round_trips = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to shared scratch space and read back, so losing an executor only
    recomputes part of one stage. Intermediate output is deleted as soon as the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for name, stage in filter_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    staged(stage(spark, docs, sf_dir), name)
                ).rows
        return materialize(last_stage(spark, docs, sf_dir), last_name).rows


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the tokens")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)
