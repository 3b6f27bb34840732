"""Near-duplicate detection: MinHash LSH candidates from tensored banding, verified on full shingle sets.

Identical shingle sets are deduplicated first, so any number of exact duplicates becomes a single candidate. No step
enumerates a bucket's pairs or collects a bucket in one task. Each bucket is aggregated to its minimum id, and the
aggregate is materialized before it is joined back so that adaptive query execution can split skewed keys.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    octet_length,
    when,
)

from smeltery.functions.columns import unique_column_name
from smeltery.llm.minhash import TensoredBanding
from smeltery.llm.resemblance import JaccardMatcher
from smeltery.llm.rows import row_hash
from smeltery.llm.verification import SimilarityVerifier
from smeltery.operators.graphs import connected_components
from smeltery.operators.merge import top_per_key
from smeltery.operators.skew import broadcast_if_small, join_null_safe, lookup_join
from smeltery.session import Stage, materialize, distribute_package, staging

# Fixed overhead added to each text's size, which caps the number of short texts per task.
_TEXT_OVERHEAD_BYTES = 256


def near_duplicate_groups(
    documents: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    task_bytes: int = 16 << 20,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Each document is represented by its set of ``shingle_words``-word shingles, with ASCII letters lowercased; a
    shorter text is a single shingle. Two documents match if their Jaccard similarity is at least ``similarity``,
    compared using integer arithmetic. ``component_id`` is the minimum id in the connected component, and that
    document is ``kept``. There are no false positives, and a match exactly at the threshold is missed with
    probability at most ``miss_rate``.

    Texts are never truncated. Null or blank texts have no shingles and no matches. Rows that share an id are treated
    as one document with the union of their matches. Rows with a null id have no matches, get a null component and
    are kept. ``task_bytes`` is the amount of text a task verifies at once; larger groups are split, never truncated.
    """
    matcher = JaccardMatcher(
        Fraction(similarity).limit_denominator(10**6), shingle_words
    )
    banding = TensoredBanding.for_similarity(similarity, miss_rate)
    distribute_package(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long").alias("id"), "text")
    weight = octet_length("text").cast("long") + _TEXT_OVERHEAD_BYTES
    signatures = texts.select(
        "id",
        weight.alias("weight"),
        banding.signature(col("text"), shingle_words).alias("of"),
    )

    with staging() as stage:
        staged_signatures = stage(
            signatures.select("id", "weight", "of.*"), "signatures"
        ).rows
        shingle_sets = stage(
            _deduplicate_shingle_sets(staged_signatures),
            "sets",
            copied=count_if("copied"),
        )
        candidate_groups = _build_candidate_groups(
            _build_lsh_entries(shingle_sets.rows, stage), stage
        )
        edges = SimilarityVerifier(texts, matcher, task_bytes, stage).links(
            candidate_groups
        )
        roots = stage(connected_components(edges), "components")

        canonical_ids = shingle_sets.rows.filter("copied").select(
            "digest", col("id").alias("original")
        )
        nodes = lookup_join(
            staged_signatures,
            canonical_ids,
            ["digest"],
            "id",
            shingle_sets.metrics["copied"],
            "left",
        )
        nodes = nodes.withColumn(
            "node", when(col("id").isNotNull(), coalesce("original", "id"))
        )
        component_id = coalesce("root", "node")
        groups = lookup_join(
            nodes, roots.rows, ["node"], "id", roots.count, "left"
        ).select(
            col("id").alias("doc_id"),
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
        return materialize(groups, "groups").rows


def drop_near_duplicates(
    documents: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the lowest id in each group found by ``near_duplicate_groups``.

    Rows with the same id and text are deduplicated deterministically. Only rows with duplicate ids are compared,
    which avoids grouping the remaining texts.
    """
    id_counts = (
        near_duplicate_groups(documents, similarity, shingle_words)
        .groupBy("doc_id", "kept")
        .count()
    )
    affected = materialize(
        id_counts.filter("NOT kept OR count > 1"), "affected", repeated=count_if("kept")
    )
    affected_ids = broadcast_if_small(affected.rows.select("doc_id"), affected.count)
    unaffected = join_null_safe(documents, affected_ids, ["doc_id"], "anti")
    if not affected.metrics["repeated"]:
        return unaffected
    duplicate_ids = broadcast_if_small(
        affected.rows.filter("kept").select("doc_id"), affected.metrics["repeated"]
    )
    duplicates = join_null_safe(documents, duplicate_ids, ["doc_id"])
    rank_col = unique_column_name("rank", documents)
    return unaffected.union(
        top_per_key(duplicates, ["doc_id", "text"], [row_hash()], 1, rank_col).drop(
            rank_col
        )
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, identified by its minimum document id."""
    return (
        signatures.dropna(subset=["id", "digest"])
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            (count("*") > 1).alias("copied"),
            F.max("weight").alias("weight"),
            any_value("half_keys").alias("half_keys"),
        )
    )


def _build_lsh_entries(shingle_sets: DataFrame, stage: Stage) -> DataFrame:
    """Return ``(key, id, weight)`` for each hash table in which a shingle set may collide with another.

    A table key can only collide if both of its halves do, so the many sets with no similar set produce no keys.
    """
    half_keys = shingle_sets.select(
        "id", "weight", explode("half_keys").alias("half_key")
    )
    shared_keys = stage(
        half_keys.groupBy("half_key").count().filter("count > 1").drop("count"),
        "half-keys",
    ).rows
    return (
        half_keys.join(shared_keys, "half_key", "left_semi")
        .groupBy("id", "weight")
        .agg(collect_list("half_key").alias("half_keys"))
        .select(
            explode(TensoredBanding.table_keys(col("half_keys"))).alias("key"),
            "id",
            "weight",
        )
    )


def _build_candidate_groups(entries: DataFrame, stage: Stage) -> DataFrame:
    """Return ``(leader, id, weight)`` such that any two sets in the same bucket share a leader.

    Each bucket maps to its minimum id, and then to the minimum id that shares a bucket with that one. This merges
    the many buckets of a near-duplicate cluster into one candidate group, so each text is shuffled to about one task.
    """
    entries = stage(entries, "tables").rows
    buckets = entries.groupBy("key").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    shared_buckets = stage(buckets.filter("first <> last").drop("last"), "buckets").rows
    members = stage(
        entries.join(shared_buckets, "key").select("first", "id", "weight").distinct(),
        "members",
    ).rows
    leaders = stage(
        members.groupBy("id").agg(F.min("first")).toDF("first", "leader"), "leaders"
    ).rows
    return stage(
        members.join(leaders, "first").select("leader", "id", "weight").distinct(),
        "neighbourhoods",
    ).rows
