"""Detect benchmark contamination in documents using only built-in Spark functions.

A short item and a long document have low similarity even when one contains the other, so the metric is
*containment*: the fraction of the item's shingles found in the document. As in LSH Ensemble (Zhu et al., 2016),
documents are partitioned by size and the MinHash search is tuned for each partition:

- An item's signature is its smallest shingle hashes. If up to ``slack`` shingles may be missing, a matching document
  has at least ``min_matches`` of the item's first ``slack + min_matches`` hashes, so there are no false negatives.
- Longer documents match more hashes by chance. Their partitions require more matches from longer signatures, and
  each partition is searched only for items small enough to fit in its documents.
- A document's signature is its smallest hashes, up to the maximum indexed hash for its partition.

Candidate pairs are then verified against the exact shingle text.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    array_size,
    arrays_zip,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from smeltery.functions.barriers import evaluate_once, let
from smeltery.functions.columns import unique_column_name
from smeltery.operators.skew import broadcast_if_small, lookup_join
from smeltery.session import Stage, materialize, staging
from smeltery.sources.files import WriteResult

# Partition p holds the documents whose shingle count has a bit length of p.
SIZE_PARTITIONS = 31
PARTITIONS_PER_VOTE = 4

# Maximum size of the bitmap filter of indexed hashes, in 64-bit words, regardless of benchmark size.
FILTER_WORDS = 1 << 20

# A document with more candidate items than this, such as a copy of the benchmark, is verified across several rows.
ITEMS_PER_ROW = 256

_NOT_WORD = r"[^\p{L}\p{M}\p{N}]+"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = 0.8,
    shingle_size: int = 5,
) -> DataFrame:
    """Find pairs of documents and benchmark items (``item_id``, ``text``) that meet ``min_containment``.

    Returns ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and their ratio ``containment``. Words are
    lowercased runs of letters and digits, so matching ignores spacing, case and punctuation. A text with fewer than
    ``shingle_size`` words is a single shingle; such an item matches only documents with exactly the same words.

    Texts are never truncated, and the threshold is inclusive. Null texts and texts with no words never match.
    Duplicate rows in either input count once, and null ids are preserved.
    """
    return _find_matches(documents, benchmark, min_containment, shingle_size).rows.drop(
        "document"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = 0.8,
    shingle_size: int = 5,
) -> DataFrame:
    """Drop rows flagged by ``find_contamination``, leaving the rest unchanged. Each row is checked on its own text."""
    matches = _find_matches(documents, benchmark, min_containment, shingle_size)
    key_col = unique_column_name("document", documents)
    id_col = unique_column_name("doc_id", documents)
    flagged = broadcast_if_small(
        matches.rows.select("document", "doc_id").toDF(key_col, id_col), matches.count
    )
    return documents.join(
        flagged,
        [
            _row_key("doc_id") == flagged[key_col],
            documents.doc_id.eqNullSafe(flagged[id_col]),
        ],
        "anti",
    )


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float,
    shingle_size: int,
) -> WriteResult:
    if not 0 < min_containment <= 1 or shingle_size < 1:
        raise ValueError(
            "the containment must be above 0 and at most 1, and a shingle has at least one word"
        )
    texts = documents.select(_row_key("doc_id").alias("document"), "doc_id", "text")
    with staging() as stage:
        shingle_sets = _build_item_shingle_sets(
            benchmark, Fraction(min_containment).limit_denominator(10**6), shingle_size
        )
        items = stage(shingle_sets, "items", n_shingles=F.sum(array_size("shingles")))
        index = stage(_build_signature_index(items.rows), "index")
        candidates = stage(
            _find_candidate_pairs(
                _compute_document_signatures(texts, index.rows, shingle_size, stage),
                index,
            ),
            "candidates",
        )
        return materialize(
            _verify_candidates(texts, items, candidates, shingle_size), "contamination"
        )


def _build_item_shingle_sets(
    benchmark: DataFrame, threshold: Fraction, shingle_size: int
) -> DataFrame:
    """Return each item with its ``shingles`` and the minimum overlap required for a match (``needs``)."""
    shingle_sets = (
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            _row_key("item_id").alias("item"),
            "item_id",
            _shingle_set(col("text"), shingle_size).alias("shingles"),
        )
    )
    min_overlap = ceil(
        array_size("shingles").cast("decimal(20,0)")
        * threshold.numerator
        / threshold.denominator
    )
    return shingle_sets.withColumn("needs", min_overlap.cast("int")).filter("needs > 0")


def _build_signature_index(items: DataFrame) -> DataFrame:
    """Return one row per hash in each item's longest signature, with the first size partition that uses it."""
    hashes = sort_array(transform("shingles", lambda shingle: xxhash64(shingle)))
    slack = array_size("shingles") - col("needs")
    ranked = items.select(
        "item", "needs", slack.alias("slack"), posexplode(hashes).alias("rank", "hash")
    )
    extra_matches = col("rank") - col("slack")
    first_partition = greatest(
        _size_partition(col("needs")), extra_matches * PARTITIONS_PER_VOTE
    )
    indexed = ranked.select(
        "hash", "item", "needs", first_partition.alias("first_partition")
    )
    return indexed.filter(col("first_partition") <= SIZE_PARTITIONS)


def _compute_document_signatures(
    texts: DataFrame, index: DataFrame, shingle_size: int, stage: Stage
) -> DataFrame:
    """Return ``(document, partition, hash)`` for signature hashes that pass a bitmap filter of the indexed hashes."""
    max_exprs = [
        F.max(when(col("first_partition") <= p, col("hash")))
        for p in range(SIZE_PARTITIONS + 1)
    ]
    max_hashes = lit(list(index.agg(*max_exprs).first())).cast("array<long>")
    word_index = col("hash").bitwiseAND(FILTER_WORDS - 1)
    bit_mask = call_function(
        "shiftleft",
        lit(1).cast("long"),
        shiftright("hash", 32).bitwiseAND(63).cast("int"),
    )
    bitmap = stage(
        index.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits")),
        "filter",
    ).rows

    words_df = texts.select("document", _tokenize(col("text")).alias("words"))
    partition = _size_partition(_window_count(col("words"), shingle_size))
    return (
        words_df.select(
            "document",
            "words",
            partition.alias("partition"),
            get(max_hashes, partition).alias("ceiling"),
        )
        .select(
            "document",
            "partition",
            "ceiling",
            explode(_word_windows(col("words"), shingle_size)).alias("window"),
        )
        .withColumn(
            "hash", evaluate_once(xxhash64(_shingle(col("window"), shingle_size)))
        )
        .filter("hash <= ceiling")
        .join(
            broadcast(bitmap),
            [word_index == col("word"), col("bits").bitwiseAND(bit_mask) != 0],
            "left_semi",
        )
        .select("document", "partition", "hash")
        .distinct()
    )


def _find_candidate_pairs(signatures: DataFrame, index: WriteResult) -> DataFrame:
    """Return the ``(document, item)`` pairs with enough matching hashes for the document's size partition."""
    min_matches = least(1 + floor(col("partition") / PARTITIONS_PER_VOTE), "needs")
    return (
        signatures.join(broadcast_if_small(index.rows, index.count), "hash")
        .filter("first_partition <= partition")
        .groupBy("document", "partition", "item", "needs")
        .count()
        .filter(col("count") >= min_matches)
        .select("document", "item")
    )


def _verify_candidates(
    texts: DataFrame, items: WriteResult, candidates: WriteResult, shingle_size: int
) -> DataFrame:
    """Return the candidate pairs whose exact shingle overlap meets the threshold.

    Only candidate documents are shuffled, and each is shingled once per batch of items. Items are broadcast if
    their total shingle count is small. Otherwise, items that match many documents are salted to avoid skew.
    """
    item_index = row_number().over(Window.partitionBy("document").orderBy("item")) - 1
    candidate_docs = texts.join(
        broadcast_if_small(candidates.rows.select("document"), candidates.count),
        "document",
        "semi",
    )
    item_batches = (
        lookup_join(
            candidates.rows,
            items.rows,
            ["item"],
            "document",
            items.metrics["n_shingles"] or 0,
        )
        .withColumn("part", floor(item_index / ITEMS_PER_ROW))
        .groupBy("document", "part")
        .agg(collect_list(struct("item_id", "shingles", "needs")).alias("items"))
    )

    def compute_overlaps(shingles: Column) -> Column:
        return transform(
            "items",
            lambda item: struct(
                item.item_id.alias("item_id"),
                array_size(item.shingles).alias("item_shingles"),
                array_size(array_intersect(shingles, item.shingles)).alias(
                    "shared_shingles"
                ),
                item.needs.alias("needs"),
            ),
        )

    return (
        candidate_docs.join(item_batches, "document")
        .select(
            "document",
            "doc_id",
            inline(let(_shingle_set(col("text"), shingle_size), compute_overlaps)),
        )
        .filter("shared_shingles >= needs")
        .drop("needs")
        .distinct()
        .withColumn("containment", col("shared_shingles") / col("item_shingles"))
    )


def _row_key(id_column: str) -> Column:
    """Hash the id and text into a non-null join key. Hash collisions only add candidates."""
    return xxhash64(id_column, "text")


def _size_partition(n_shingles: Column) -> Column:
    return length(F.bin(n_shingles))


def _tokenize(text: Column) -> Column:
    return array_remove(split(lower(coalesce(text, lit(""))), _NOT_WORD), "")


def _window_count(words: Column, shingle_size: int) -> Column:
    return greatest(array_size(words) - shingle_size + 1, lit(1))


def _word_windows(words: Column, shingle_size: int) -> Column:
    """Return one struct of words per shingle, padded with nulls for short texts."""
    count = _window_count(words, shingle_size)
    return arrays_zip(
        *(F.slice(words, offset + 1, count) for offset in range(shingle_size))
    )


def _shingle(window: Column, shingle_size: int) -> Column:
    return concat_ws(" ", *(window[str(offset)] for offset in range(shingle_size)))


def _shingle_set(text: Column, shingle_size: int) -> Column:
    windows = let(_tokenize(text), lambda words: _word_windows(words, shingle_size))
    return array_distinct(
        transform(windows, lambda window: _shingle(window, shingle_size))
    )
