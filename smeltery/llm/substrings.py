"""Substring deduplication across documents, with a count-min sketch as a prefilter.

Most windows in a corpus are unique, and grouping them all would shuffle several times the corpus size. Instead,
documents are hash-partitioned into *blocks* of bounded size and processed in three passes:

1. Build a sketch of each block's windows and merge the sketches. The merged sketch grows with the corpus, so it
   stays distributed, hash-partitioned into *slices*. Each block sends its part of a slice in sparse form (four
   bytes per window), and each slice returns one flag bit per window, set if the estimated count exceeds one.
2. Group only the flagged windows by their 128-bit fingerprints to find the first document containing each.
   The sketch never underestimates, so no duplicate is missed, and this pass eliminates its false positives.
3. In each block, remove the windows that first occur in another document.

A block emits each distinct window once, along with its first document containing that window. A passage that
appears in a third of the corpus therefore costs one entry per block. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from smeltery.llm.count_min import CountMinSketch
from smeltery.llm.memory import releasing_memory
from smeltery.llm.words import Words, lengths_to_offsets
from smeltery.session import distribute_package

BLOCK_BYTES = (4 << 20, 64 << 20)
BLOCKS_PER_SLICE = 4

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64

_SKETCH_SCHEMA = "block int, slice int, keys binary"
_CANDIDATE_SCHEMA = "block int, slice int, flags binary, claims binary"
_FLAGS_SCHEMA = "block int, slice int, flags binary"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>"

_CANDIDATE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("first_id", "<i8")])
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    block_bytes: int | None = None,
    counters_per_window: float = 3,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns every row with its remaining ``text``, its original ``n_words``, ``n_removed``, and ``removed_spans``
    as half-open ranges of word positions. Windows are matched against the original input. Whitespace after a span
    is removed with it, as is whitespace before a span that ends the text; all other whitespace is preserved.

    Null, empty and short texts are returned unchanged, and long texts are never truncated. Repeats within one
    document, or between rows with the same id, are kept. Null ids sort last.

    ``block_bytes`` and ``counters_per_window`` never affect the result. A task needs about 30 times
    ``block_bytes`` of memory. By default, block size scales with the square root of the corpus size, clamped to
    ``BLOCK_BYTES``, which amortizes the overhead of the messages between blocks and slices.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = documents.sparkSession
    distribute_package(spark)
    total_bytes = (
        documents.agg(
            F.sum(zeroifnull(octet_length("text")).cast("long") + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    block_bytes = block_bytes or int(np.clip(10 * math.sqrt(total_bytes), *BLOCK_BYTES))
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    layout = _Layout(window, math.ceil(n_blocks / BLOCKS_PER_SLICE))

    partitioned = documents.select(
        pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int").alias("block"),
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("id"),
        struct("*").alias("row"),
    )
    # All three passes use the same grouping of the same rows, so Spark shuffles the texts only once.
    blocks = partitioned.groupBy("block")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    sketches = blocks.applyInArrow(
        lambda block: _build_sketch(layout, block), _SKETCH_SCHEMA
    ).groupBy("slice")
    candidates = sketches.applyInArrow(
        lambda parts: _flag_candidate_windows(counters_per_window, parts), _FLAGS_SCHEMA
    ).groupBy("block")
    fingerprints = blocks.cogroup(candidates).applyInArrow(
        lambda block, flags: _fingerprint_candidates(layout, block, flags),
        _CANDIDATE_SCHEMA,
    )
    repeats = (
        fingerprints.groupBy("slice")
        .applyInArrow(lambda claimed: _settle(claimed), _FLAGS_SCHEMA)
        .groupBy("block")
    )
    deduplicated = blocks.cogroup(repeats).applyInArrow(
        lambda block, flags: _remove_repeated_windows(layout, block, flags),
        StructType([partitioned.schema["row"], *result_schema]),
    )

    row = col("row")
    for name in result_schema.names:
        row = row.withField(name, col(name))
    return deduplicated.select(row.alias("row")).select("row.*")


@dataclass(frozen=True)
class _Layout:
    window: int
    n_slices: int


class _Block:
    """A block's distinct windows, sorted by fingerprint so the order is stable across passes and task retries."""

    def __init__(self, documents: pa.Table, layout: _Layout):
        window, n_slices = layout.window, layout.n_slices
        self.texts = pc.struct_field(documents["row"], "text").combine_chunks()
        self.words = Words.of(self.texts)
        high, low = (self.words.window_hashes(window, seed) for seed in (0, 1))
        self.ids = np.repeat(
            documents["id"].to_numpy(), self.words.window_counts(window)
        )
        unique_indices, self.group, self.first_id = _group(high, low, self.ids)
        self.high = high[unique_indices]
        self.low = low[unique_indices]
        self._bounds = np.searchsorted(
            (self.high >> 32) * n_slices >> 32, np.arange(n_slices + 1, dtype=np.uint64)
        )

    def used_slices(self) -> list[int]:
        """Return the ids of the sketch slices that contain windows from this block."""
        return np.flatnonzero(np.diff(self._bounds)).tolist()

    def part(self, slice_id: int) -> slice:
        """Return the index range of the distinct windows in a slice."""
        return slice(self._bounds[slice_id], self._bounds[slice_id + 1])

    def flagged(self, flags_table: pa.Table) -> list[np.ndarray]:
        """Return the indices of the distinct windows flagged by each row of ``flags_table``."""
        slice_flags = zip(
            flags_table["slice"].to_pylist(), flags_table["flags"].to_pylist()
        )
        return [
            self._bounds[slice_id] + np.flatnonzero(_unpack_bits(flags))
            for slice_id, flags in slice_flags
        ]


@releasing_memory
def _build_sketch(layout: _Layout, documents: pa.Table) -> pa.Table:
    """Build a block's sparse sketch, partitioned into slices."""
    block = _Block(documents, layout)
    slice_ids = block.used_slices()
    keys = (block.low >> 32).astype("<u4")
    return pa.table(
        {
            "block": pa.repeat(documents["block"][0], len(slice_ids)),
            "slice": pa.array(slice_ids, pa.int32()),
            "keys": _to_binary_array(
                keys[block.part(slice_id)] for slice_id in slice_ids
            ),
        }
    )


@releasing_memory
def _flag_candidate_windows(counters_per_window: float, sketches: pa.Table) -> pa.Table:
    """Merge one slice of every block's sketch and flag the windows that may occur in multiple blocks."""
    keys, parts = _concat_messages(sketches["keys"], np.dtype("<u4"))
    merged = CountMinSketch(math.ceil(len(keys) * counters_per_window))
    merged.merge(keys)
    is_candidate = merged.estimate(keys) > 1
    return _build_flags_table(sketches, (is_candidate[part] for part in parts))


@releasing_memory
def _fingerprint_candidates(
    layout: _Layout, documents: pa.Table, suspects: pa.Table
) -> pa.Table:
    """Append each flagged window's fingerprint and the id of the block's first document containing it."""
    block = _Block(documents, layout)
    records = np.rec.fromarrays(
        [block.high, block.low, block.first_id], dtype=_CANDIDATE_DTYPE
    )
    return suspects.append_column(
        "claims",
        _to_binary_array(records[indices] for indices in block.flagged(suspects)),
    )


@releasing_memory
def _settle(claimed: pa.Table) -> pa.Table:
    """Group a slice's candidates by fingerprint and flag only those found in an earlier document of another block."""
    candidates, parts = _concat_messages(claimed["claims"], _CANDIDATE_DTYPE)
    _, group_ids, first_id = _group(
        candidates["high"], candidates["low"], candidates["first_id"]
    )
    is_duplicate = candidates["first_id"] > first_id[group_ids]
    flags = [_unpack_bits(packed) for packed in claimed["flags"].to_pylist()]
    for bits, part in zip(flags, parts):
        bits[np.flatnonzero(bits)] = is_duplicate[part]
    return _build_flags_table(claimed, flags)


@releasing_memory
def _remove_repeated_windows(
    layout: _Layout, documents: pa.Table, repeats: pa.Table
) -> pa.Table:
    """Remove a block's windows that also occur in an earlier document, in this block or any other."""
    block = _Block(documents, layout)
    is_cross_block_duplicate = np.zeros(len(block.high), bool)
    for indices in block.flagged(repeats):
        is_cross_block_duplicate[indices] = True
    is_duplicate = is_cross_block_duplicate[block.group] | (
        block.ids > block.first_id[block.group]
    )
    starts = block.words.window_starts(layout.window)[is_duplicate]
    doc_offsets = lengths_to_offsets(block.words.counts)
    spans = [
        _merge_window_spans(starts[begin:end] - doc_offset, layout.window)
        for doc_offset, (begin, end) in zip(
            doc_offsets, pairwise(np.searchsorted(starts, doc_offsets))
        )
    ]
    return pa.table(
        {
            "row": documents["row"],
            "text": pa.array(
                map(_remove_spans, block.texts.to_pylist(), spans), pa.string()
            ),
            "n_words": pa.array(block.words.counts, pa.int64()),
            "n_removed": pa.array(
                [sum(stop - start for start, stop in doc_spans) for doc_spans in spans],
                pa.int64(),
            ),
            "removed_spans": pa.array(spans, _SPANS_TYPE),
        }
    )


def _group(
    high: np.ndarray, low: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and group by fingerprint, returning (one entry index per group, group id per entry, min id per group)."""
    order = np.argsort(high)
    high_changed = np.diff(high[order]) != 0
    low_changed = np.diff(low[order]) != 0
    if (low_changed & ~high_changed).any():
        order = np.lexsort((low, high))
        low_changed = np.diff(low[order]) != 0
    is_first = np.ones(len(order), bool)
    is_first[1:] = high_changed | low_changed
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_first) - 1
    return (
        order[is_first],
        group_ids,
        np.minimum.reduceat(ids[order], np.flatnonzero(is_first)),
    )


def _merge_window_spans(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into word spans. ``starts`` must be sorted in ascending order."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > window)
    return list(
        zip(
            starts[np.append(0, gaps + 1)].tolist(),
            (starts[np.append(gaps, -1)] + window).tolist(),
        )
    )


def _remove_spans(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    if not spans:
        return text
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    bounds = [0]
    for start, stop in spans:
        bounds += (
            [word_starts[start], word_starts[stop]]
            if stop < len(word_starts)
            else [word_ends[start - 1] if start else 0, len(raw)]
        )
    bounds.append(len(raw))
    return b"".join(
        raw[begin:end] for begin, end in zip(bounds[::2], bounds[1::2])
    ).decode()


def _to_binary_array(arrays: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def _concat_messages(
    messages: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, list[slice]]:
    """Deserialize all messages into one array and return it with each message's index range."""
    offsets = lengths_to_offsets(
        pc.binary_length(messages).to_numpy() // dtype.itemsize
    )
    return np.frombuffer(b"".join(messages.to_pylist()), dtype), [
        slice(*bounds) for bounds in pairwise(offsets)
    ]


def _unpack_bits(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8))


def _build_flags_table(messages: pa.Table, flags: Iterable[np.ndarray]) -> pa.Table:
    return messages.select(["block", "slice"]).append_column(
        "flags", _to_binary_array(map(np.packbits, flags))
    )
