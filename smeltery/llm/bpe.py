"""Byte-level BPE encoding and decoding that produces the same token ids as tiktoken.

Both are row-wise operations with no shuffle. Each batch is split into words and deduplicated in Arrow before it
reaches Python, and BPE merges run only on pre-tokens that are missing from the worker's cache.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from smeltery.functions.columns import with_struct_fields
from smeltery.llm.memory import releasing_memory
from smeltery.llm.rank_queue import PairMerger
from smeltery.llm.words import lengths_to_offsets, slices
from smeltery.session import distribute_package
from smeltery.sources.files import read_text

# GPT-2 pre-tokenization pattern: contractions, then runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each worker caches roughly this many short pre-tokens, using about 20 MB.
CACHED_PIECES = 1 << 19
MAX_CACHED_LENGTH = 32

# Bytes of pre-tokens per merge batch, sized so that the working lists fit in the CPU cache.
MERGED_BYTES = 32 << 10

# Lookup table covering the UTF-8 leading byte of every whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by rank (``None`` for unused ranks) and the pre-tokenization pattern."""

    tokens: tuple[bytes | None, ...] = field(repr=False)
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not {bytes([byte]) for byte in range(256)} <= set(self.tokens):
            raise ValueError("a byte-level vocabulary has a token for every byte")

    @classmethod
    def load(
        cls, spark: SparkSession, file: str, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.split() for line in read_text(spark, file).splitlines() if line.strip()
        )
        by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(tuple(map(by_rank.get, range(max(by_rank, default=0) + 1))), pattern)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``n_tokens`` and ``token_ids``. Null or empty text has no tokens.

    ``packed`` returns the ids as binary (little-endian uint32), which training data loaders can memory-map.
    ``and_decode`` also adds the output of ``decode`` without starting a second Python worker per task.

    Special tokens are not supported and are encoded as ordinary text. Rows are encoded independently. Letter and
    digit classes come from the ``regex`` package, which may use a newer Unicode version than other libraries.
    """

    @releasing_memory
    def encode_batch(texts: pa.Array) -> pa.StructArray:
        codec = _get_codec(vocabulary)
        ids = codec.encode(texts)
        fields = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "token_ids": _pack_as_binary(ids) if packed else ids,
        }
        if and_decode:
            fields["decoded"] = codec.decode(ids)
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    @arrow_udf(
        f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}{', decoded binary' * and_decode}"
    )
    def encode_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [encode_batch(texts[row_slice]) for row_slice in slices(texts)]
        )

    distribute_package(documents.sparkSession)
    # Mark the UDF nondeterministic so Spark encodes each text once, however many expressions use the result.
    return with_struct_fields(documents, encode_udf.asNondeterministic()("text"))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``token_ids`` array into ``decoded``, which is null if the array is null or has a null or unknown id.

    The result is binary because a token sequence may start or end in the middle of a multi-byte character.
    """

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _get_codec(vocabulary).decode(id_lists)

    distribute_package(encoded_df.sparkSession)
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


class _Codec:
    """Per-worker encoder, decoder and pre-token cache for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = {
            token: rank
            for rank, token in enumerate(vocabulary.tokens)
            if token is not None
        }
        self._merger = PairMerger(ranks)
        self._pattern = regex.compile(vocabulary.pattern)
        self._splits_at_words = vocabulary.pattern == SPLIT_PATTERN
        self._tokens = pa.array(vocabulary.tokens, pa.binary())
        # Seed the cache with the vocabulary, so each token maps to its own id even if no merges would produce it.
        self._known = self._tokens
        self._known_ids = pa.array(
            ([rank] for rank in range(len(self._tokens))), pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        segments, segment_offsets = self._stretches(texts.fill_null(""))
        distinct = segments.dictionary_encode()
        split = pa.array(
            map(self._split, distinct.dictionary.to_numpy(zero_copy_only=False)),
            pa.list_(pa.string()),
        )
        pieces = split.values.cast(pa.binary()).dictionary_encode()
        ids_by_segment = _concat_lists(
            self._ids(pieces.dictionary).take(pieces.indices), split.offsets
        )
        return _concat_lists(ids_by_segment.take(distinct.indices), segment_offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))),
            ids,
            None,
        )
        tokens = pa.ListArray.from_arrays(
            _list_offsets(id_lists),
            self._tokens.take(valid_ids),
            mask=id_lists.is_null(),
        )
        return pc.binary_join(tokens, b"")

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at guaranteed pre-token boundaries. Return the segments and each text's first segment index.

        With the default pattern, a pre-token starts at every space that is not followed by more whitespace, and at
        every non-letter ASCII character that follows a letter.
        """
        raw = b"".join(texts.cast(pa.large_binary()).to_pylist())
        data = np.frombuffer(raw, np.uint8)
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            is_letter = (data | 0x20) - ord("a") < 26
            is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[data[1:]]
            is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(raw)]
        return pa.Array.from_buffers(
            pa.large_string(), len(bounds) - 1, buffers
        ), np.searchsorted(bounds, text_offsets)

    def _split(self, segment: str) -> tuple[str, ...]:
        if self._splits_at_words and segment.removeprefix(" ").isalpha():
            return (segment,)
        return tuple([match[0] for match in self._pattern.finditer(segment)])

    def _ids(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pre-tokens, running BPE merges only on cache misses."""
        hit_indices = pc.index_in(self._known, pieces)
        is_miss = np.ones(len(pieces), bool)
        is_miss[hit_indices.drop_null()] = False
        misses = pieces.filter(is_miss)
        merged_ids = pa.concat_arrays(
            [
                self._merge(misses[row_slice])
                for row_slice in slices(misses, MERGED_BYTES)
            ]
        )
        ids = pa.concat_arrays(
            [self._known_ids.filter(hit_indices.is_valid()), merged_ids]
        )
        self._remember(misses, merged_ids)
        return ids.take(
            np.argsort(
                np.concatenate([hit_indices.drop_null(), np.flatnonzero(is_miss)])
            )
        )

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        tokens, offsets = self._merger.merge(pieces.to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)

    def _remember(self, pieces: pa.Array, ids: pa.ListArray) -> None:
        """Cache short pre-tokens. When full, evict the newer half, since frequent pre-tokens tend to appear early."""
        n_keep = (
            len(self._known)
            if len(self._known) < CACHED_PIECES
            else max(CACHED_PIECES // 2, len(self._tokens))
        )
        is_cacheable = pc.less_equal(pc.binary_length(pieces), MAX_CACHED_LENGTH)
        self._known = pa.concat_arrays(
            [self._known[:n_keep], pieces.filter(is_cacheable)]
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids[:n_keep], ids.filter(is_cacheable)]
        )


@lru_cache(maxsize=2)
def _get_codec(vocabulary: Vocabulary) -> _Codec:
    return _Codec(vocabulary)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _pack_as_binary(id_lists: pa.ListArray) -> pa.Array:
    data = pa.py_buffer(id_lists.flatten().to_numpy().astype("<u4"))
    return pa.Array.from_buffers(
        pa.binary(),
        len(id_lists),
        [None, pa.py_buffer(_list_offsets(id_lists) * 4), data],
    )


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()).astype(
        np.int32
    )
