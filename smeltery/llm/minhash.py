"""MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Standard banding computes independent minhashes for every hash table. Tensored banding computes two small sets of
*half keys* per text, and each (left, right) pair forms the key of one table. With 16 half keys of 3 minhashes per
side, 96 minhashes yield 256 tables of 6 minhashes each, where standard banding would need 1,536.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, flatten, transform, xxhash64

from smeltery.functions.barriers import let
from smeltery.llm.memory import releasing_memory
from smeltery.llm.words import Words, lengths_to_offsets, slices

_KEY_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def shingle_words(texts: pa.Array, width: int) -> Words:
    """Tokenize texts for shingling, lowercasing ASCII letters and padding short texts to a single shingle."""
    return Words.of(pc.ascii_lower(texts)).padded(width)


@dataclass(frozen=True)
class TensoredBanding:
    """An LSH banding scheme with ``half_keys`` half keys per side, each built from ``minhashes`` minhashes."""

    half_keys: int
    minhashes: int = 3

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float, minhashes: int = 3
    ) -> TensoredBanding:
        """Return the smallest scheme whose false negative rate at ``similarity`` is at most ``miss_rate``."""
        p_mismatch = 1 - similarity**minhashes
        return cls(
            math.ceil(math.log(miss_rate / 2, p_mismatch)) if p_mismatch else 1,
            minhashes,
        )

    def collision_rate(self, similarity: float) -> float:
        """Return the probability that a pair collides in some table, which needs a matching half key on each side."""
        return (1 - (1 - similarity**self.minhashes) ** self.half_keys) ** 2

    def signature(self, text: Column, width: int) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit ``digest`` of the shingle set, and ``half_keys``.

        Left half keys are even and right half keys are odd. A text with no words has a null digest and no half keys.
        """

        @arrow_udf("struct<n_shingles: long, digest: binary, half_keys: array<long>>")
        def compute_signatures(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._sign(texts[chunk], width) for chunk in slices(texts)]
            )

        return compute_signatures(text)

    @staticmethod
    def table_keys(half_keys: Column) -> Column:
        """Return the hash table key for every (left, right) pair in ``half_keys``."""
        left = F.filter(half_keys, lambda key: key % 2 == 0)
        right = F.filter(half_keys, lambda key: key % 2 != 0)
        return let(
            right,
            lambda right_keys: flatten(
                transform(left, lambda key: _hash_pairs(key, right_keys))
            ),
        )

    @releasing_memory
    def _sign(self, texts: pa.Array, width: int) -> pa.StructArray:
        words = shingle_words(texts, width)
        hashes = words.window_hashes(width)
        counts = words.window_counts(width)
        offsets = lengths_to_offsets(counts)
        shingle_sets = [
            sorted_distinct(hashes[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        keys = self._half_keys(hashes, offsets[:-1][counts > 0])
        key_offsets = pa.array(
            lengths_to_offsets((counts > 0) * 2 * self.half_keys), pa.int32()
        )
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets],
                pa.binary(),
            ),
            "half_keys": pa.ListArray.from_arrays(key_offsets, keys.ravel()),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def _half_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one row of half keys per text, given the start offset of each text's shingle hashes."""
        hashes32 = (hashes >> 32).astype(np.uint32)
        permuted = np.empty_like(hashes32)
        keys = np.empty((len(starts), 2 * self.half_keys), np.uint64)
        for slot in range(2 * self.half_keys):
            key = np.full(len(starts), slot, np.uint64)
            for row in range(self.minhashes):
                np.multiply(
                    hashes32,
                    np.uint32(xxhash.xxh32_intdigest(f"{slot}/{row}".encode()) | 1),
                    out=permuted,
                )
                key = key * _KEY_MULTIPLIER + np.minimum.reduceat(permuted, starts)
            keys[:, slot] = key << 1 | slot % 2
        return keys.view(np.int64)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``numpy.unique`` on hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def _hash_pairs(left_key: Column, right_keys: Column) -> Column:
    return transform(right_keys, lambda right_key: xxhash64(left_key, right_key))
