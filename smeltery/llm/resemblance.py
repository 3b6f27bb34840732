"""Exact Jaccard similarity matching for near-duplicate candidate groups that fit in a single task."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, arrow_udf

from smeltery.llm.memory import releasing_memory
from smeltery.llm.minhash import shingle_words, sorted_distinct
from smeltery.llm.words import expand_ranges, lengths_to_offsets, slices


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``similarity``."""

    similarity: Fraction
    width: int

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.width < 1:
            raise ValueError(
                "the similarity must be above 0 and at most 1, and a shingle has at least one word"
            )

    def suffices[Number](
        self, overlap: Number, size: Number, other_size: Number
    ) -> Number:
        """Check whether sets with these sizes and overlap meet the threshold. Accepts integer arrays or columns."""
        return (
            overlap * self.similarity.denominator
            >= (size + other_size - overlap) * self.similarity.numerator
        )

    def shingle_hashes(self, text: Column) -> Column:
        """Return the distinct 64-bit hashes of a text's shingles."""

        @releasing_memory
        def hash_chunk(texts: pa.Array) -> pa.Array:
            words = shingle_words(texts, self.width)
            offsets = pa.array(
                lengths_to_offsets(words.window_counts(self.width)), pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, words.window_hashes(self.width).view(np.int64)
            )

        @arrow_udf("array<long>")
        def hash_shingles(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [hash_chunk(texts[chunk]) for chunk in slices(texts)]
            )

        return array_distinct(hash_shingles(text))

    def components(self, texts: pa.Array) -> np.ndarray:
        """Label each text with the lowest index in its connected component of matching texts.

        Matches are verified on the actual shingles rather than their hashes. Each set is stored as a diff against
        the shingles found in most texts, so content shared by the near-duplicates adds no comparison cost.
        """
        n_texts = len(texts)
        words = shingle_words(texts, self.width)
        text_ids = np.repeat(np.arange(n_texts), words.window_counts(self.width))
        postings = sorted_distinct(
            words.window_codes(self.width).astype(np.int64) * n_texts + text_ids
        )
        shingles, text_ids = np.divmod(postings, n_texts)
        sizes = np.bincount(text_ids, minlength=n_texts)
        diff_index = _ShingleDiffIndex(shingles, text_ids, n_texts)

        labels = np.arange(n_texts)
        for text_id in np.flatnonzero(sizes[:-1]):
            overlap = (sizes[text_id] + sizes - diff_index.distances_from(text_id)) // 2
            matched_labels = labels[self.suffices(overlap, sizes[text_id], sizes)]
            merge_mask = np.zeros(n_texts, bool)
            merge_mask[matched_labels] = True
            labels[merge_mask[labels]] = matched_labels.min()
        return labels


class _ShingleDiffIndex:
    """An inverted index of each text's extra and missing shingles, relative to the shingles found in most texts."""

    def __init__(self, shingles: np.ndarray, text_ids: np.ndarray, count: int):
        is_common = np.bincount(shingles) * 2 > count
        common_mask = is_common[shingles]
        is_missing = np.ones((np.count_nonzero(is_common), count), bool)
        is_missing[
            (np.cumsum(is_common) - 1)[shingles[common_mask]], text_ids[common_mask]
        ] = False
        missing_shingles, missing_text_ids = np.nonzero(is_missing)
        diff_ids = np.concatenate(
            [shingles[~common_mask], len(is_common) + missing_shingles]
        )

        self._owners = np.concatenate([text_ids[~common_mask], missing_text_ids])
        self._totals = np.bincount(self._owners, minlength=count)
        self._lengths = np.bincount(diff_ids)
        self._starts = lengths_to_offsets(self._lengths)
        shared_indices = np.flatnonzero(self._lengths[diff_ids] > 1)
        diffs_by_text = diff_ids[
            shared_indices[np.argsort(self._owners[shared_indices])]
        ]
        offsets = lengths_to_offsets(
            np.bincount(self._owners[shared_indices], minlength=count)
        )
        self._shared_marks = [
            diffs_by_text[start:stop] for start, stop in pairwise(offsets.tolist())
        ]

    def distances_from(self, text_id: int) -> np.ndarray:
        """Return the size of the symmetric difference between this text's shingle set and each text's set."""
        diff_ids = self._shared_marks[text_id]
        matching_ids = self._owners[
            expand_ranges(self._starts[diff_ids], self._lengths[diff_ids])
        ]
        distances = (
            self._totals[text_id]
            + self._totals
            - 2 * np.bincount(matching_ids, minlength=len(self._totals))
        )
        distances[text_id] = 0
        return distances
