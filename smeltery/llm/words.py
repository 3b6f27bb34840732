"""Tokenize batches of text into flat word arrays, for tasks that process Arrow data.

A word is a sequence of characters other than space and U+0009 to U+000D. Null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays use about 20 times as much memory as the input text.
SLICE_BYTES = 4 << 20

_WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into one or more consecutive slices of about ``max_bytes`` of text, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into a single flat array of integers."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: ``codes`` into a ``vocabulary``, in order, with word ``counts`` per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split the texts on ASCII whitespace and dictionary-encode the words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = tokens.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            tokens.value_lengths().fill_null(0).to_numpy(),
        )

    def padded(self, width: int) -> Words:
        """Pad texts shorter than ``width`` with empty words to form one window. Texts with no words are not padded."""
        pad_counts = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        if not pad_counts.any():
            return self
        codes = np.insert(
            self.codes,
            np.repeat(np.cumsum(self.counts), pad_counts),
            len(self.vocabulary),
        )
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([""], self.vocabulary.type)]
        )
        return Words(vocabulary, codes, self.counts + pad_counts)

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of sliding windows of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the index in ``codes`` of each window's first word."""
        return expand_ranges(
            lengths_to_offsets(self.counts)[:-1], self.window_counts(width)
        )

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each window, stable across batches. Different seeds give independent hashes."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes, repeat(seed)),
            np.uint64,
            len(vocab_bytes),
        )
        word_hashes = vocab_hashes[self.codes]
        hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            hashes *= _WINDOW_MULTIPLIER
            hashes += word_hashes[offset : offset + len(hashes)]
        return hashes[self.window_starts(width)]

    def window_codes(self, width: int) -> np.ndarray:
        """Dictionary-encode the windows. Within this batch, two windows share a code only if their words are equal."""
        starts = self.window_starts(width)
        if not len(starts):
            return starts
        windows = np.lib.stride_tricks.sliding_window_view(self.codes, width)[starts]
        packed = pa.Array.from_buffers(
            pa.binary(windows[0].nbytes), len(windows), [None, pa.py_buffer(windows)]
        )
        return packed.dictionary_encode().indices.to_numpy()
