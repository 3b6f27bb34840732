"""Language identification using naive Bayes over the byte trigrams of a text's letters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from smeltery.llm.words import lengths_to_offsets, slices
from smeltery.session import distribute_package

# Together these cap the model size at 64 MB, regardless of the training data.
BUCKET_BITS = 16
MAX_LANGUAGES = 256

# Smoothing weight: the fraction of any text, such as names and code, not expected to match its language.
FOREIGN_SHARE = 0.05

# Each byte yields a trigram, so slices must be this small for the working arrays to fit in the CPU cache.
_SLICE_BYTES = 64 << 10

_BUCKETS = 1 << BUCKET_BITS
_TRIGRAM_MULTIPLIER = np.uint32(0x9E3779B1)

# Byte normalization table: non-letter ASCII bytes map to 0, which marks a word boundary.
_BYTE_FOLD_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else 0 for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class TrigramModel:
    """Log-likelihood ratios against random text, per language and trigram bucket."""

    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> TrigramModel:
        """Fit the model on the trigram counts of all rows with non-null ``text`` and ``lang``."""
        distribute_package(examples.sparkSession)
        language_rows = (
            examples.select("lang").dropna().distinct().take(MAX_LANGUAGES + 1)
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
        languages = tuple(sorted(language for (language,) in language_rows))

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(languages) * _BUCKETS, np.int64)
            for batch in batches:
                texts, labels = batch.columns
                language_offsets = (
                    pc.index_in(labels, pa.array(languages)).to_numpy() * _BUCKETS
                )
                for rows in slices(texts, _SLICE_BYTES):
                    buckets, offsets = _hash_trigrams(texts[rows])
                    np.add.at(
                        totals,
                        np.repeat(language_offsets[rows], np.diff(offsets)) + buckets,
                        1,
                    )
            cells = np.flatnonzero(totals)
            yield pa.record_batch({"cell": cells, "n": totals[cells]})

        partial_counts = (
            examples.select("text", "lang")
            .dropna()
            .mapInArrow(count_trigrams, "cell long, n long")
        )
        total_counts = (
            partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros((len(languages), _BUCKETS), np.float32)
        counts.flat[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
        probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return cls(
            languages,
            np.log((1 - FOREIGN_SHARE) * probabilities * _BUCKETS + FOREIGN_SHARE),
        )

    def log_likelihoods(self, text: Column) -> Column:
        """Return the full text's log-likelihood ratio against random text per language, or 0 if it has no letters."""

        @arrow_udf("array<double>")
        def likelihoods(texts: pa.Array) -> pa.Array:
            sums = np.concatenate(
                [self._sums(texts[rows]) for rows in slices(texts, _SLICE_BYTES)]
            )
            offsets = pa.array(
                np.arange(len(texts) + 1) * len(self.languages), pa.int32()
            )
            # Trigrams overlap, so every byte is counted three times.
            return pa.ListArray.from_arrays(offsets, sums.ravel() / 3)

        # Mark the UDF as nondeterministic to prevent filter pushdown, which would score every text again.
        return likelihoods.asNondeterministic()(text)

    def _sums(self, texts: pa.Array) -> np.ndarray:
        buckets, offsets = _hash_trigrams(texts)
        has_letters = np.diff(offsets) > 0
        sums = np.zeros((len(texts), len(self.languages)))
        for lang_idx, weights in enumerate(self.weights):
            sums[has_letters, lang_idx] = np.add.reduceat(
                weights[buckets], offsets[:-1][has_letters], dtype=np.float64
            )
        return sums


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each letter byte, and each text's offset into that array."""
    lowered = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary())
    data = _BYTE_FOLD_TABLE[
        np.frombuffer(b" ".join([b"", *lowered.to_pylist(), b""]), np.uint8)
    ]
    letter_positions = np.flatnonzero(data[1:-1])
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[letter_positions]
    buckets = (codes * _TRIGRAM_MULTIPLIER >> 32 - BUCKET_BITS).astype(np.intp)
    return buckets, np.searchsorted(
        letter_positions, lengths_to_offsets(pc.binary_length(lowered).to_numpy() + 1)
    )
