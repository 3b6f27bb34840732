"""A count-min sketch (Cormode and Muthukrishnan, 2005) over 32-bit keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# One odd hash multiplier per row of counters.
_ROW_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Counters saturate at this value. It is also the batch size for adding keys, so 16-bit counters never overflow.
MAX_COUNT = 2**15 - 1


class CountMinSketch:
    """Approximate key frequencies that may be overestimated but, up to ``MAX_COUNT``, are never underestimated.

    With three counters per key in each row, about 2% of the keys added only once are reported as duplicates.
    """

    def __init__(self, width: int):
        self._width = max(width, 1)
        self._counters = np.zeros((len(_ROW_MULTIPLIERS), self._width), np.uint16)

    def merge(self, keys: np.ndarray) -> None:
        """Merge sketches in sparse form: each key increments its counter in every row by one."""
        for _, row, buckets in self._cells(keys):
            np.add.at(row, buckets, np.uint16(1))
            row[buckets] = np.minimum(row[buckets], MAX_COUNT)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's frequency as the minimum of its counters."""
        min_counts = np.full(len(keys), MAX_COUNT, np.uint16)
        for batch_slice, row, buckets in self._cells(keys):
            min_counts[batch_slice] = np.minimum(min_counts[batch_slice], row[buckets])
        return min_counts

    def _cells(
        self, keys: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the batch slice, counter row and bucket indices for each row and each batch of keys."""
        for row, multiplier in zip(self._counters, _ROW_MULTIPLIERS):
            for start in range(0, len(keys), MAX_COUNT):
                batch_slice = slice(start, start + MAX_COUNT)
                yield batch_slice, row, (
                    (keys[batch_slice] * multiplier >> 32) * self._width >> 32
                ).view(np.int64)
