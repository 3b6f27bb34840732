"""Byte-pair encoding (BPE) merges of pre-tokens in near-linear time.

Rescanning for the best pair after each merge is quadratic, which is slow on inputs such as a million-letter run.
Instead, tokens form a linked list, mergeable pairs are queued in buckets by rank, and a hierarchical bitmap finds the
lowest non-empty bucket in three steps. Entries made stale by a later merge are skipped when dequeued.

Many pre-tokens are batched into one list and one queue, which amortizes bucket lookups across short ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8, so it is a safe delimiter between pre-tokens.
_SEPARATOR = b"\xff"

_NO_TOKEN = -1


class RankQueue:
    """A bucket priority queue of positions keyed by rank, indexed by a three-level bitmap.

    An upper-level bit is set if any of the 64 bits below it is set. The top level grows as needed.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[int]] = {}
        self._leaves = [0] * ((n_ranks >> 6) + 1)
        self._branches = [0] * ((n_ranks >> 12) + 1)
        self._top = 0

    def bucket(self, rank: int) -> list[int]:
        """Get or create the list of positions for ``rank``. Callers may append to it, even during ``drain``."""
        if rank not in self._buckets:
            self._buckets[rank] = []
            self._leaves[rank >> 6] |= 1 << (rank & 63)
            self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
            self._top |= 1 << (rank >> 12)
        return self._buckets[rank]

    def drain(self, rank_limit: int) -> Iterator[tuple[int, list[int]]]:
        """Pop and yield the lowest rank and its sorted positions until no rank below ``rank_limit`` remains."""
        leaves, branches = self._leaves, self._branches
        while self._top:
            branch = _lowest_set_bit(self._top)
            leaf = branch << 6 | _lowest_set_bit(branches[branch])
            rank = leaf << 6 | _lowest_set_bit(leaves[leaf])
            if rank >= rank_limit:
                return
            leaves[leaf] &= leaves[leaf] - 1
            if not leaves[leaf]:
                branches[branch] &= branches[branch] - 1
                if not branches[branch]:
                    self._top &= self._top - 1
            yield rank, sorted(self._buckets.pop(rank))


class _TokenLinkedList(NamedTuple):
    """A doubly linked list of the tokens in a byte string, indexed by start offset.

    Each node stores its own token rank and the rank of the pair it forms with the next node.
    """

    joined: bytes
    tokens: list[int]
    pair_ranks: list[int]
    preceding: list[int]
    following: list[int]


class PairMerger:
    """Merges the lowest-ranked adjacent pair, leftmost first, until no pair forms a token in the vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {
            token: rank for token, rank in ranks.items() if _SEPARATOR not in token
        }
        self._unranked = max(self._ranks.values()) + 1
        self._byte_ranks, self._pair_ranks = np.full(1 << 8, _NO_TOKEN), np.full(
            1 << 16, self._unranked
        )
        for token, rank in self._ranks.items():
            if len(token) <= 2:
                (self._pair_ranks if len(token) == 2 else self._byte_ranks)[
                    int.from_bytes(token)
                ] = rank

    def merge(self, pre_tokens: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each UTF-8 pre-token independently, returning flat token ids and per-pre-token offsets into them."""
        joined = _SEPARATOR.join([b"", *pre_tokens, b""])
        data = np.frombuffer(joined, np.uint8).astype(np.intp)
        pair_ranks = self._pair_ranks[data[:-1] << 8 | data[1:]]
        positions = list(range(-1, len(joined) + 1))
        nodes = _TokenLinkedList(
            joined,
            self._byte_ranks[data].tolist(),
            pair_ranks.tolist(),
            positions,
            positions[2:],
        )
        self._merge_below(self._unranked, nodes, self._queue_of(pair_ranks))
        tokens = np.array(nodes.tokens, np.int32)
        is_token = tokens != _NO_TOKEN
        return tokens[is_token], np.cumsum(is_token)[data == _SEPARATOR[0]]

    def _merge_below(
        self, rank_limit: int, nodes: _TokenLinkedList, queue: RankQueue
    ) -> None:
        joined, tokens, pair_ranks, preceding, following = nodes
        get_rank = self._ranks.get
        unranked = self._unranked
        for rank, starts in queue.drain(rank_limit):
            for start in starts:
                if pair_ranks[start] != rank:
                    continue
                prev_start = preceding[start]
                right_start = following[start]
                next_start = following[start] = following[right_start]
                preceding[next_start] = start
                tokens[start], tokens[right_start], pair_ranks[right_start] = (
                    rank,
                    _NO_TOKEN,
                    unranked,
                )
                left_rank = pair_ranks[prev_start] = get_rank(
                    joined[prev_start:next_start], unranked
                )
                right_rank = pair_ranks[start] = get_rank(
                    joined[start : following[next_start]], unranked
                )
                if left_rank < unranked:
                    queue.bucket(left_rank).append(prev_start)
                if right_rank < unranked:
                    queue.bucket(right_rank).append(start)
                if left_rank < rank or right_rank < rank:
                    self._merge_below(rank, nodes, queue)

    def _queue_of(self, pair_ranks: np.ndarray) -> RankQueue:
        queue = RankQueue(self._unranked)
        order = np.argsort(pair_ranks, kind="stable")
        ranks, bucket_starts = np.unique(pair_ranks[order], return_index=True)
        for rank, positions in zip(ranks.tolist(), np.split(order, bucket_starts[1:])):
            if rank < self._unranked:
                queue.bucket(rank).extend(positions.tolist())
        return queue


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
