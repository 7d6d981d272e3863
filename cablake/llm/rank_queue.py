"""Byte-pair encoding (BPE) merges, using a priority queue indexed by a hierarchical bitmap."""

from dataclasses import dataclass

import numpy as np

from cablake.llm.arrays import Ragged

NO_MERGE = np.iinfo(np.int32).max


class RankQueue:
    """A bucket priority queue of linked-list positions, keyed by merge rank.

    The lowest bitmap level has one bit per bucket, and each higher level has one bit per 64-bit
    word of the level below. Finding the minimum queued rank takes one find-first-set per level.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-num_ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position in its rank's bucket, skipping those ranked `NO_MERGE`."""
        order = np.flatnonzero(ranks != NO_MERGE)
        if not len(order):
            return
        order = order[ranks[order].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(order)]
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and sorted positions."""
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            rank = rank * 64 + (word & -word).bit_length() - 1
        index = rank
        for words in self._levels:
            index, bit = divmod(index, 64)
            words[index] ^= 1 << bit
            if words[index]:
                break
        return rank, np.sort(np.concatenate(self._buckets.pop(rank)))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        for words in self._levels:
            rank, bit = divmod(rank, 64)
            words[rank] |= 1 << bit


@dataclass(frozen=True)
class MergeTable:
    """A lookup from token pairs to merged tokens. A token's id is also its merge rank.

    The id ``size`` is not a real token but a sentinel that separates pre-tokens.
    """

    size: int
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of_ranks(cls, ranks: dict[bytes, int]) -> "MergeTable":
        size = max(ranks.values()) + 1
        merge_rules = sorted(
            (ranks[token[:split]] * (size + 1) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = zip(*merge_rules, ((size + 1) ** 2, NO_MERGE))
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            size, byte_ids, np.array(pairs, np.int64), np.array(merged, np.int32)
        )

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = left * np.int64(self.size + 1) + right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.merged[indices], NO_MERGE
        )


def merge_pieces(pieces: Ragged, table: MergeTable) -> Ragged:
    """Encode each piece's bytes as token ids, merging lowest rank first and leftmost on ties.

    All pieces share one linked list and one queue, so merges of the same rank are batched across
    pieces. Running time is nearly linear in the total bytes, regardless of any one piece's length.
    """
    token_list = _TokenLinkedList(pieces, table)
    while token_list.queue:
        token_list.merge(*token_list.queue.pop())
    return Ragged(token_list.tokens, token_list.fences).keep(
        token_list.tokens != table.size
    )


class _TokenLinkedList:
    """A doubly linked list of tokens that tracks each token's merge rank with its successor."""

    def __init__(self, pieces: Ragged, table: MergeTable):
        self.table = table
        self.fences = pieces.offsets + np.arange(len(pieces) + 1)
        symbols = np.insert(pieces.values.astype(np.int32), pieces.offsets, 256)
        ids = np.append(table.byte_ids, np.int32(table.size))
        self.tokens = ids[symbols]
        self.ranks = table.rank_of(ids[:, None], ids)[symbols, np.roll(symbols, -1)]
        positions = np.arange(len(symbols), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.queue = RankQueue(table.size)
        self.queue.push(self.ranks, positions)

    def merge(self, rank: int, positions: np.ndarray) -> None:
        """Apply one bucket's merges, skipping stale entries."""
        heads = positions[self.ranks[positions] == rank]
        if not len(heads):
            return
        heads = self._without_overlaps(heads)
        tails = self.after[heads]
        prev_nodes = self.before[heads]
        next_nodes = self.after[tails]
        left_tokens = self.tokens[prev_nodes]
        adjacent = np.flatnonzero(next_nodes[:-1] == heads[1:])
        prev_nodes[adjacent + 1], left_tokens[adjacent + 1] = heads[adjacent], rank
        left_ranks = self.table.rank_of(left_tokens, rank)
        right_ranks = self.table.rank_of(rank, self.tokens[next_nodes])

        # If a merge creates a lower-ranked pair, that pair preempts the rest of the bucket.
        preempting = np.flatnonzero(np.minimum(left_ranks, right_ranks) < rank)
        batch = slice(preempting[0] + 1 if len(preempting) else None)
        if len(preempting):
            self.queue.push(self.ranks[positions], positions)

        self.tokens[heads[batch]], self.tokens[tails[batch]] = rank, self.table.size
        self.after[heads[batch]], self.before[next_nodes[batch]] = (
            next_nodes[batch],
            heads[batch],
        )
        self.ranks[tails[batch]] = NO_MERGE
        self.ranks[heads[batch]] = right_ranks[batch]
        self.ranks[prev_nodes[batch]] = left_ranks[batch]
        updated = np.concatenate([prev_nodes[batch], heads[batch]])
        self.queue.push(self.ranks[updated], updated)

    def _without_overlaps(self, heads: np.ndarray) -> np.ndarray:
        """Deduplicate positions and keep every other pair in overlapping runs such as "aaaa"."""
        heads = heads[np.concatenate([[True], heads[1:] != heads[:-1]])]
        overlaps = self.after[heads[:-1]] == heads[1:]
        if not overlaps.any():
            return heads
        indices = np.arange(len(heads))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return heads[(indices - run_starts) % 2 == 0]
