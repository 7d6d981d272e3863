"""A trie of sorted token sets for batched set similarity search."""

from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

from cablake.llm.arrays import Ragged

# Maximum size in bytes of the token-by-probe membership matrix built during a search.
MAX_CELLS = 2**25


@dataclass
class Node:
    """A token sequence shared by all sets in the subtree, with size bounds used for pruning."""

    tokens: np.ndarray
    smallest_size: int
    longest_rest: int
    ending: list[int]
    children: list["Node"] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie (radix tree) of sets whose tokens are sorted in ascending order.

    ``sizes`` holds the full size of each set. Tokens unique to a set may be omitted from ``sets``.
    """

    def __init__(self, sets: Ragged, sizes: np.ndarray):
        self._sizes = sizes
        self._alphabet, ranks = np.unique(sets.values, return_inverse=True)
        rows = list(Ragged(ranks, sets.offsets))
        lengths = sets.lengths
        self._roots: list[Node] = []
        sorted_indices = sorted(
            range(len(rows)), key=lambda i: rows[i].astype(">u4").tobytes()
        )
        stack = [(self._roots, sorted_indices, 0)] if rows else []
        while stack:
            siblings, members, start = stack.pop()
            end = _common_prefix_length(rows[members[0]], rows[members[-1]])
            node = Node(
                tokens=rows[members[0]][start:end],
                smallest_size=sizes[members].min(),
                longest_rest=lengths[members].max() - end,
                ending=[member for member in members if lengths[member] == end],
            )
            siblings.append(node)
            branches = groupby(
                members[len(node.ending) :], lambda member: rows[member][end]
            )
            stack += [(node.children, list(branch), end) for _, branch in branches]

    def similar(self, probes: Ragged, sizes: np.ndarray, percent: int) -> np.ndarray:
        """Find pairs with a Jaccard similarity of at least ``percent``, returned as an array with
        three rows: stored set index, probe index and overlap."""
        batch_size = max(1, MAX_CELLS // max(len(self._alphabet), 1))
        matches = [np.empty((3, 0), np.int64)]
        for start in range(0, len(probes) if self._roots else 0, batch_size):
            batch = np.arange(start, min(start + batch_size, len(probes)))
            for set_index, hits, overlaps in self._walk(
                probes.take(batch), sizes[batch], percent
            ):
                matches.append(
                    np.stack([np.full(len(hits), set_index), batch[hits], overlaps])
                )
        return np.concatenate(matches, axis=1)

    def _walk(self, probes: Ragged, sizes: np.ndarray, percent: int):
        """Traverse the trie, accumulating probe overlaps so each shared prefix is counted once."""
        alphabet_size = len(self._alphabet)
        ranks = np.minimum(
            self._alphabet.searchsorted(probes.values), alphabet_size - 1
        )
        known_tokens = Ragged(ranks, probes.offsets).keep(
            self._alphabet[ranks] == probes.values
        )
        membership = np.zeros((alphabet_size, len(probes)), bool)
        membership[known_tokens.values, known_tokens.owners] = True
        token_keys = known_tokens.owners * alphabet_size + known_tokens.values

        def meets_threshold(
            overlap: np.ndarray, size: int, active: np.ndarray
        ) -> np.ndarray:
            return overlap * (100 + percent) >= percent * (size + sizes[active])

        stack = [(root, np.arange(len(probes)), 0) for root in self._roots]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + membership[node.tokens].take(active, axis=1).sum(axis=0)
            for set_index in node.ending:
                is_match = meets_threshold(overlap, self._sizes[set_index], active)
                yield set_index, active[is_match], overlap[is_match]
            if not node.children:
                continue
            # The overlap can grow by at most the smaller of the two sides' remaining token counts.
            last_token = node.tokens[-1] if len(node.tokens) else -1
            suffix_starts = token_keys.searchsorted(
                active * alphabet_size + last_token, "right"
            )
            remaining = np.minimum(
                known_tokens.offsets[active + 1] - suffix_starts, node.longest_rest
            )
            can_match = meets_threshold(overlap + remaining, node.smallest_size, active)
            if can_match.any():
                stack += [
                    (child, active[can_match], overlap[can_match])
                    for child in node.children
                ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
