"""Align two pages using simple tree matching (Yang, "Identifying syntactic differences").

Two nodes match only if their labels are equal and their parents match, and matches preserve sibling
order. Blocks with equal text have double weight.

Comparing every pair of siblings is quadratic, so large lists are first split at anchors: siblings
that contain the same text on both pages or, as a fallback, the same elements. Neither tree is
truncated, regardless of size.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

from cablake.llm.dom import Node

# Split two sibling lists before matching if their subtrees form more node pairs than this.
SPLIT_PAIRS = 4096


@dataclass(frozen=True)
class Outline:
    """A page's labels and digests without its text. Nodes are numbered in breadth-first order."""

    root: Node
    numbers: dict[Node, int]
    digests: frozenset[int]

    @staticmethod
    def entries_of(root: Node) -> list[tuple]:
        """Flatten a tree into one (parent index, label, digest) tuple per node."""
        nodes = [(root, 0)]
        for index, (node, _) in enumerate(nodes):
            nodes += [(child, index) for child in node.children]
        return [(parent, node.label, node.digest) for node, parent in nodes]

    @classmethod
    def of_entries(cls, entries: list) -> "Outline":
        nodes: list[Node] = []
        for parent, label, digest in entries:
            node = Node(label.partition(".")[0], label)
            node.digest = digest
            if nodes:
                nodes[parent].children.append(node)
            nodes.append(node)
        for node in reversed(nodes):
            node.add_up()
        digests = frozenset(node.digest for node in nodes) - {None}
        return cls(nodes[0], {node: index for index, node in enumerate(nodes)}, digests)

    def align(self, root: Node, digests: set[int]) -> list[tuple[Node, Node]]:
        """Return (page node, outline node) pairs, a maximum-weight matching between anchors."""
        return _match_trees(root, self.root, self.digests & digests)[1]


def _match_trees(
    left: Node, right: Node, shared_digests: frozenset[int]
) -> tuple[int, list]:
    weight = 2 if left.digest is not None and left.digest == right.digest else 1
    if not (left.children and right.children):
        return weight, [(left, right)]
    left_nodes = _collapse_runs(left.children, shared_digests)
    right_nodes = _collapse_runs(right.children, shared_digests)
    matches = [(left, right)]
    for segment in _split_siblings(left_nodes, right_nodes, shared_digests):
        segment_weight, pairs = _match_siblings(*segment, shared_digests)
        weight += segment_weight
        matches += pairs
    return weight, matches


def _match_siblings(
    left: list[Node], right: list[Node], shared_digests: frozenset[int]
) -> tuple[int, list]:
    # Each dynamic programming cell holds the best weight so far and its matches as a linked list.
    prev_row = [(0, None)] * (len(right) + 1)
    for left_node in left:
        row = [prev_row[0]]
        for right_node, diagonal, upper in zip(right, prev_row, prev_row[1:]):
            best = upper if upper[0] >= row[-1][0] else row[-1]
            if left_node.label == right_node.label:
                weight, pairs = _match_trees(left_node, right_node, shared_digests)
                if diagonal[0] + weight > best[0]:
                    best = (diagonal[0] + weight, (pairs, diagonal[1]))
            row.append(best)
        prev_row = row
    total_weight, chain = prev_row[-1]
    matches = []
    while chain:
        pairs, chain = chain
        matches += pairs
    return total_weight, matches


def _split_siblings(
    left: list[Node], right: list[Node], shared_digests: frozenset[int]
) -> Iterator[tuple]:
    """Split two sibling lists into aligned segments, each within `SPLIT_PAIRS` or a single pair."""
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        n_pairs = sum(node.size for node in left) * sum(node.size for node in right)
        if n_pairs <= SPLIT_PAIRS or len(left) == len(right) == 1:
            yield left, right
        # Lists without any anchor have no label in common, so nothing in them can match.
        elif anchors := _find_anchors(left, right, shared_digests) or _find_anchors(
            left, right, None
        ):
            yield from (([left[i]], [right[j]]) for i, j in anchors)
            boundaries = [(-1, -1), *anchors, (len(left), len(right))]
            for (prev_i, prev_j), (next_i, next_j) in pairwise(boundaries):
                if prev_i + 1 < next_i and prev_j + 1 < next_j:
                    stack.append(
                        (left[prev_i + 1 : next_i], right[prev_j + 1 : next_j])
                    )


def _find_anchors(
    left: list[Node], right: list[Node], shared_digests: frozenset[int] | None
) -> list[tuple]:
    """Return increasing index pairs of siblings that share signatures, favouring rare signatures."""
    left_index = _index_sibling_signatures(left, shared_digests)
    right_index = _index_sibling_signatures(right, shared_digests)
    common = [
        (left_pos, right_index[signature])
        for signature, left_pos in left_index.items()
        if signature in right_index
    ]
    # A signature with different counts on each side is ambiguous, so defer it to a later split.
    balanced = [
        (left_pos, right_pos)
        for left_pos, right_pos in common
        if len(left_pos) == len(right_pos)
    ]
    weights = Counter()
    for left_pos, right_pos in balanced or common:
        for pair in zip(left_pos, right_pos):
            weights[pair] += 1 / (len(left_pos) * len(right_pos))
    # Track the maximum-weight chain up to each right index in ``ends``, as a linked list of pairs.
    ends, chains = [-1], [(0, None)]
    for i, j in sorted(weights, key=lambda pair: (pair[0], -pair[1])):
        start = bisect_left(ends, j)
        total_weight, chain = chains[start - 1]
        total_weight += weights[i, j]
        stop = bisect_right(chains, total_weight, start, key=lambda entry: entry[0])
        ends[start:stop], chains[start:stop] = [j], [(total_weight, ((i, j), chain))]
    anchors, chain = [], chains[-1][1]
    while chain:
        pair, chain = chain
        anchors.append(pair)
    return anchors[::-1]


def _index_sibling_signatures(
    siblings: list[Node], shared_digests: frozenset[int] | None
) -> dict[tuple, list[int]]:
    """Build an inverted index from each signature to the positions of the siblings containing it.

    A signature identifies a shared block, or an element type if ``shared_digests`` is None.
    """
    index = defaultdict(list)
    for position, sibling in enumerate(siblings):
        for node in sibling.walk():
            if shared_digests is None or node.digest in shared_digests:
                positions = index[
                    sibling.label, node.label, node.digest if shared_digests else None
                ]
                if positions[-1:] != [position]:
                    positions.append(position)
    return index


def _collapse_runs(siblings: list[Node], shared_digests: frozenset[int]) -> list[Node]:
    """Collapse each run of same-label blocks absent from the other page to its first block."""
    collapsed, run_label = [], None
    for node in siblings:
        label = (
            node.label
            if node.digest is not None and node.digest not in shared_digests
            else None
        )
        if label is None or label != run_label:
            collapsed.append(node)
        run_label = label
    return collapsed
