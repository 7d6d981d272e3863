"""Sort suffixes with mergesort, using polynomial hashes for comparisons."""

import numpy as np

from cablake.llm.arrays import concat_ranges

PRIME = 2**31 - 1
# Chunk size for verifying the sorted suffixes against the raw bytes.
VERIFIED_BYTES = 2**22


class PrefixHashes:
    """Polynomial prefix hashes for constant-time substring equality checks."""

    def __init__(self, data: np.ndarray, base: int, prime: int = PRIME):
        self._data, self._prime = data, prime
        powers = np.ones(1, np.int64)
        while len(powers) < len(data):
            next_powers = (
                powers[: len(data) - len(powers)]
                * pow(base, len(powers), prime)
                % prime
            )
            powers = np.concatenate([powers, next_powers])
        self._powers = powers
        self._sums = np.append(0, np.cumsum(data * powers[: len(data)] % prime) % prime)

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Binary search the hashes for each suffix pair's common prefix length, up to ``depth``."""
        lengths = np.full(len(left), depth)
        mismatched = np.flatnonzero(~self._comparer(left, right)(depth))
        prefixes_match = self._comparer(left[mismatched], right[mismatched])
        lcp = np.zeros(len(mismatched), np.int64)
        for bit in reversed(range((depth - 1).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), depth - 1)
            lcp = np.where(prefixes_match(candidate_lcp), candidate_lcp, lcp)
        lengths[mismatched] = lcp
        return lengths

    def follows(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return, per pair, whether ``left`` sorts after ``right`` on the first ``depth`` bytes."""
        offsets = np.minimum(self.common_extension(left, right, depth), depth - 1)
        return self._data[left + offsets] > self._data[right + offsets]

    def _comparer(self, left: np.ndarray, right: np.ndarray):
        """Return a function that tests each pair's prefixes of a given length for equal hashes."""
        sums, prime = self._sums, self._prime
        left_sum = sums[left]
        left_power = self._powers[left]
        right_sum = sums[right]
        right_power = self._powers[right]

        def prefixes_match(length: np.ndarray | int) -> np.ndarray:
            diff = (sums[left + length] - left_sum) * right_power
            diff -= (sums[right + length] - right_sum) * left_power
            return diff // prime * prime == diff

        return prefixes_match


def sort_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    prime: int = PRIME,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a suffix array and a mask of entries equal to the previous one over ``depth`` bytes.

    ``suffixes`` are offsets into ``data`` with at least ``depth`` bytes remaining. They form
    consecutive buckets of ``bucket_sizes``, and each bucket is sorted independently. The sort is
    stable. The result is exact: it is verified against the raw bytes, and the sort is retried with
    a different base if a hash collision corrupted the order.
    """
    is_bucket_start = concat_ranges(0, bucket_sizes) == 0
    rng = np.random.default_rng(0)
    while True:
        hashes = PrefixHashes(data, int(rng.integers(2, prime)), prime)
        order = _mergesort(hashes, suffixes.copy(), bucket_sizes, depth)
        is_ordered, is_duplicate = _compare_neighbours(data, order, depth)
        if (is_ordered | is_bucket_start).all():
            return order, is_duplicate & ~is_bucket_start


def _mergesort(hashes: PrefixHashes, order: np.ndarray, sizes: np.ndarray, depth: int):
    """Run a bottom-up mergesort on all buckets at once."""
    ends = np.cumsum(sizes)
    width = 1
    while (unsorted := sizes > width).any():
        sizes, ends = sizes[unsorted], ends[unsorted]
        n_merges = (sizes + width - 1) // (2 * width)
        midpoints = np.repeat(
            ends - sizes + width, n_merges
        ) + 2 * width * concat_ranges(0, n_merges)
        right_sizes = np.minimum(np.repeat(ends, n_merges) - midpoints, width)
        needs_merge = hashes.follows(order[midpoints - 1], order[midpoints], depth)
        if needs_merge.any():
            _merge(
                hashes,
                order,
                midpoints[needs_merge],
                width,
                right_sizes[needs_merge],
                depth,
            )
        width *= 2
    return order


def _merge(
    hashes: PrefixHashes,
    order: np.ndarray,
    midpoints: np.ndarray,
    width: int,
    right_sizes: np.ndarray,
    depth: int,
) -> None:
    """Merge in place the runs of ``width`` and ``right_sizes`` entries that meet at each midpoint."""
    left_sizes = np.full(len(midpoints), width)
    left = order[concat_ranges(midpoints - width, left_sizes)]
    right = order[concat_ranges(midpoints, right_sizes)]
    low = np.repeat(midpoints - width, right_sizes)
    high = np.repeat(midpoints, right_sizes)
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) >> 1
        is_greater = hashes.follows(order[mid], right[active], depth)
        high[active[is_greater]] = mid[is_greater]
        low[active[~is_greater]] = mid[~is_greater] + 1
    # A hash collision can make insertion points non-monotonic, mapping two entries to one index.
    right_positions = np.maximum.accumulate(low) + concat_ranges(0, right_sizes)
    left_mask = np.zeros(len(order), bool)
    left_mask[concat_ranges(midpoints - width, left_sizes + right_sizes)] = True
    left_mask[right_positions] = False
    order[left_mask], order[right_positions] = left, right


def _compare_neighbours(data: np.ndarray, order: np.ndarray, depth: int):
    """Compare each suffix with the previous one by raw bytes, returning ``>=`` and ``==`` masks."""
    strings = np.ndarray(max(len(data) - depth + 1, 0), f"S{depth}", data, strides=1)
    is_ordered = np.ones(len(order), bool)
    is_duplicate = np.zeros(len(order), bool)
    step = VERIFIED_BYTES // depth + 1
    for start in range(1, len(order), step):
        chunk = strings[order[start - 1 : start + step]]
        is_ordered[start : start + step] = chunk[1:] >= chunk[:-1]
        is_duplicate[start : start + step] = chunk[1:] == chunk[:-1]
    return is_ordered, is_duplicate
