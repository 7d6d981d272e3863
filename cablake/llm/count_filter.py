"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models").

A count is rounded down to a power of two and stored in unary: the key is inserted once for each
doubling. A lookup probes successive levels until the first miss. Errors are one-sided, and each
additional level has the same false positive rate of about 0.5%.

The filter has one segment per `KeySpace` bucket, built by that bucket's task and sized for its
contents. All bits of an insertion fall in one 64-bit word, so a probe needs a single memory read.
"""

import numpy as np

from cablake.llm.arrays import Ragged, splitmix64

BITS_PER_INSERTION = 14
HASHES = 5


def build_segment(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a segment's 64-bit words, inserting each 32-bit key once for each of its levels."""
    words = np.zeros(int(levels.sum()) * BITS_PER_INSERTION // 64 + 1, np.uint64)
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(words, *_hash_positions(keys, level, len(words)))
    return words


def probe_levels(
    segments: Ragged, segment_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Count the consecutive levels at which each key is found in its segment."""
    levels = np.zeros(len(keys), np.int8)
    starts = segments.offsets[:-1]
    sizes = segments.lengths.astype(np.uint64)
    active = np.flatnonzero(sizes[segment_ids])
    level = 0
    while len(active):
        active_segments = segment_ids[active]
        word_indices, masks = _hash_positions(
            keys[active], level, sizes[active_segments]
        )
        active = active[
            segments.values[starts[active_segments] + word_indices] & masks == masks
        ]
        level += 1
        levels[active] = level
    return levels


def quantise(counts: np.ndarray, min_count: np.ndarray | int) -> np.ndarray:
    """Convert counts to log-scale levels: 0 below ``min_count``, then one more per doubling."""
    return np.frexp(counts // min_count)[1]


def expected_counts(levels: np.ndarray, min_count: int) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's lower and upper bounds."""
    lower_bounds = min_count * 2.0 ** np.arange(levels.max(initial=0))
    return np.append(0, np.sqrt(lower_bounds * (2 * lower_bounds - 1)))[levels]


def _hash_positions(
    keys: np.ndarray, level: int, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each key at the given level."""
    hashes = splitmix64(keys + np.uint64(level + 1 << 32))
    masks = np.zeros(len(keys), np.uint64)
    for i in range(HASHES):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * num_words >> 32).view(np.int64), masks
