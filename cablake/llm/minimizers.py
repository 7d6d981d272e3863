"""Split texts into minimizer spans, so that identical windows always get the same span key.

A window is a substring of ``window_size`` bytes. Its key is its minimizer, the lowest hash among
its n-grams of ``ngram_size`` bytes (Roberts et al., "Reducing storage requirements for biological
sequence comparison"). A span is a run of consecutive windows with the same key.
"""

import numpy as np

from cablake.llm.arrays import Ragged, find_runs, splitmix64

# "start" is the first window's offset in its text. "weight" counts the occurrences of the key.
SPAN_DTYPE = np.dtype(
    [
        ("text", "i4"),
        ("start", "i4"),
        ("windows", "i4"),
        ("weight", "i4"),
        ("key", "u8"),
    ]
)
# Number of windows hashed per chunk, which also caps the length of a span.
CHUNK_SIZE = 2**15
MAX_LENGTH = 2**15
# The base must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def find_minimizer_spans(
    texts: Ragged, window_size: int, ngram_size: int
) -> np.ndarray:
    """Return `SPAN_DTYPE` records that cover every window of ``texts`` exactly once, in order."""
    buffer_size = CHUNK_SIZE + window_size
    powers = np.cumprod(np.full(buffer_size, HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(buffer_size, pow(HASH_BASE, -1, 2**64), np.uint64)
    ) * np.uint64(HASH_BASE)
    positions = np.arange(buffer_size, dtype=np.uint64)
    last_starts = texts.offsets[1:] - window_size
    boundaries = np.unique(np.concatenate([texts.offsets, last_starts + 1]))
    results = [np.empty(0, SPAN_DTYPE)]
    for chunk_start in range(0, len(texts.values) - window_size + 1, CHUNK_SIZE):
        data = texts.values[chunk_start : chunk_start + buffer_size - 1]
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        hashes *= inverse_powers[: len(hashes)]
        # Store each n-gram's position in the low 16 bits to distinguish repeated occurrences.
        minimizers = _sliding_minimum(
            hashes >> 16 << 16 | positions[: len(hashes)], window_size - ngram_size + 1
        )

        is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
        lo, hi = boundaries.searchsorted([chunk_start, chunk_start + len(minimizers)])
        is_run_start[boundaries[lo:hi] - chunk_start] = True
        run_starts = np.flatnonzero(is_run_start)
        text_idx = texts.offsets.searchsorted(run_starts + chunk_start, "right") - 1
        in_bounds = run_starts + chunk_start <= last_starts[text_idx]
        keys = hashes[minimizers[run_starts] & 0xFFFF]

        first_runs, weights = find_runs(keys, text_idx, in_bounds)
        spans = np.empty(len(first_runs), SPAN_DTYPE)
        spans["text"], spans["key"], spans["weight"] = (
            text_idx[first_runs],
            splitmix64(keys[first_runs]),
            weights,
        )
        spans["start"] = (
            run_starts[first_runs] + chunk_start - texts.offsets[spans["text"]]
        )
        spans["windows"] = np.diff(run_starts[first_runs], append=len(minimizers))
        results.append(spans[in_bounds[first_runs]])
    return np.concatenate(results)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
