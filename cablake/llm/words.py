"""Tokenize text and hash words and word n-grams to 64-bit fingerprints.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. ASCII letters are lowercased before hashing.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_count

from cablake.llm.arrays import (
    Ragged,
    run_start_mask,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A low estimate for prose, used to divide up work before word counts are known.
BYTES_PER_WORD = 5


def word_count(col_name: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    num_matches = regexp_count(col(col_name).cast("string"), lit(WORD_PATTERN))
    return coalesce(num_matches, lit(0)).cast("long")


def word_fingerprints(texts: Ragged) -> Ragged:
    """Return the fingerprints of each text's words, in order."""
    starts, ends = _word_bounds(texts)
    # Read words in 8-byte chunks and hash each chunk with its distance to the end of the word.
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_offsets).astype(np.uint64)
    chunks = sliding_uint64(texts.values.tobytes().lower())[chunk_offsets]
    chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    chunk_hashes = splitmix64(splitmix64(chunks) + remaining_bytes)
    word_hashes = Ragged.of_lengths(chunk_hashes, chunk_counts).sums(chunk_hashes)
    return Ragged(word_hashes, np.searchsorted(starts, texts.offsets))


def _word_bounds(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    in_word = (texts.values != 0x20) & ((texts.values < 0x09) | (texts.values > 0x0D))
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def pad_rows(words: Ragged, before: int, after: int) -> Ragged:
    """Pad each row with ``before`` leading zeros and ``after`` trailing zeros."""
    offsets = lengths_to_offsets(words.lengths + before + after)
    values = np.zeros(offsets[-1], np.uint64)
    values[concat_ranges(offsets[:-1] + before, words.lengths)] = words.values
    return Ragged(values, offsets)


def extend_ngrams(ngrams: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the fingerprint of each n-gram extended by one word."""
    return splitmix64(ngrams * 3 + words + 1)


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return each text's distinct shingles of ``width`` words, as ascending fingerprints.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    words = word_fingerprints(texts)
    padded = pad_rows(words, 0, width - 1)
    ngrams = padded.values
    for shift in range(1, width):
        ngrams = extend_ngrams(ngrams[:-1], padded.values[shift:])
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    shingles = Ragged.of_lengths(
        ngrams[concat_ranges(padded.offsets[:-1], counts)], counts
    )
    for row in shingles:
        row.sort()
    distinct_mask = run_start_mask(shingles.values)
    distinct_mask[shingles.offsets[:-1][counts > 0]] = True
    return shingles.keep(distinct_mask)
