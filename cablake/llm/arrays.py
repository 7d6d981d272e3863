"""NumPy helpers for processing rows within a single task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, column: ArrowColumn) -> "Ragged":
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        array = _combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
        if not len(array):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, column: ArrowColumn) -> "Ragged":
        """Build a ragged array from a numeric list column. Null lists become empty rows."""
        array = _combine_chunks(column)
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(array.flatten().to_numpy(zero_copy_only=False), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        offsets = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(offsets, offsets[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each row."""
        totals = np.zeros(
            len(self), np.int64 if weights.dtype == bool else weights.dtype
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        return Ragged.of_lengths(self.values[mask], self.sums(mask))

    def rows(self, row_slice: slice) -> "Ragged":
        """Return a contiguous slice of rows without copying their values."""
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[:-1][indices], lengths)], lengths
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data_buffer]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row where any column differs from the previous row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def chunk_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_values`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a well-distributed, bijective unsigned 64-bit hash."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component.

    This lets a task emit one edge per node instead of every ``(src, dst)`` pair it found.
    """
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
