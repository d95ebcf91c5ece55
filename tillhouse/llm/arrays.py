"""Numpy building blocks for working on a whole batch of texts at once, inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    """Rows of varying length, laid end to end: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.ListArray) -> "Ragged":
        """The rows of a column of arrays of numbers; null counts as empty."""
        sizes = column.value_lengths().fill_null(0).to_numpy()
        return cls(column.flatten().to_numpy(), sizes_to_offsets(sizes))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Given an amount for each value, the total of each row."""
        totals = np.zeros(len(self.offsets) - 1, amounts[:0].sum().dtype)
        filled = self.sizes > 0
        totals[filled] = np.add.reduceat(
            amounts, self.offsets[:-1][filled], dtype=totals.dtype
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        """The rows as a column of arrays."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where rows of these sizes start when laid end to end, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for every pair, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by where the last ends."""
    edges = np.zeros(len(columns[0]) + 1, bool)
    edges[[0, -1]] = True
    for column in columns:
        edges[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(edges)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into stretches whose sizes add up to ``limit`` at most; a larger row is alone."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """The bytes of a string or binary column; null counts as empty."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def to_binary_array(rows: Ragged) -> pa.Array:
    """Rows of bytes as a binary column."""
    buffers = [
        None,
        pa.py_buffer(rows.offsets.astype(np.int32)),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(rows.offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers. Different values stay different."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position, as one integer; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted value among sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def min_id_per_component(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id in each row's component of a symmetric link matrix."""
    least, unseen = ids.copy(), linked.any(1)
    for root in np.argsort(ids):
        frontier = [root] if unseen[root] else []
        while len(frontier):
            least[frontier], unseen[frontier] = ids[root], False
            frontier = np.flatnonzero(linked[frontier].any(0) & unseen)
    return least
