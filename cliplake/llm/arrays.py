"""NumPy helpers for ragged arrays, stored as a flat array of values plus ``offsets`` that mark the row boundaries."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SLICE_ROWS = 2**12


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(
    offsets: np.ndarray, dtype: DTypeLike = np.int64
) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: DTypeLike = np.float64
) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def lookup_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` found in ``sorted_keys``, and their positions in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    positions = np.searchsorted(sorted_keys, queries)
    found = np.flatnonzero(sorted_keys.take(positions, mode="clip") == queries)
    return found, positions[found]


def lookup_sorted_hashes(
    sorted_hashes: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`lookup_sorted`, for 64-bit hashes. They are uniform, so their leading bits approximate their position."""
    prefix_bits = len(sorted_hashes).bit_length() + 1
    padded = np.append(sorted_hashes, ~np.uint64(0))
    bucket_offsets = lengths_to_offsets(
        np.bincount(
            (sorted_hashes >> 64 - prefix_bits).view(np.int64), minlength=2**prefix_bits
        )
    )
    positions = bucket_offsets[(queries >> 64 - prefix_bits).view(np.int64)]
    pending = np.flatnonzero(padded[positions] < queries)
    while len(pending):
        positions[pending] += 1
        pending = pending[padded[positions[pending]] < queries[pending]]
    found = np.flatnonzero(
        (padded[positions] == queries) & (positions < len(sorted_hashes))
    )
    return found, positions[found]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Stable ``argsort`` for non-negative integers, made several times faster by packing each index into the low bits."""
    index_bits = len(values).bit_length()
    spare_bits = 64 - int(values.max(initial=1)).bit_length()
    keys = values.astype(np.uint64) << spare_bits >> index_bits << index_bits
    keys |= np.arange(len(values), dtype=np.uint64)
    keys.sort()
    order = (keys & 2**index_bits - 1).view(np.int64)
    if index_bits <= spare_bits:
        return order
    nearly_sorted = values[order]
    return (
        order
        if (nearly_sorted[1:] >= nearly_sorted[:-1]).all()
        else order[np.argsort(nearly_sorted, kind="stable")]
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of a non-negative integer array, and each element's index among them."""
    order = stable_argsort(values)
    inverse = np.empty(len(values), np.int64)
    run_offsets = runs(values[order])
    inverse[order] = offsets_to_row_indices(run_offsets)
    return values[order[run_offsets[:-1]]], inverse


def cumcount_per_row(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the previous occurrences of each hash within its row."""
    keys = hashes + offsets_to_row_indices(offsets, np.uint64) * GOLDEN_RATIO_64
    order = stable_argsort(keys)
    counts = np.empty(len(keys), np.uint64)
    counts[order] = concat_ranges(0, np.diff(runs(keys[order])))
    return counts


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int, bits: int
    ) -> "SparseRows":
        """Build a count matrix from (row, column) index pairs.

        ``columns`` must be less than ``2 ** bits``, and may stack several column indices per entry of ``rows``.
        """
        dtype = np.uint32 if num_rows << bits < 2**32 else np.uint64
        keys = (
            (rows.astype(dtype, copy=False) << bits) | columns.astype(dtype, copy=False)
        ).ravel()
        keys.sort()
        run_offsets = runs(keys)
        keys = keys[run_offsets[:-1]]
        offsets = np.searchsorted(keys, np.arange(num_rows + 1, dtype=dtype) << bits)
        return cls(
            offsets, (keys & (2**bits - 1)).astype(np.intp), np.diff(run_offsets)
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return row_sums(vector[self.columns] * self.values, self.offsets)

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(vector, np.diff(self.offsets)) * self.values, width
        )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize a ragged array as a binary column, which Spark can transfer without per-element overhead."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary or string column into values and offsets. Nulls become empty rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def slices(column: pa.Array, max_bytes: int = 2**20) -> Iterator[slice]:
    """Split a binary or string column into slices of at most ``max_bytes`` bytes and ``SLICE_ROWS`` rows.

    An oversized value gets its own slice. This bounds a task's temporary arrays regardless of the batch size.
    """
    _, offsets = from_binary(column, np.uint8)
    start = 0
    while start < len(column):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(max_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end
