"""NumPy helpers for ragged arrays: many short lists stored as a flat values array plus offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Approximate number of values gathered from the dense operand per chunk in a sparse matrix product.
GATHER_CHUNK_SIZE = 1 << 17


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so any subset of the output bits can be used as a hash."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_lists(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add, dtype=None
) -> np.ndarray:
    """Reduce each list with ``ufunc`` (sum by default). Empty lists reduce to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[non_empty], axis=0, dtype=dtype)
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list as one binary value, which Spark transfers much faster than an array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column. The column must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def from_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an array column. The column must not contain nulls."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


class CsrMatrix(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    values: np.ndarray
    columns: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> CsrMatrix:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return CsrMatrix(
            self.values[indices], self.columns[indices], lengths_to_offsets(lengths)
        )

    def squared(self) -> CsrMatrix:
        return self._replace(values=self.values**2)

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of stored values."""
        lengths = np.diff(self.offsets)
        product = np.zeros((len(lengths), dense.shape[1]), dense.dtype)
        for length in np.unique(lengths[lengths > 0]):
            row_indices = np.flatnonzero(lengths == length)
            step = max(1, GATHER_CHUNK_SIZE // (length * dense.shape[1] + 1))
            for rows in (
                row_indices[start : start + step]
                for start in range(0, len(row_indices), step)
            ):
                indices = self.offsets[rows, None] + np.arange(length)
                product[rows] = (
                    self.values[indices][:, None, :]
                    @ dense.take(self.columns[indices], axis=0)
                )[:, 0]
        return product

    def transposed(self) -> tuple[np.ndarray, CsrMatrix]:
        """Return the indices of the non-empty columns and the transpose restricted to those columns."""
        order = np.argsort(self.columns, kind="stable")
        columns = self.columns[order]
        offsets = run_offsets(columns)
        return columns[offsets[:-1]], CsrMatrix(
            self.values[order], parent_indices(self.offsets)[order], offsets
        )
