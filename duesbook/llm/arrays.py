"""Executor-side helpers for ragged arrays, stored as a flat value array plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, with the total length as the last element."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def unpack_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and row offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per matrix row."""
    return pack_bytes(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.ravel())


def to_matrix(lists: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Convert a list column to a matrix, zero-padding shorter rows."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
