"""Small helpers for working on Arrow batches with NumPy."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HALF_BITS = 32


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return ``column`` as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a writable matrix with one row per list."""
    values = to_contiguous_array(vectors).flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype).reshape(
        len(vectors), len(values) // max(len(vectors), 1)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to a list array with one list per row."""
    return to_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], pa.array(matrix.ravel())
    )


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Group ``values`` into lists starting at ``offsets``; the last offset marks the end."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item ``sizes`` to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def split_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into consecutive slices whose ``sizes`` sum to roughly ``target_size``."""
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def lookup_indices(values: pa.Array | np.ndarray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set=value_set)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def encode_pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack pairs of non-negative 32-bit integers into 64-bit keys that preserve their sort order."""
    return first.astype(np.int64, copy=False) << _HALF_BITS | second


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs in ascending order, as two arrays, and their counts."""
    keys, counts = np.unique(encode_pair_keys(first, second), return_counts=True)
    return keys >> _HALF_BITS, keys.astype(np.int32), counts
