"""Hashing, grouping and range arithmetic on NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from topicloom.functions.batches import to_contiguous_array, sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def generate_salts(count: int) -> np.ndarray:
    """Generate ``count`` deterministic, pseudorandom 64-bit salts."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def rolling_hashes(
    values: np.ndarray, width: int, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``width`` 64-bit values. ``base`` must be odd."""
    if len(values) < width:
        return values[:0]
    hashes, current_width = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * pow(base, current_width, 1 << 64)
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * base + values[current_width:]
            current_width += 1
    return hashes


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view that reads each overlapping 8-byte window of ``data`` as a uint64."""
    return np.ndarray(
        (max(len(data) - 7, 0),),
        f"{byte_order}u8",
        np.ascontiguousarray(data),
        strides=(1,),
    )


def sort_order(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort unsigned ``keys``.

    Sorting the keys with their indices packed into the low bits is faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    truncated_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys.astype(np.uint64, copy=False) >> truncated_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    if truncated_bits:
        partially_sorted = keys[order]
        if (partially_sorted[1:] < partially_sorted[:-1]).any():
            return order[np.argsort(partially_sorted, kind="stable")]
    return order


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag rows that differ from the previous row in any of ``columns``. The first row is always flagged."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        changed[1:] |= column[1:] != column[:-1]
    return changed


class Grouping:
    """A sort-based group-by on unsigned ``keys``, with groups in ascending key order."""

    def __init__(self, *keys: np.ndarray):
        self.order = sort_order(keys[-1])
        for key in reversed(keys[:-1]):
            self.order = self.order[sort_order(key[self.order])]
        sorted_keys = [key[self.order] for key in keys]
        self.starts = np.flatnonzero(changes(*sorted_keys))
        self.sizes = np.diff(self.starts, append=len(self.order))
        self.keys = [key[self.starts] for key in sorted_keys]

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-row ``values`` by group using ``ufunc``."""
        return ufunc.reduceat(values[self.order], self.starts)

    def to_rows(self, values: np.ndarray) -> np.ndarray:
        """Expand per-group ``values`` to one value per row, in the original row order."""
        result = np.empty(len(self.order), values.dtype)
        result[self.order] = np.repeat(values, self.sizes)
        return result


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = sizes_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sizes_to_item_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the item index of each position in a concatenation of items with the given ``sizes``."""
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def find_runs(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of true runs in ``mask``, splitting runs wherever ``breaks`` is true."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1] & ~breaks[1:]
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert ranges to a boolean mask of length ``size``. The ranges must be sorted and non-overlapping."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def byte_sizes(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
) -> np.ndarray:
    """Return the concatenated bytes of string or binary values, viewed as ``dtype``."""
    values = to_contiguous_array(values.cast(pa.large_binary()).fill_null(b""))
    if not len(values):
        return np.empty(0, dtype)
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end].view(dtype)


def pack(elements: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack consecutive ``elements`` into binary values of ``counts`` elements each; the inverse of ``unpack``."""
    buffers = [
        sizes_to_offsets(counts) * elements.itemsize,
        np.ascontiguousarray(elements).reshape(-1).view(np.uint8),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(counts), [None, *map(pa.py_buffer, buffers)]
    ).cast(pa.binary())


def pack_ranges(
    elements: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Pack each range of ``elements`` into a binary value. The ranges may overlap."""
    data = elements.tobytes()
    itemsize = elements.itemsize
    return pa.array(
        [
            data[a:b]
            for a, b in zip((starts * itemsize).tolist(), (stops * itemsize).tolist())
        ],
        pa.binary(),
    )


def compute_digests(values: pa.Array) -> pa.Array:
    """Compute the 128-bit XXH3 digest of each string or binary value."""
    return pa.array(
        map(
            xxhash.xxh3_128_digest,
            values.cast(pa.binary()).to_numpy(zero_copy_only=False),
        ),
        pa.binary(),
    )


def as_struct(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )
