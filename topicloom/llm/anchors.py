"""Prefilter that drops bytes which cannot be part of a substring shared by two documents.

The *anchor* of a substring is the minimum hash of its fixed-length k-grams (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Equal substrings have equal anchors, and adjacent substrings usually share one. This makes it
cheap to find the anchors that occur in only one document, and no substring with such an anchor can be shared.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.functions.batches import sizes_to_offsets
from topicloom.llm.exchange import Fingerprints, find_duplicate_hashes, assign_blocks
from topicloom.llm.frames import slice_texts
from topicloom.llm.kernels import arrays
from topicloom.llm.kernels.arrays import (
    byte_sizes,
    changes,
    pack_ranges,
    mix64,
    sizes_to_item_indices,
    find_runs,
    unpack,
)
from topicloom.llm.spans import PIECE_SCHEMA, make_sub_pieces

_ANCHORS_PER_CHUNK = 12
_SLICE_BYTES = 1 << 16


def find_shared_chunks(
    pieces: DataFrame, total_bytes: int | None, length: int, anchor_bytes: int
) -> DataFrame:
    """Return chunks that cover, once each, all ``length``-byte substrings that may also occur in another document.

    ``total_bytes`` is the combined size of ``pieces``, each of which must be at least ``length`` bytes long. Longer
    anchors cost more but give fewer false positives. If ``anchor_bytes < length``, the output is also split at
    content-defined boundaries, so copies of a passage produce identical chunks regardless of the surrounding text.
    """
    estimated_anchors = 2 * (total_bytes or 0) // (length - anchor_bytes + 2)
    blocks = assign_blocks(
        pieces,
        max(total_bytes or 0, 4 * estimated_anchors),
        "doc_id",
        "version",
        "start",
    )
    return find_duplicate_hashes(
        blocks,
        estimated_anchors,
        partial(_fingerprint_anchors, length=length, anchor_bytes=anchor_bytes),
        PIECE_SCHEMA,
    )


def _fingerprint_anchors(
    pieces: pa.Table, length: int, anchor_bytes: int
) -> Fingerprints:
    data = unpack(pieces["text"])
    offsets = sizes_to_offsets(byte_sizes(pieces["text"]))
    slices = slice_texts(pieces["text"], _SLICE_BYTES)
    anchor_runs = [
        _find_anchor_runs(
            data, offsets[row_slice.start : row_slice.stop + 1], length, anchor_bytes
        )
        for row_slice in slices
    ]
    starts, counts, anchors = (np.concatenate(column) for column in zip(*anchor_runs))
    piece_indices = sizes_to_item_indices(np.diff(np.searchsorted(starts, offsets)))

    def build_shared_chunks(is_duplicate: np.ndarray) -> pa.Table:
        is_boundary = anchor_bytes < length and anchors % _ANCHORS_PER_CHUNK == 0
        begin, end = find_runs(is_duplicate, changes(piece_indices) | is_boundary)
        row = piece_indices[begin]
        start = starts[begin]
        stop = starts[end - 1] + counts[end - 1] + length - 1
        return make_sub_pieces(
            pieces, row, start - offsets[row], pack_ranges(data, start, stop)
        )

    return Fingerprints(
        anchors, build_shared_chunks, pieces["doc_id"].to_numpy()[piece_indices]
    )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the start, count and anchor of each run of substrings sharing an anchor, for the pieces at ``offsets``."""
    window_bytes = anchor_bytes
    local_offsets = offsets - offsets[0]
    padded = np.zeros(local_offsets[-1] + length, np.uint64)
    padded[: local_offsets[-1]] = data[offsets[0] : offsets[-1]]
    min_hashes = arrays.rolling_hashes(padded, window_bytes) * arrays.GOLDEN_GAMMA
    while window_bytes < length:
        step = min(window_bytes - anchor_bytes + 1, length - window_bytes)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_bytes = window_bytes + step
    # Substrings that start near the end of a piece overflow into the next one, so they get separate runs that are dropped.
    is_boundary = changes(min_hashes)
    overflow_starts = local_offsets[1:] - length + 1
    is_boundary[local_offsets] = is_boundary[overflow_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    is_within_piece = boundaries[:-1] < np.repeat(
        overflow_starts, np.diff(np.searchsorted(boundaries, local_offsets))
    )
    starts = boundaries[:-1][is_within_piece]
    return (
        starts + offsets[0],
        np.diff(boundaries)[is_within_piece],
        mix64(min_hashes[starts]),
    )
