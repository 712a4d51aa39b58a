"""Hashes used as join keys between dictionary words and text substrings.

Collisions are rare and harmless: they only add a candidate word that the text turns out not to contain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from topicloom.functions.batches import to_list_array
from topicloom.functions.matching import CodePointBatch

_MULTIPLIER = 0x5851F42D4C957F2D


def prefix_hashes(words: pa.Array) -> pa.Array:
    """Return each word's prefix hashes, ending with the hash of the whole word. Words must be non-empty."""
    word_batch = CodePointBatch(words)
    flat_hashes = np.zeros(len(word_batch), np.int64)
    for last_positions, hashes in _extend_substrings(
        word_batch, word_batch.bounds[:-1], lambda hashes: np.ones(len(hashes), bool)
    ):
        flat_hashes[last_positions] = hashes
    return to_list_array(word_batch.bounds, flat_hashes)


def word_hashes(words: pa.Array) -> pa.Array:
    """Return the hash of each word. Words must be non-empty."""
    prefixes = prefix_hashes(words)
    return prefixes.values.take(prefixes.offsets.to_numpy()[1:] - 1)


def substring_hashes(
    text: CodePointBatch, predicate: Callable[[np.ndarray], np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield distinct substring hashes by length, where the hash and all its prefix hashes satisfy ``predicate``."""
    return (
        np.unique(hashes)
        for _, hashes in _extend_substrings(text, np.arange(len(text)), predicate)
    )


def _extend_substrings(
    text: CodePointBatch,
    starts: np.ndarray,
    predicate: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Extend the substrings at ``starts`` while ``predicate`` holds, yielding their last positions and hashes."""
    is_boundary = np.zeros(len(text) + 1, bool)
    is_boundary[text.bounds] = True
    last_positions = starts
    hashes = np.ones(len(starts), np.int64)
    while len(last_positions):
        hashes = (hashes + text.points[last_positions]) * _MULTIPLIER
        is_accepted = predicate(hashes)
        yield last_positions[is_accepted], hashes[is_accepted]
        can_extend = is_accepted & ~is_boundary[last_positions + 1]
        last_positions = last_positions[can_extend] + 1
        hashes = hashes[can_extend]
