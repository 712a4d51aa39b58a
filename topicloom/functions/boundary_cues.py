"""Per-character feature extraction for the word boundary model.

A character's *state* combines its segmentation role and character class with those of the previous character.
Finer-grained features are hashed. Both map to a fixed range of *slots* (feature indices), which bounds the model size.
"""

from __future__ import annotations

import unicodedata

import numpy as np

from topicloom.functions.matching import CodePointBatch
from topicloom.functions.text import FIRST_HAN, LAST_HAN

# Roles in the dictionary segmentation, and character classes. Both reserve 0 for a text boundary.
_BEGINS, _INSIDE, _ENDS, _WHOLE_WORD, _UNLISTED = range(1, 6)
_HAN, _LATIN, _DIGIT, _OTHER = range(1, 5)

_STATE_SLOTS = 1 << 10
_HASH_BITS = 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

NUM_FEATURE_SLOTS = _STATE_SLOTS + (1 << _HASH_BITS)
# Placeholder slot for a feature that does not apply.
NO_FEATURE = 0


def compute_feature_slots(
    text: CodePointBatch, starts: np.ndarray, in_dictionary: np.ndarray
) -> np.ndarray:
    """Return a matrix with one column per character: its state slot, then its hashed feature slots.

    ``starts`` holds the offsets of the dictionary segmentation, and ``in_dictionary`` flags the segments
    that are dictionary words.
    """
    rows = text.rows_at(np.arange(len(text)))
    roles = _get_context_values(_assign_roles(len(text), starts, in_dictionary), rows)
    classes = _get_context_values(_classify_code_points(text.points), rows)
    chars = _get_context_values(text.points, rows)

    state_slots = np.ravel_multi_index(
        [roles[-1], roles[0], classes[-1], classes[0]], (6, 6, 5, 5)
    )
    # The dictionary is nearly always right within and between multi-character words.
    is_ambiguous = (roles[-1] >= _WHOLE_WORD) | (roles[0] >= _WHOLE_WORD)
    ngrams = [[chars[-2]], [chars[-1]], [chars[0]], [chars[-1], chars[0]]]
    ngram_slots = [
        np.where(is_ambiguous, _hash_features(template_id, parts), NO_FEATURE)
        for template_id, parts in enumerate(ngrams, 1)
    ]
    return np.stack(
        [
            state_slots,
            _hash_features(0, [*roles.values(), *classes.values()]),
            *ngram_slots,
        ]
    ).astype(np.int32)


def _assign_roles(
    size: int, starts: np.ndarray, in_dictionary: np.ndarray
) -> np.ndarray:
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[starts] = is_boundary[size] = True
    is_start = is_boundary[:-1]
    is_end = is_boundary[1:]
    roles = np.select(
        [is_start & is_end, is_start, is_end], [_WHOLE_WORD, _BEGINS, _ENDS], _INSIDE
    ).astype(np.uint8)
    roles[starts[~in_dictionary]] = _UNLISTED
    return roles


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    class_lookup[distinct_points] = [
        _classify_character(chr(point)) for point in distinct_points
    ]
    return class_lookup[code_points]


def _classify_character(character: str) -> int:
    if FIRST_HAN <= character <= LAST_HAN:
        return _HAN
    if "LATIN" in unicodedata.name(character, "") or unicodedata.combining(character):
        return _LATIN
    return _DIGIT if character.isdecimal() else _OTHER


def _get_context_values(values: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    """Map each offset from -2 to 1 to the value at that offset from every position, or 0 outside its text."""
    padded_values = np.pad(values, 2)
    padded_rows = np.pad(rows, 2)
    windows = {
        offset: slice(2 + offset, 2 + offset + len(values)) for offset in range(-2, 2)
    }
    return {
        offset: padded_values[window] * (padded_rows[window] == rows)
        for offset, window in windows.items()
    }


def _hash_features(template_id: int, parts: list[np.ndarray]) -> np.ndarray:
    """Compute the slots for one feature template by multiplicative hashing of its ``parts``."""
    hashes = np.full(len(parts[0]), template_id << 32, np.uint64)
    for part in parts:
        hashes = (hashes + part) * _GOLDEN_RATIO
    return _STATE_SLOTS + (hashes >> (64 - _HASH_BITS)).astype(np.int32)
