"""Vectorized dictionary matching over a batch of texts.

The texts are concatenated into one array of code points, and a trie of the words is traversed from all
positions at once, so the Python loop runs once per word length rather than once per character.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.functions.batches import (
    to_list_array,
    split_by_size,
    encode_pair_keys,
    lookup_indices,
)
from topicloom.functions.text import FIRST_HAN, LAST_HAN, WHITE_SPACE

_BATCH_BYTES = 1 << 20
_SENTINEL_CODE_POINT = sys.maxunicode + 1

# One tuple per depth: the incoming edges, as packed (parent node, character) keys,
# and for each node the row index of the word that ends there, or -1.
Trie = list[tuple[pa.Array, np.ndarray]]


class Matches(NamedTuple):
    """Word matches, shortest first, as parallel arrays of start position, length and row index in the word list."""

    start: np.ndarray
    length: np.ndarray
    entry: np.ndarray

    def where(self, selector: np.ndarray) -> Matches:
        """Return the matches selected by a boolean mask or index array."""
        return Matches(
            self.start[selector], self.length[selector], self.entry[selector]
        )


class CodePointBatch:
    """Non-null texts concatenated into one code point array, with ``skipped`` characters removed.

    Text ``i`` is ``points[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, skipped: str = ""):
        strings = texts.to_pylist()
        for character in skipped:
            strings = [string.replace(character, "") for string in strings]
        self._joined = "".join(strings)
        self.points = np.frombuffer(self._joined.encode("utf-32-le"), np.uint32)
        self.bounds = np.cumsum([0, *map(len, strings)])

    def __len__(self) -> int:
        return len(self.points)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))[
            positions
        ]

    def split_at(self, starts: np.ndarray) -> pa.StringArray:
        """Split the concatenated text into substrings beginning at ``starts``, which must be ascending."""
        utf8 = self._joined.encode()
        char_offsets = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)
        offsets = np.append(char_offsets[starts], len(utf8)).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(utf8)
        )

    def word_lists(self, starts: np.ndarray) -> pa.ListArray:
        """Group the output of ``split_at`` into one list per text; ``starts`` must include the start of each text."""
        return to_list_array(
            np.searchsorted(starts, self.bounds), self.split_at(starts)
        )


def text_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = _BATCH_BYTES,
    skipped: str = WHITE_SPACE,
) -> Iterator[tuple[pa.RecordBatch, CodePointBatch]]:
    """Yield row slices of roughly ``max_bytes``, each with a ``CodePointBatch`` of its stripped ``text`` column."""
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice], CodePointBatch(batch["text"][row_slice], skipped)


def is_han(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the ``code_points`` that are Han characters."""
    return (code_points >= ord(FIRST_HAN)) & (code_points <= ord(LAST_HAN))


def build_trie(words: pa.Array | pa.ChunkedArray) -> Trie:
    """Build a trie of ``words`` for ``find_matches``. Empty words never match."""
    word_batch = CodePointBatch(words)
    lengths = np.diff(word_batch.bounds)
    rows = np.flatnonzero(lengths)
    nodes = np.zeros(len(rows), np.int64)
    trie: Trie = []
    while len(rows):
        code_points = word_batch.points[word_batch.bounds[rows] + len(trie)]
        edges, nodes = np.unique(
            encode_pair_keys(nodes, code_points), return_inverse=True
        )
        is_terminal = lengths[rows] == len(trie) + 1
        entries = np.full(len(edges), -1)
        entries[nodes[is_terminal]] = rows[is_terminal]
        trie.append((pa.array(edges), entries))
        rows = rows[~is_terminal]
        nodes = nodes[~is_terminal]
    return trie


def find_matches(text: CodePointBatch, trie: Trie) -> Matches:
    """Find all occurrences of the trie's words within each text, including overlapping ones."""
    # Mark text boundaries with a sentinel so a match cannot continue into the next text.
    masked_points = np.append(text.points, np.uint32(_SENTINEL_CODE_POINT))
    masked_points[text.bounds] = _SENTINEL_CODE_POINT
    starts = np.arange(len(text))
    nodes = np.zeros(len(text), np.int64)
    matches_by_length = [(starts[:0],) * 3]
    for depth, (edges, entries) in enumerate(trie):
        code_points = masked_points[starts + depth] if depth else text.points
        nodes = lookup_indices(encode_pair_keys(nodes, code_points), edges)
        active = np.flatnonzero(nodes >= 0)
        if not len(active):
            break
        starts, nodes = starts[active], nodes[active]
        word_indices = entries[nodes]
        terminals = np.flatnonzero(word_indices >= 0)
        matches_by_length.append(
            (
                starts[terminals],
                np.full(len(terminals), depth + 1),
                word_indices[terminals],
            )
        )
    return Matches(*map(np.concatenate, zip(*matches_by_length)))


def find_first_matches(
    text: CodePointBatch, matches: Matches
) -> tuple[np.ndarray, Matches]:
    """Return the text index and first match of each word in each text, ordered by text."""
    rows = text.rows_at(matches.start)
    _, first_indices = np.unique(
        encode_pair_keys(rows, matches.entry), return_index=True
    )
    return rows[first_indices], matches.where(first_indices)
