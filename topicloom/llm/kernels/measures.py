"""Text metrics used by quality rules. Each function takes a batch of texts and returns per-text counts."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from topicloom.llm.kernels.arrays import GOLDEN_GAMMA, Grouping, sizes_to_item_indices
from topicloom.llm.kernels.words import (
    ALPHANUMERIC,
    WHITE_SPACE,
    WordBatch,
    encode_texts,
    window_hashes,
)

_SYMBOLS = b"#*$%&|<>"
# UTF-8 encodes a non-ASCII character as one leading byte followed by continuation bytes.
_TRAILING_BYTES = bytes(range(0x80, 0xC0))
_LEADING_BYTES = bytes(range(0xC0, 0x100))
_PHRASE_WORDS = 3

_BYTES_COUNTED = {
    "word_chars": bytes(
        byte for byte in range(256) if byte not in WHITE_SPACE + _TRAILING_BYTES
    ),
    "n_symbols": _SYMBOLS,
    "n_letters": string.ascii_letters.encode() + _LEADING_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
}


def count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count the words in each text, splitting on ASCII whitespace (``n_words``)."""
    return {"n_words": WordBatch(texts).counts}


def count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count ``word_chars`` (code points in words), ``n_symbols``, ``n_letters`` and ``n_capitals``.

    All non-ASCII characters count as letters.
    """
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in encode_texts(texts)
        ]
    )
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTES_COUNTED.items()
    }


def count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count non-blank lines (``n_lines``) and those that duplicate an earlier line (``n_dup_lines``)."""
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in encode_texts(texts)
    ]
    counts = np.array([len(lines) for lines in lines_per_text])
    return {
        "n_lines": counts,
        "n_dup_lines": counts - [len(set(lines)) for lines in lines_per_text],
    }


def count_repeats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count the words covered by a trigram that occurs more than once in the same text (``n_repeat_words``)."""
    words = WordBatch(texts)
    text_ids, starts = words.windows(_PHRASE_WORDS)
    ngrams = Grouping(
        window_hashes(words.hashes(), starts, _PHRASE_WORDS)
        + text_ids.astype(np.uint64) * GOLDEN_GAMMA
    )
    repeat_starts = starts[ngrams.to_rows(ngrams.sizes > 1)]
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[repeat_starts[:, None] + np.arange(_PHRASE_WORDS)] = True
    return {
        "n_repeat_words": np.bincount(
            sizes_to_item_indices(words.counts)[is_covered], minlength=len(texts)
        )
    }


def count_listed_words(texts: pa.Array, word_list: Sequence[str]) -> np.ndarray:
    """Count the words in each text that appear in ``word_list``, ignoring ASCII case and punctuation."""
    words = WordBatch(texts, ALPHANUMERIC)
    hashes = words.hashes()
    target_hashes = WordBatch(pa.array(word_list, pa.string()), ALPHANUMERIC).hashes()
    candidates = np.flatnonzero(
        np.isin(hashes.astype(np.uint16), target_hashes.astype(np.uint16), kind="table")
    )
    return np.diff(
        np.searchsorted(
            candidates[np.isin(hashes[candidates], target_hashes)], words.offsets
        )
    )
