"""Han character n-gram counts for a batch of texts with whitespace removed.

An n-gram of up to four characters is packed into one 64-bit integer as UTF-16 code units, which Spark groups
and joins several times faster than a string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

from topicloom.functions.batches import count_pairs, encode_pair_keys
from topicloom.functions.matching import CodePointBatch, is_han

MAX_GRAM_LENGTH = 4
# Stripped texts contain no spaces, so a space is a safe sentinel for text boundaries.
_BOUNDARY_SYMBOL = ord(" ")


def count_grams(text: CodePointBatch, max_length: int) -> Iterator[pa.RecordBatch]:
    """Yield each distinct ``gram`` in the batch with its number of ``occurrences``."""
    for _, _, ngrams in _iter_ngrams_by_length(text, max_length):
        yield pa.record_batch(
            list(np.unique(ngrams, return_counts=True)), names=["gram", "occurrences"]
        )


def count_adjacent_symbols(
    text: CodePointBatch, max_length: int, predicate: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Count how often each ``symbol`` is ``seen`` before (``side`` 0) or after (``side`` 1) each ``gram``.

    Only n-grams of two or more characters that satisfy ``predicate`` are included.
    """
    left_symbols, right_symbols = _get_adjacent_symbols(text)
    for length, starts, ngrams in islice(
        _iter_ngrams_by_length(text, max_length), 1, None
    ):
        selected = np.flatnonzero(predicate(ngrams))
        encoded = pa.array(ngrams[selected]).dictionary_encode()
        for side, adjacent in enumerate(
            [left_symbols[starts[selected]], right_symbols[starts[selected] + length]]
        ):
            ngram_ids, symbols, counts = count_pairs(
                encoded.indices.to_numpy(), adjacent
            )
            sides = np.full(len(counts), side, np.int32)
            columns = {
                "gram": encoded.dictionary.take(ngram_ids),
                "side": sides,
                "symbol": symbols,
                "seen": counts,
            }
            yield pa.record_batch(columns)


def score_repeated_ngrams(
    text: CodePointBatch, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield text indices, n-gram strings and their per-text scores for each length from 2 to ``max_length``.

    The score is cohesion (pointwise mutual information) plus branching entropy. Only n-grams with
    at least two distinct adjacent symbols on each side are included.
    """
    rows = text.rows_at(np.arange(len(text)))
    left_symbols, right_symbols = _get_adjacent_symbols(text)
    starts = np.flatnonzero(is_han(text.points))
    # IDs start from the text index and are reassigned at each length, so no two texts share an ID.
    ngram_ids = rows[starts]
    han_totals = np.bincount(ngram_ids)
    count_at = np.zeros((max_length + 1, len(text)))
    for length in range(1, max_length + 1):
        ngram_keys = encode_pair_keys(ngram_ids, text.points[starts + length - 1])
        _, ngram_ids, counts = np.unique(
            ngram_keys, return_inverse=True, return_counts=True
        )
        count_at[length, starts] = counts[ngram_ids]
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if length > 1:
            branching_entropy = np.minimum(
                _entropy(ngram_ids, left_symbols[starts], counts),
                _entropy(ngram_ids, right_symbols[starts + length], counts),
            )
            start_by_id = np.zeros(len(counts), np.int64)
            start_by_id[ngram_ids] = starts
            candidate_ids = np.flatnonzero(branching_entropy > 0)
            positions = start_by_id[candidate_ids]
            split_products = [
                count_at[i, positions] * count_at[length - i, positions + i]
                for i in range(1, length)
            ]
            cohesion = np.log(
                counts[candidate_ids]
                * han_totals[rows[positions]]
                / np.max(split_products, axis=0)
            )
            strings = (
                text.points[positions[:, None] + np.arange(length)]
                .view(f"<U{length}")
                .ravel()
            )
            yield rows[positions], strings, cohesion + branching_entropy[candidate_ids]
        can_extend = is_han(right_symbols[starts + length])
        starts = starts[can_extend]
        ngram_ids = ngram_ids[can_extend]


def _iter_ngrams_by_length(
    text: CodePointBatch, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length with the start positions and packed values of its n-grams."""
    _, right_symbols = _get_adjacent_symbols(text)
    starts = np.flatnonzero(is_han(text.points))
    ngrams = np.zeros(len(starts), np.int64)
    for length in range(1, max_length + 1):
        ngrams = ngrams << 16 | text.points[starts + length - 1]
        yield length, starts, ngrams
        can_extend = is_han(right_symbols[starts + length])
        starts = starts[can_extend]
        ngrams = ngrams[can_extend]


def _get_adjacent_symbols(text: CodePointBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols to the left and right of each offset, with a sentinel at text boundaries."""
    left_symbols = np.append(_BOUNDARY_SYMBOL, text.points)
    right_symbols = np.append(text.points, _BOUNDARY_SYMBOL)
    left_symbols[text.bounds] = right_symbols[text.bounds] = _BOUNDARY_SYMBOL
    return left_symbols, right_symbols


def _entropy(
    ngram_ids: np.ndarray, symbols: np.ndarray, ngram_counts: np.ndarray
) -> np.ndarray:
    """Return the entropy of each n-gram's adjacent symbols."""
    ngram_ids, _, pair_counts = count_pairs(ngram_ids, symbols)
    probs = pair_counts / ngram_counts[ngram_ids]
    return np.bincount(ngram_ids, -probs * np.log(probs), minlength=len(ngram_counts))
