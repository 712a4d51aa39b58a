"""SimHash over the distinct byte n-grams of each text (Charikar, "Similarity Estimation Techniques", 2002).

Each bit is the sign of a weighted sum over all n-grams. With weights of similar magnitude, changing a fraction ``s`` of
the n-grams flips about ``sqrt(2 s) / pi`` of the bits, so one typo in a short line changes most fingerprint blocks.
This implementation uses heavy-tailed weights (Li, Samorodnitsky and Hopcroft, "Sign Cauchy Projections", 2013): each
bit is dominated by a different small set of n-grams, so only about ``s`` of the bits flip. Unrelated texts still differ
in about half of their bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from topicloom.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    byte_sizes,
    changes,
    sliding_uint64_view,
    generate_salts,
)
from topicloom.llm.kernels.words import encode_texts

_GRAM_BYTES = 4
_GRAM_BITS = 20
# An n-gram's hash selects a sign and one of this many weight patterns, so the sums reduce to one matrix product.
_NUM_PATTERNS = 256
# Pack the text index and n-gram hash into 32-bit keys, which sort twice as fast as 64-bit keys.
_TEXT_BATCH_SIZE = 1 << 32 - _GRAM_BITS
# Weighted sums stay below 2^24, so float32 addition is exact in any order.
_MAX_VOTE_WEIGHT = (1 << 15) - 1


class SimHasher:
    """Computes ``size``-byte fingerprints. Texts that share more n-grams have a smaller Hamming distance."""

    def __init__(self, size: int):
        # Each bit has its own permutation of the patterns; weights halve with each rank, down to a minimum of 1.
        salts = generate_salts(_NUM_PATTERNS * 8 * size).reshape(
            _NUM_PATTERNS, 8 * size
        )
        magnitudes = (
            _MAX_VOTE_WEIGHT
            >> np.minimum(salts.argsort(axis=0), _MAX_VOTE_WEIGHT.bit_length())
            | 1
        )
        self._votes = np.where(salts & 1, magnitudes, -magnitudes).astype(np.int16)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the fingerprints as one row of bytes per text."""
        projection = self._votes.astype(np.float32)
        fingerprints = np.empty((len(texts), projection.shape[1] // 8), np.uint8)
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = slice(start, start + _TEXT_BATCH_SIZE)
            fingerprints[batch] = np.packbits(
                _pattern_weights(texts[batch]) @ projection > 0, axis=1
            )
        return fingerprints


def _pattern_weights(texts: pa.Array) -> np.ndarray:
    """Return the signed count of distinct n-grams (positive minus negative) for each text and pattern."""
    padding = b" " * (_GRAM_BYTES - 1)
    padded = np.frombuffer(
        padding.join([b"", *encode_texts(texts), b" " * (7 - len(padding))]), np.uint8
    )
    ngrams = sliding_uint64_view(padded) & (1 << 8 * _GRAM_BYTES) - 1
    ngrams *= GOLDEN_GAMMA
    ngrams >>= 64 - _GRAM_BITS
    keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _GRAM_BITS,
        byte_sizes(texts) + len(padding),
    )
    keys |= ngrams.astype(np.uint32)
    keys.sort()
    is_first = changes(keys)
    # Count duplicate n-grams in a dummy bin, which is faster than filtering them out.
    keys >>= _GRAM_BITS - _NUM_PATTERNS.bit_length()
    keys += 1
    bins = np.multiply(keys, is_first, out=ngrams).view(np.int64)
    counts = np.bincount(bins, minlength=2 * _NUM_PATTERNS * len(texts) + 1)[
        1:
    ].reshape(len(texts), 2, _NUM_PATTERNS)
    return np.subtract(counts[:, 0], counts[:, 1], dtype=np.float32)
