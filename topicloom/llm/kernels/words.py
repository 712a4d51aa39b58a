"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from topicloom.functions.batches import sizes_to_offsets
from topicloom.llm.kernels import arrays
from topicloom.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    byte_sizes,
    sliding_uint64_view,
    pack_ranges,
    ranges_to_mask,
    mix64,
    sizes_to_item_indices,
    pack,
    ranges,
    unpack,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SPACE = ord(" ")

# Byte translation tables. Any byte mapped to a space is a word delimiter.
CASE_SENSITIVE = bytes(_SPACE if byte in WHITE_SPACE else byte for byte in range(256))
LOWER_CASE = CASE_SENSITIVE.lower()
ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 40


def encode_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Return each text as a string, replacing invalid bytes with U+FFFD and treating nulls as empty."""
    return [text.decode(errors="replace") for text in encode_texts(texts)]


def decoded_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text after ``decode_texts``, decoding only if the batch contains invalid bytes."""
    try:
        valid = texts.cast(pa.large_binary()).cast(pa.large_string())
    except pa.ArrowInvalid:
        return np.fromiter(map(len, decode_texts(texts)), np.int64)
    return pc.utf8_length(valid).fill_null(0).to_numpy()


def single_spaced(texts: pa.Array, byte_map: bytes = CASE_SENSITIVE) -> pa.Array:
    """Translate texts with ``byte_map``, then trim and collapse spaces. Only extra spaces are located, not words."""
    data = np.frombuffer(unpack(texts).tobytes().translate(byte_map), np.uint8)
    offsets = sizes_to_offsets(byte_sizes(texts))
    is_space = data == _SPACE
    follows_boundary = np.append(True, is_space)
    follows_boundary[offsets] = True
    is_extra_space = is_space & follows_boundary[:-1]
    sizes = np.diff(offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets))
    return pc.ascii_rtrim(pack(data[~is_extra_space], sizes).view(pa.string()), " ")


class WordBatch:
    """The words of ``texts`` after translation with ``byte_map``, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``raw`` holds the untranslated bytes at the same positions.
    Text ``t`` has ``counts[t]`` words, starting at index ``offsets[t]``; its bytes begin at ``text_starts[t]``
    and are followed by one space.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, byte_map: bytes = CASE_SENSITIVE
    ):
        encoded = encode_texts(texts)
        joined = b" ".join([b"", *encoded, b" " * 8])
        self.raw = np.frombuffer(joined, np.uint8)
        self.data = np.frombuffer(joined.translate(byte_map), np.uint8)
        is_word = self.data != _SPACE
        boundaries = np.flatnonzero(is_word[1:] != is_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = (
            sizes_to_offsets(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1)
            + 1
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        chunks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            (chunks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = chunks[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word in pending:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of sliding windows of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        counts = self.window_counts(width)
        return sizes_to_item_indices(counts), ranges(self.offsets[:-1], counts)

    def passages(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the translated bytes of each word span from ``first`` to ``last``, inclusive."""
        return pack_ranges(self.data, self.starts[first], self.ends[last])

    def without(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the original texts with each word span from ``first`` to ``last`` and the next character removed."""
        return self._texts(
            self.raw,
            ~ranges_to_mask(self.starts[first], self.ends[last] + 1, len(self.raw)),
        )

    def single_spaced(self) -> pa.Array:
        """Return the translated words of each text, joined by single spaces."""
        keep_mask = self.data != _SPACE
        keep_mask[self.ends] = True
        return pc.ascii_rtrim(self._texts(self.data, keep_mask), " ")

    def _texts(self, source: np.ndarray, keep_mask: np.ndarray) -> pa.Array:
        keep_mask[self.text_starts - 1] = keep_mask[self.text_starts[-1] :] = False
        return pack(
            source[keep_mask],
            np.add.reduceat(keep_mask, self.text_starts[:-1], dtype=np.int32),
        ).view(pa.string())


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """Return a 64-bit hash of the ``width`` words at each of ``starts``. Each ``base`` gives an independent hash."""
    return mix64(arrays.rolling_hashes(word_hashes, width, base)[starts])
