"""A bounded-size Bloom filter for dropping rows with no join match before the shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prime, so that every bit of a key affects which slot it hashes to.
_SLOTS_PER_CELL = 61
_MAX_CELLS = 4_000_000


class BloomFilter:
    """A single-hash Bloom filter built from a DataFrame of about ``count`` 64-bit keys.

    There are no false negatives, and the false positive rate is about 1 in 60. Size is capped at 32 MB,
    so the false positive rate increases beyond four million keys.
    """

    def __init__(self, keys: DataFrame, count: int):
        bitset = np.zeros(min(max(count, 1), _MAX_CELLS), np.int64)
        bitmasks = (
            keys.toDF("key")
            .selectExpr(f"pmod(key, {len(bitset) * _SLOTS_PER_CELL}) AS slot")
            .groupBy(F.expr(f"slot DIV {_SLOTS_PER_CELL} AS cell"))
            .agg(
                F.expr(f"bit_or(shiftleft(1L, int(slot % {_SLOTS_PER_CELL}))) AS marks")
            )
            .toArrow()
        )
        bitset[bitmasks["cell"].to_numpy()] = bitmasks["marks"].to_numpy()
        self._cells = keys.sparkSession.sparkContext.broadcast(bitset)

    def passes(self, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``values`` that may be in the key set."""
        bitset = self._cells.value
        cell_index, bit_offset = np.divmod(
            values % (len(bitset) * _SLOTS_PER_CELL), _SLOTS_PER_CELL
        )
        return (bitset[cell_index] >> bit_offset & 1).astype(bool)
