"""Look up many keys per row in a table that may be too large to broadcast.

A regular join would shuffle each entry once per referencing row, and frequent words would cause data skew.
Instead, rows are grouped into blocks of bounded size, and each block receives each entry it needs once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.functions.batches import split_by_size
from topicloom.runtime import fits_broadcast, materialize

# Takes input batches and a table of the lookup entries they reference, and yields output batches.
BlockFunction = Callable[[Iterable[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]]

_KEYS_PER_BLOCK = 1_000_000


def map_with_entries(
    df: DataFrame,
    keys: Column,
    lookup_df: DataFrame,
    func: BlockFunction,
    output_schema: StructType,
) -> DataFrame:
    """Apply ``func`` to ``df`` with at least the entries of the materialized ``lookup_df`` listed in the ``keys`` arrays.

    The first column of ``lookup_df`` is the join key. A small lookup table is broadcast to avoid shuffling ``df``.
    """
    if fits_broadcast(lookup_df):
        broadcast_lookup = df.sparkSession.sparkContext.broadcast(
            lookup_df.toArrow().combine_chunks()
        )
        return df.mapInArrow(
            lambda batches: func(batches, broadcast_lookup.value), output_schema
        )
    blocks = assign_blocks(df, F.size(keys), _KEYS_PER_BLOCK)
    return map_blocks(
        blocks,
        blocks.select("_block", F.explode(keys).alias(lookup_df.columns[0])),
        lookup_df,
        func,
        output_schema,
    )


def assign_blocks(df: DataFrame, row_size: Column, budget: int) -> DataFrame:
    """Materialize ``df`` with a ``_block`` id shared by consecutive rows whose ``row_size`` sums to about ``budget``."""

    @F.arrow_udf("long")
    def compute_block_ids(row_ids: pa.Array, sizes: pa.Array) -> pa.Array:
        block_ids = np.array(row_ids)
        for block_slice in split_by_size(sizes.to_numpy(), budget):
            block_ids[block_slice] = block_ids[block_slice.start]
        return pa.array(block_ids)

    indexed_df = df.withColumn("_block", F.monotonically_increasing_id())
    return materialize(
        indexed_df.withColumn("_block", compute_block_ids("_block", row_size))
    )


def map_blocks(
    blocks: DataFrame,
    block_keys: DataFrame,
    lookup_df: DataFrame,
    func: BlockFunction,
    output_schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each block and its matching entries from ``lookup_df``.

    ``block_keys`` has ``_block`` and the join key of ``lookup_df``, and may contain duplicates.
    """
    join_keys = block_keys.drop("_block").columns
    entries = (
        block_keys.distinct()
        .withColumnRenamed("_block", "_needed_by")
        .join(lookup_df.hint("merge"), join_keys)
    )

    def process_block(rows: pa.Table, block_entries: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            func(rows.drop_columns("_block").to_batches(), block_entries)
        )

    return (
        blocks.groupBy("_block")
        .cogroup(entries.groupBy("_needed_by"))
        .applyInArrow(process_block, output_schema)
    )
