"""Block nested-loop join of many queries with a large model, without shuffling a copy of either for every pair.

Queries are materialized once in *groups* (identified by ``party``) and the model in *blocks*, each a single row of
bounded size. Each cross join task caches a few query groups and streams one partition of the blocks from storage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.functions.cosine import WordBlock, word_block
from topicloom.runtime import materialize, get_parallelism

_MIN_SPLITS = 4


class BlockQueries(NamedTuple):
    """A ``block`` paired with query group ``party``; ``rows`` indexes the ``queries`` that probe the block's cell."""

    party: int
    queries: pa.RecordBatch
    rows: np.ndarray
    block: WordBlock


class CellBlockIndex:
    """Index of ``words`` (``word``, ``vector``, ``cell``) in per-cell blocks of up to about ``block_size`` words."""

    def __init__(self, words: DataFrame, block_size: int):
        block_counts = words.groupBy("cell").agg(
            F.expr(f"ceil(count(*) / {block_size}) AS blocks")
        )
        bucketed = words.join(F.broadcast(block_counts), "cell").withColumn(
            "block", F.expr("pmod(xxhash64(word), blocks)")
        )

        def serialize_block(table: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "cell": table["cell"][:1],
                    "words": [_to_bytes(table.select(["word", "vector"]))],
                }
            )

        blocks = bucketed.repartition(
            max(get_parallelism(words.sparkSession), _MIN_SPLITS), "cell", "block"
        )
        self._blocks = materialize(
            blocks.groupBy("cell", "block").applyInArrow(
                serialize_block, "cell int, words binary"
            )
        )

    def run(
        self,
        queries: DataFrame,
        num_groups: int,
        process_partition: Callable[[Iterable[BlockQueries]], Iterator[pa.RecordBatch]],
        output_schema: StructType,
    ) -> DataFrame:
        """Apply ``process_partition`` to each task's pairs of block and query group.

        Each query must have a unique ``src`` and a list of ``cells`` to probe.
        """

        def serialize_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if group_batches := list(batches):
                yield pa.record_batch(
                    {"queries": [_to_bytes(pa.Table.from_batches(group_batches))]}
                )

        serialized = queries.repartition(num_groups, "src").mapInArrow(
            serialize_queries, "queries binary"
        )
        query_groups = materialize(
            serialized.withColumn("party", F.monotonically_increasing_id())
        )
        # The partition count does not grow with the model, so neither does the number of partial results per query.
        num_partitions = max(
            math.ceil(4 * get_parallelism(queries.sparkSession) / num_groups),
            _MIN_SPLITS,
        )
        pairs = (
            self._blocks.coalesce(num_partitions)
            .hint("shuffle_replicate_nl")
            .crossJoin(query_groups)
        )
        return pairs.mapInArrow(
            lambda batches: process_partition(_iter_block_queries(batches)),
            output_schema,
        )


def _iter_block_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[BlockQueries]:
    query_cache: dict[int, pa.RecordBatch] = {}
    for batch in batches:
        for i, (group_id, cell) in enumerate(
            zip(batch["party"].to_pylist(), batch["cell"].to_pylist())
        ):
            if group_id not in query_cache:
                query_cache[group_id] = _from_bytes(batch["queries"][i])
            cells = query_cache[group_id]["cells"]
            row_indices = pc.list_parent_indices(cells).to_numpy()[
                cells.flatten().to_numpy() == cell
            ]
            if len(row_indices):
                yield BlockQueries(
                    group_id,
                    query_cache[group_id],
                    row_indices,
                    word_block(_from_bytes(batch["words"][i])),
                )


def _to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(pa.concat_batches(table.to_batches()))
    return sink.getvalue().to_pybytes()


def _from_bytes(value: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
