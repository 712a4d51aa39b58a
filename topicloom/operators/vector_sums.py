"""Vector sum and mean aggregations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.functions.batches import (
    to_contiguous_array,
    split_by_size,
    from_matrix,
    encode_pair_keys,
    lookup_indices,
    to_matrix,
)
from topicloom.operators.blocks import map_with_entries

_WORDS_PER_BATCH = 4096


def sum_by_key(df: DataFrame, key: str, sum_columns: Sequence[str]) -> DataFrame:
    """Group by a non-null ``key`` and sum ``sum_columns``, element-wise for arrays.

    All other columns must be constant within a key. Rows are aggregated batch by batch, so a
    whole group never has to fit in memory.
    """

    def sum_groups(column: pa.Array, group_starts: np.ndarray) -> pa.Array:
        if pa.types.is_list(column.type):
            return from_matrix(np.add.reduceat(to_matrix(column), group_starts)).cast(
                column.type
            )
        return pa.array(np.add.reduceat(column.to_numpy(), group_starts), column.type)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            key_changed = pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
                zero_copy_only=False
            )
            group_starts = np.flatnonzero(np.append(True, key_changed))
            columns = [
                (
                    sum_groups(batch[name], group_starts)
                    if name in sum_columns
                    else batch[name].take(group_starts)
                )
                for name in batch.schema.names
            ]
            sums = pa.record_batch(columns, schema=batch.schema)
            yield sums[:-1]
            pending = [sums[-1:]]
        yield from pending

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(aggregate_partition, df.schema)
    )


def mean_vectors(bags: DataFrame, vectors: DataFrame) -> DataFrame:
    """Replace each row's word ``counts`` with a ``known_words`` count and the mean ``vector`` of those words.

    Out-of-vocabulary words are ignored, and rows with no in-vocabulary words are dropped.
    """

    def average_batches(
        batches: Iterable[pa.RecordBatch], entries: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        entries = entries.sort_by("word")
        words = to_contiguous_array(entries["word"])
        matrix = to_matrix(entries["vector"], np.float32)
        for batch in batches:
            vector_indices = lookup_indices(batch["counts"].keys, words)
            for chunk in split_by_size(
                np.diff(batch["counts"].offsets), _WORDS_PER_BATCH
            ):
                yield _average_batch_vectors(batch[chunk], vector_indices, matrix)

    schema = StructType(
        [
            *bags.drop("counts").schema,
            *StructType.fromDDL("known_words int, vector array<double>"),
        ]
    )
    return map_with_entries(
        bags,
        F.map_keys("counts"),
        vectors.select("word", "vector"),
        average_batches,
        schema,
    )


def _average_batch_vectors(
    bags: pa.RecordBatch, vector_indices: np.ndarray, matrix: np.ndarray
) -> pa.RecordBatch:
    """Compute each bag's in-vocabulary token count and mean vector, dropping bags with no such tokens.

    ``vector_indices`` maps each word to its row in ``matrix`` and is negative for out-of-vocabulary words.
    """
    offsets = bags["counts"].offsets.to_numpy()
    entry_slice = slice(offsets[0], offsets[-1])
    matrix_rows = vector_indices[entry_slice]
    counts = bags["counts"].items[entry_slice].to_numpy()
    bag_indices = np.repeat(np.arange(len(bags)), np.diff(offsets))
    # Sum in word order so that identical texts produce bit-identical vectors.
    known = np.flatnonzero(matrix_rows >= 0)
    known = known[np.argsort(encode_pair_keys(bag_indices[known], matrix_rows[known]))]
    rows, starts = np.unique(bag_indices[known], return_index=True)
    totals = np.add.reduceat(counts[known], starts, dtype=np.int32)
    sums = np.add.reduceat(matrix[matrix_rows[known]] * counts[known, None], starts)
    return (
        bags.drop_columns("counts")
        .take(rows)
        .append_column("known_words", pa.array(totals))
        .append_column("vector", from_matrix(sums / totals[:, None]))
    )
