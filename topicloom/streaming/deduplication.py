"""Deduplicate streaming rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_id(stream_df: DataFrame) -> DataFrame:
    """Keep the first row for each ``id`` in the stream, regardless of how late its duplicates arrive.

    Spark shuffles every duplicate to the task that holds the state for its id. Each Arrow batch is
    deduplicated first so that a hot key does not overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["id"].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        ["id"]
    )
