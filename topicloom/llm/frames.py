"""DataFrame helpers that let operators run text kernels and add the results to their input rows.

Operators preserve all input columns. An input column with the same name as an output column is overwritten, and no
other names can collide. Per-document results are joined back on ``doc_id`` and ``version``, a hash of the text,
so rows with the same id but different text never receive each other's results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.batches import split_by_size
from topicloom.llm.kernels.arrays import byte_sizes
from topicloom.runtime import MaterializedFrame

# Approximate bytes of text per kernel call. This bounds memory use and keeps the kernel's arrays in the CPU cache.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, so that slices of very short texts also stay small.
_ROW_BYTES = 256


def slice_texts(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Split ``texts`` into consecutive slices of about ``target_bytes`` each. Individual texts are never split."""
    return split_by_size(byte_sizes(texts) + _ROW_BYTES, target_bytes)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], target_bytes):
            yield batch[row_slice]


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    text_col: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF over slices of ``text_col`` and ``extra_cols``."""

    def run_kernel(*columns):
        return pa.concat_arrays(
            [
                kernel(*(column[row_slice] for column in columns))
                for row_slice in slice_texts(columns[0])
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    return F.arrow_udf(run_kernel, return_type).asNondeterministic()(
        text_col, *extra_cols
    )


def select_valid_documents(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``text`` for documents with a non-null id and text."""
    valid_df = documents.where("doc_id IS NOT NULL AND text IS NOT NULL")
    return valid_df.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    temp_col = unique_column_name(df, "result")
    staged = df.withColumn(temp_col, struct_col)
    return staged.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in staged.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_results(
    documents: DataFrame,
    results: MaterializedFrame,
    build_struct: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``results`` to ``documents`` and add the fields of the struct returned by ``build_struct``.

    ``build_struct`` receives the matching result row as a struct column, which is null for unmatched documents.
    """
    version_col = unique_column_name(documents, "version")
    match_col = unique_column_name(documents, "found")
    join_condition = F.col("doc_id").eqNullSafe(F.col(match_col)["doc_id"]) & (
        F.col(version_col) == F.col(match_col)["version"]
    )
    joined = documents.withColumn(version_col, F.xxhash64("text")).join(
        results.for_join().select(F.struct("*").alias(match_col)),
        join_condition,
        "left",
    )
    return with_struct_fields(joined, build_struct(F.col(match_col))).drop(
        version_col, match_col
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
