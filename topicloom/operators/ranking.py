"""Ranking and consecutive row numbering without shuffling a large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.runtime import MaterializedFrame, store

# monotonically_increasing_id stores the position within a partition in its low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def order_by_score(score_col: str, tiebreak_col: str) -> list[Column]:
    """Return a sort order: ``score_col`` rounded to six decimals descending, then ``tiebreak_col`` ascending."""
    return [F.expr(f"rint(`{score_col}` * 1e6)").desc(), F.col(tiebreak_col)]


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``limit`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= limit)


def top_overall(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows of the whole DataFrame, with a 1-based ``rank``."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> MaterializedFrame:
    """Materialize ``df`` and add ``index_col``, each row's 0-based index in the given sort order.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the per-partition
    row counts are collected to the driver, to compute each partition's starting offset.
    """
    materialized = store(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _partition",
            f"monotonically_increasing_id() & {_POSITION_MASK} AS _position",
        )
    )
    partition_sizes = dict(materialized.rows.groupBy("_partition").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition, 0)
            for partition in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    row_index = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_partition] + _position"
    )
    return replace(
        materialized,
        rows=materialized.rows.select(*df.columns, row_index.alias(index_col)),
    )
