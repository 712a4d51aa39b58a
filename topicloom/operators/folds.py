"""K-fold cross-validation for count-based models.

A single pass produces an out-of-fold model for each fold, for evaluation without data leakage, and a
model trained on all examples under ``UNSEEN_FOLD``, for scoring new data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 4
UNSEEN_FOLD = -1


def assign_fold(content: Column | str) -> Column:
    """Assign a ``fold`` by content hash, so duplicate texts cannot leak between training and evaluation."""
    return F.pmod(F.xxhash64(content), F.lit(NUM_FOLDS)).cast("int").alias("fold")


def sum_out_of_fold(
    examples: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """For each ``fold``, including ``UNSEEN_FOLD``, sum ``value_cols`` by ``keys`` over all other folds."""
    sums = [F.sum(name).alias(name) for name in value_cols]
    return (
        examples.groupBy("fold", *keys)
        .agg(*sums)
        .selectExpr(
            f"explode(array_remove(sequence({UNSEEN_FOLD}, {NUM_FOLDS - 1}), fold)) AS fold",
            *keys,
            *value_cols,
        )
        .groupBy("fold", *keys)
        .agg(*sums)
    )
