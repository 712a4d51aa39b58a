"""Evaluate and compare word embedding models.

The sum of a word's cosine similarities to all other words is the dot product of its unit vector with the
sum of theirs, so pairwise means can be computed in two passes without a cross join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.cosine import normalize_rows
from topicloom.operators.clusters import normalize_vectors
from topicloom.operators.neighbors import ExactSearch
from topicloom.runtime import materialize


def summarize_model(vectors: DataFrame) -> tuple[int, float | None]:
    """Return the vocabulary size and mean pairwise cosine similarity (``None`` for fewer than two words)."""
    num_words, (num_nonzero, total) = vectors.count(), _sum_unit_vectors(vectors)
    return num_words, (
        float(total @ total - num_nonzero) / (num_words * (num_words - 1))
        if num_words > 1
        else None
    )


def compare_neighbors(old: DataFrame, new: DataFrame, k: int) -> DataFrame:
    """Compare the ``k`` nearest neighbors of each ``word`` across two models, within their shared vocabulary.

    ``kept`` counts the neighbors common to both models. ``occurrences`` and ``mean_cosine`` (to the
    other shared words) come from the ``new`` model.
    """
    shared_vocab = materialize(
        new.join(old.selectExpr("word", "vector AS old_vector"), "word")
    )

    def build_neighbor_lists(vector_col: str, output_col: str) -> DataFrame:
        edges = ExactSearch(
            shared_vocab.selectExpr("word", f"{vector_col} AS vector")
        ).nearest_to_all(k)
        ranked_neighbors = F.expr("array_sort(collect_list(struct(rank, dst))).dst")
        return edges.groupBy(F.col("src").alias("word")).agg(
            ranked_neighbors.alias(output_col)
        )

    return (
        shared_vocab.select(
            "word", "occurrences", _mean_cosine(shared_vocab).alias("mean_cosine")
        )
        .join(build_neighbor_lists("old_vector", "before"), "word", "left")
        .join(build_neighbor_lists("vector", "after"), "word", "left")
        .selectExpr(
            "word",
            "occurrences",
            "coalesce(before, array()) AS old_neighbors",
            "coalesce(after, array()) AS new_neighbors",
            "size(array_intersect(old_neighbors, new_neighbors)) AS kept",
            "mean_cosine",
        )
    )


def _mean_cosine(vectors: DataFrame) -> Column:
    num_other_words, (_, total) = vectors.count() - 1, _sum_unit_vectors(vectors)
    if num_other_words < 1:
        return F.lit(None).cast("double")

    @F.arrow_udf("double")
    def mean_cosine(values: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(values)
        return pa.array(
            (unit_vectors * (total - unit_vectors)).sum(axis=1) / num_other_words
        )

    return mean_cosine("vector")


def _sum_unit_vectors(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of nonzero vectors and their sum after L2 normalization."""
    total = vector_to_array(Summarizer.sum(array_to_vector("vector")))
    # Grouping returns no rows for empty input, where a global aggregate could not infer the vector size.
    row = (
        normalize_vectors(vectors)
        .groupBy(F.size("vector"))
        .agg(F.count("*"), total)
        .first()
    )
    return (row[1], np.array(row[2])) if row else (0, np.zeros(1))
