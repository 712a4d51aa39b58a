"""Cluster words by the cosine similarity of their vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.batches import from_matrix
from topicloom.functions.cosine import normalize_rows
from topicloom.runtime import materialize, repartition_if_small, store

IS_NONZERO_VECTOR = "array_max(vector) > 0 OR array_min(vector) < 0"


def cluster_words(
    vectors: DataFrame, num_clusters: int = 20, iterations: int = 20
) -> tuple[DataFrame, DataFrame]:
    """Return words with their ``cluster`` and ``similarity`` to its centroid, and clusters with their ``centre``.

    A centroid is the mean of its members' unit vectors. Words with a zero vector get a null cluster.
    """
    unit_vectors = materialize(normalize_vectors(repartition_if_small(vectors, "word")))
    cluster = nearest_centroid(_fit_k_means(unit_vectors, num_clusters, iterations))
    assignments = materialize(unit_vectors.withColumn("cluster", cluster))
    centroids = store(
        assignments.groupBy("cluster").agg(
            F.count("*").alias("words"), _mean_vector().alias("centre")
        )
    )
    centroids_with_norm = centroids.for_join().withColumn(
        "norm", F.expr(f"sqrt({_dot_product('centre', 'centre')})")
    )
    words = assignments.join(centroids_with_norm, "cluster").selectExpr(
        "word",
        "cluster",
        f"if(norm = 0, 0D, {_dot_product('vector', 'centre')} / norm) AS similarity",
    )
    zero_vector_words = vectors.where(f"NOT ({IS_NONZERO_VECTOR})").select("word")
    return (
        words.unionByName(zero_vector_words, allowMissingColumns=True),
        centroids.rows,
    )


def approximate_centroids(
    vectors: DataFrame, num_clusters: int, iterations: int
) -> np.ndarray:
    """Return up to ``num_clusters`` unit-length centroids, seeded from arbitrary words and refined by k-means.

    For hundreds of centroids this is much faster than Spark ML, which runs one task per centroid per iteration.
    Each iteration rescans ``vectors`` without repartitioning, so it should be materialized and well partitioned.
    """
    unit_vectors = normalize_vectors(vectors)
    centroids = normalize_rows(
        unit_vectors.orderBy(F.xxhash64("word")).limit(num_clusters).toArrow()["vector"]
    )
    for _ in range(iterations):
        assignments = unit_vectors.withColumn("cell", nearest_centroid(centroids))
        means = (
            assignments.groupBy("cell").agg(_mean_vector().alias("centre")).toArrow()
        )
        centroids = normalize_rows(means.sort_by("cell")["centre"])
    return centroids


def nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to the ``vector`` column."""
    if not len(centroids):
        return F.lit(0)

    @F.arrow_udf("int")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        return pa.array(
            (normalize_rows(vectors) @ centroids.T).argmax(axis=1), pa.int32()
        )

    return find_nearest("vector")


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Drop words with a zero ``vector`` and scale the remaining vectors to unit length."""
    normalize_udf = F.arrow_udf(
        lambda values: from_matrix(normalize_rows(values)), "array<double>"
    )
    return vectors.where(IS_NONZERO_VECTOR).select(
        "word", normalize_udf("vector").alias("vector")
    )


def _fit_k_means(
    unit_vectors: DataFrame, num_clusters: int, iterations: int
) -> np.ndarray:
    sample_vector = unit_vectors.limit(1).toArrow()["vector"]
    if num_clusters == 1 or not len(sample_vector):
        return normalize_rows(sample_vector)
    k_means = KMeans(
        k=num_clusters, maxIter=iterations, distanceMeasure="cosine", seed=1
    )
    return np.array(
        k_means.fit(
            unit_vectors.select(array_to_vector("vector").alias("features"))
        ).clusterCenters()
    )


def _mean_vector() -> Column:
    return vector_to_array(Summarizer.mean(array_to_vector("vector")))


def _dot_product(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, value) -> total + value)"
