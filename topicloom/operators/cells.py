"""Partition word vectors into cells of similar words so that nearest-neighbor search can prune distant cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.batches import to_list_array, from_matrix, sizes_to_offsets
from topicloom.functions.cosine import normalize_rows
from topicloom.operators.clusters import nearest_centroid, approximate_centroids
from topicloom.runtime import materialize

_ITERATIONS = 2
# Allows for cosines being rounded to six decimals, and for rounding error in angles near zero.
_TOLERANCE = 2e-6


class Cells:
    """An index of about ``count`` k-means cells, fitted on all words. ``words`` holds each word with its ``cell``.

    ``vectors`` is scanned several times without repartitioning; see ``repartition_and_materialize_if_small``.
    """

    def __init__(self, vectors: DataFrame, count: int):
        centroids = approximate_centroids(vectors, count, _ITERATIONS)

        @F.arrow_udf("double")
        def centroid_similarity(values: pa.Array, cell_ids: pa.Array) -> pa.Array:
            assigned_centroids = (
                centroids[cell_ids.to_numpy()] if len(centroids) else 0.0
            )
            return pa.array((normalize_rows(values) * assigned_centroids).sum(axis=1))

        self.words = materialize(
            vectors.withColumn("cell", nearest_centroid(centroids))
        )
        cell_stats = self.words.select(
            "cell", centroid_similarity("vector", "cell").alias("closeness")
        ).groupBy("cell")
        cell_stats = (
            cell_stats.agg(F.min("closeness").alias("closeness"))
            .toArrow()
            .sort_by("cell")
        )
        self._numbers = cell_stats["cell"].to_numpy()
        self._radii = np.arccos(cell_stats["closeness"].to_numpy().clip(-1, 1))
        self._centres = centroids[self._numbers] if len(centroids) else centroids

    def __len__(self) -> int:
        return len(self._numbers)

    def closest(self, start: int, stop: int) -> Column:
        """Return the cell ids ranked ``start`` to ``stop`` (exclusive) by centroid similarity to the ``vector`` column."""
        cell_ids, centroids = self._numbers, self._centres
        if len(self) <= 1:
            return F.lit(cell_ids[start:stop].tolist()).cast("array<int>")

        @F.arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            order = np.argsort(
                -normalize_rows(vectors) @ centroids.T, axis=1, kind="stable"
            )
            return from_matrix(cell_ids[order[:, start:stop]])

        return find_nearest_cells("vector")

    def within_reach(self, min_similarity: Column) -> Column:
        """Return the cells that may contain a word whose cosine similarity to ``vector`` is at least ``min_similarity``.

        The angle to a cell's centroid minus the cell's radius is a lower bound on the angle to any word in it.
        """
        cell_ids = self._numbers
        centroids = self._centres
        radii = self._radii
        if len(self) <= 1:
            return self.closest(0, 1)

        @F.arrow_udf("array<int>")
        def find_candidate_cells(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            min_angles = np.maximum(
                np.arccos((normalize_rows(vectors) @ centroids.T).clip(-1, 1)) - radii,
                0,
            )
            is_candidate = (
                np.cos(min_angles) >= thresholds.to_numpy()[:, None] - _TOLERANCE
            )
            return to_list_array(
                sizes_to_offsets(is_candidate.sum(axis=1)),
                cell_ids[np.nonzero(is_candidate)[1]],
            )

        return find_candidate_cells("vector", min_similarity)
