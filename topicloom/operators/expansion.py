"""Expand topics into a two-layer graph of related words.

Layer 1 links each seed topic to its nearest neighbors, and layer 2 links each distinct layer 1 neighbor
to its own nearest neighbors. A graph has the columns ``layer``, ``src``, ``dst``, ``rank`` and
``similarity``; an edge present in both layers appears twice.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from topicloom.operators.neighbors import NeighborSearch
from topicloom.operators.vocabulary import assign_word_indices
from topicloom.runtime import materialize_lookup_table, materialize, store

# Index assigned to out-of-vocabulary words.
MISSING_INDEX = -1


class LayerSizes(NamedTuple):
    """Number of nearest neighbors per source word in the first and second layers."""

    first: int = 10
    second: int = 5


def first_layer(seeds: DataFrame, search: NeighborSearch, k: int) -> DataFrame:
    """Return edges from each distinct in-vocabulary ``topic`` to its ``k`` nearest neighbors."""
    return search.nearest_words(seeds.selectExpr("topic AS word"), k)


def expand_graph(
    seeds: DataFrame, search: NeighborSearch, layers: LayerSizes = LayerSizes()
) -> DataFrame:
    """Build the two-layer graph for the distinct in-vocabulary values of ``topic``."""
    first_size, second_size = layers
    layer1 = materialize(first_layer(seeds, search, first_size))
    layer2 = search.nearest_words(layer1.selectExpr("dst AS word"), second_size)
    return _union_layers(layer1, layer2)


def expand_graph_per_scope(
    seeds: DataFrame, scope_col: str, search: NeighborSearch
) -> DataFrame:
    """Build one graph per value of ``scope_col``, sized by the ``first_layer`` and ``second_layer`` columns.

    A duplicate ``topic`` within a scope produces duplicate first-layer rows. Each word's neighbors are
    computed once per layer, regardless of how many graphs contain it.
    """
    layer1 = materialize(
        _join_neighbors(
            seeds.selectExpr(
                scope_col, "topic AS src", "first_layer AS k", "second_layer"
            ),
            search,
        )
    )
    layer2 = _join_neighbors(
        layer1.selectExpr(scope_col, "dst AS src", "second_layer AS k").distinct(),
        search,
    )
    return _union_layers(layer1, layer2, scope_col)


def with_word_indices(edges: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add ``src_idx`` and ``dst_idx``, the indices of each edge's endpoints in the sorted model vocabulary."""
    word_indices = assign_word_indices(vectors).for_join()
    return (
        edges.join(word_indices.toDF("src", "src_idx"), "src", "left")
        .join(word_indices.toDF("dst", "dst_idx"), "dst", "left")
        .fillna(MISSING_INDEX, ["src_idx", "dst_idx"])
    )


def _join_neighbors(sources: DataFrame, search: NeighborSearch) -> DataFrame:
    """Join each (``src``, ``k``) row with the ``k`` nearest neighbors of ``src``."""
    queries = store(sources.select("src", "k").distinct())
    neighbors = search.nearest_words(queries.rows.withColumnRenamed("src", "word"), "k")
    return sources.join(
        materialize_lookup_table(
            neighbors.join(queries.for_join(), "src").where("rank <= k")
        ),
        ["src", "k"],
    )


def _union_layers(layer1: DataFrame, layer2: DataFrame, *keys: str) -> DataFrame:
    columns = ["src", "dst", "rank", "similarity"]
    return layer1.selectExpr(*keys, "1 AS layer", *columns).union(
        layer2.selectExpr(*keys, "2 AS layer", *columns)
    )
