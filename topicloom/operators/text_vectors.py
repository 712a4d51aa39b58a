"""Text embeddings and similarity search based on mean-pooled word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicloom.operators.neighbors import NeighborSearch, TileSize, nearest_within_cells
from topicloom.operators.segmenter import Segmenter
from topicloom.operators.vector_sums import mean_vectors
from topicloom.runtime import materialize


def compute_text_vectors(word_counts: DataFrame, vectors: DataFrame) -> DataFrame:
    """Replace word ``counts`` with the ``words`` and ``known_words`` totals and the mean ``vector``."""
    with_totals = word_counts.selectExpr(
        "*",
        "aggregate(map_values(counts), 0, (total, count) -> total + count) AS words",
    )
    return mean_vectors(with_totals, vectors)


def nearest_topics(
    word_counts: DataFrame,
    topics: DataFrame,
    vectors: DataFrame,
    tile_size: TileSize = TileSize(),
) -> DataFrame:
    """For each text (``id``, ``day``, ``counts``), find the most similar topic from the same ``day``."""
    queries = mean_vectors(word_counts, vectors).selectExpr(
        "unix_date(day) AS cell",
        "struct(id, day) AS src",
        "vector",
        "1 AS k",
        "CAST(array() AS array<string>) AS excluded",
    )
    topic_vectors = topics.selectExpr("unix_date(day) AS cell", "topic AS word").join(
        vectors, "word"
    )
    neighbors = nearest_within_cells(
        materialize(queries), materialize(topic_vectors), 1, tile_size
    )
    return neighbors.selectExpr("src.*", "dst AS topic", "similarity")


def phrase_neighbors(
    topics: DataFrame, search: NeighborSearch, top_k: int
) -> DataFrame:
    """For each distinct ``topic``, find the ``top_k`` words nearest to the mean vector of its in-vocabulary words.

    The topic's constituent words are found by longest match and excluded from the results.
    """
    word_counts = Segmenter(search.vectors.select("word")).word_counts(
        topics.selectExpr("topic AS src", "topic AS text")
    )
    phrase_vectors = mean_vectors(
        word_counts.selectExpr("*", "map_keys(counts) AS excluded"), search.vectors
    )
    neighbors = search.nearest(
        phrase_vectors.selectExpr("src", "vector", f"{top_k} AS k", "excluded")
    )
    return neighbors.toDF("topic", "word", "rank", "similarity")
