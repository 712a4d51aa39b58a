"""Exact nearest-neighbor search over word vectors by cosine similarity.

Words are ranked by similarity rounded to six decimals, with ties broken by word in ascending order.
Similarity with a zero vector is 0.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.functions.cosine import (
    NearestNeighborAccumulator,
    WordBlock,
    nearest_in_block,
    nearest_to_members,
    pairs_in_block,
    word_block,
)
from topicloom.operators.cells import Cells
from topicloom.operators.ranking import order_by_score, top_per_group
from topicloom.operators.sweep import CellBlockIndex, BlockQueries
from topicloom.runtime import (
    fits_broadcast,
    lasting_results,
    materialize_lookup_table,
    materialize,
    get_parallelism,
    repartition_and_materialize_if_small,
    store,
)

Comparison = Callable[[pa.RecordBatch, WordBlock], Iterator[pa.RecordBatch]]

_PAIR_COLUMNS = "dst string, similarity double"
_NEAREST_COLUMNS = f"{_PAIR_COLUMNS}, rank int, k int"
_LINK = ["src", "dst", "rank", "similarity"]
# A neighbor list of this length uses about as much memory as the query itself.
_WORDS_PER_QUERY = 32


class TileSize(NamedTuple):
    """Approximate number of queries and words that one task compares at a time."""

    queries: int = 16_384
    words: int = 32_768


class NeighborSearch(ABC):
    """Base class for nearest-neighbor search over a model, a DataFrame of ``word`` and ``vector``."""

    def __init__(self, vectors: DataFrame):
        self.vectors = vectors.select("word", "vector")

    @abstractmethod
    def nearest(self, queries: DataFrame) -> DataFrame:
        """Return each query's nearest neighbors as rows of ``src``, ``dst``, ``rank`` and ``similarity``.

        Each query has a unique ``src``, a ``vector``, a neighbor count ``k`` and an array of
        ``excluded`` words.
        """

    def nearest_words(self, words: DataFrame, k: int | str) -> DataFrame:
        """Return the ``k`` nearest neighbors of each distinct model word in ``word``, excluding the word itself.

        ``k`` is an integer or a column name. For a column, the maximum value per word is used.
        """
        return self.nearest(
            _build_word_queries(
                self.vectors.join(
                    materialize_lookup_table(_max_k_per_word(words, k)), "word"
                )
            )
        )

    def nearest_to_all(self, k: int) -> DataFrame:
        """Return the ``k`` nearest neighbors of every model word, excluding the word itself."""
        return self.nearest(_build_word_queries(self.vectors.withColumn("k", F.lit(k))))


class ExactSearch(NeighborSearch):
    """Exact search that scores by matrix multiplication within tasks and emits only the selected pairs.

    The model is broadcast if it fits the broadcast limit. Otherwise the queries are broadcast if they
    fit, which avoids shuffling the model. If both are large, the model is clustered into cells of similar
    words, and each query is compared only with cells that could contain one of its neighbors. That may
    be every cell, so cells are sent to the queries to avoid shuffling each query once per cell.

    If ``rounded`` is false, words are ranked by unrounded similarity, so it never increases with rank.
    """

    def __init__(
        self, vectors: DataFrame, tile: TileSize = TileSize(), rounded: bool = True
    ):
        super().__init__(vectors)
        self._tile, self._rounded = tile, rounded
        self._block = self._cells = None
        if fits_broadcast(
            self.vectors.selectExpr("word", "CAST(vector AS array<double>)")
        ):
            self._block = vectors.sparkSession.sparkContext.broadcast(
                word_block(self.vectors.toArrow())
            )

    def nearest(self, queries: DataFrame) -> DataFrame:
        if self._block is not None:
            compare = partial(nearest_in_block, rounded=self._rounded)
            return self._scan_queries(queries, compare, _NEAREST_COLUMNS).select(_LINK)
        load_sql = f"coalesce(sum(1L + k DIV {_WORDS_PER_QUERY}), 0)"
        large_k_count_sql = f"count_if(k > {_WORDS_PER_QUERY})"
        materialized = store(
            queries,
            count="count(*)",
            longest="coalesce(max(k), 1)",
            load=load_sql,
            long_lists=large_k_count_sql,
        )
        can_broadcast = (
            materialized.is_small
            and materialized.totals["long_lists"] <= self._tile.queries
        )
        count = materialized.totals["count"]
        num_groups = min(materialized.totals["load"] // self._tile.queries, count) + 1
        partial_lists = (
            self._scan_model(materialized.rows)
            if can_broadcast
            else self._visit_cells(materialized.rows, count, num_groups)
        )
        return _best_of(partial_lists, materialized.totals["longest"], self._rounded)

    def nearest_words(self, words: DataFrame, k: int | str) -> DataFrame:
        if self._block is None:
            return super().nearest_words(words, k)
        # Every task has the broadcast model, so no join is needed to look up the query vectors.
        queries = _max_k_per_word(words, k).withColumnRenamed("word", "src")
        compare = partial(nearest_to_members, rounded=self._rounded)
        return self._scan_queries(queries, compare, _NEAREST_COLUMNS).select(_LINK)

    def similar_pairs(self, threshold: float) -> DataFrame:
        """Return all pairs ``word_a`` < ``word_b`` with rounded similarity >= ``threshold``, excluding zero vectors."""
        compare = partial(pairs_in_block, threshold=threshold)
        if self._block is not None:
            queries = self.vectors.selectExpr(
                "word AS src", "vector", "true AS at_home"
            )
            pairs = self._scan_queries(queries, compare, _PAIR_COLUMNS)
        else:
            cells = self.cells()
            probes = (
                cells.words.toDF("src", "vector", "home")
                .withColumn(
                    "cell", F.explode(cells.within_reach(F.lit(float(threshold))))
                )
                .where("cell >= home")
                .selectExpr("src", "vector", "cell", "cell = home AS at_home")
            )
            pairs = _compare_in_tiles(
                probes, cells.words, compare, _PAIR_COLUMNS, self._tile
            )
        return pairs.toDF("word_a", "word_b", "similarity")

    def cells(self) -> Cells:
        """Return the model clustered into cells of about half a tile each, built lazily and cached."""
        if self._cells is None:
            with lasting_results():
                self._cells = Cells(self._dealt, 2 * self._size // self._tile.words + 1)
        return self._cells

    @cached_property
    def _size(self) -> int:
        return self.vectors.count()

    @cached_property
    def _dealt(self) -> DataFrame:
        with lasting_results():
            return repartition_and_materialize_if_small(self.vectors, "word")

    @cached_property
    def _sweep(self) -> CellBlockIndex:
        with lasting_results():
            return CellBlockIndex(self.cells().words, self._tile.words)

    def _visit_cells(
        self, queries: DataFrame, count: int, num_groups: int
    ) -> DataFrame:
        """Probe each query's closest cell, then any other cells that could contain closer neighbors."""
        cells = self.cells()
        rounded = self._rounded
        schema = _result_schema(queries, _NEAREST_COLUMNS)

        def accumulate_neighbors(
            probes: Iterable[BlockQueries],
        ) -> Iterator[pa.RecordBatch]:
            accumulators: dict[int, NearestNeighborAccumulator] = {}
            for probe in probes:
                if probe.party not in accumulators:
                    accumulators[probe.party] = NearestNeighborAccumulator(
                        probe.queries, rounded
                    )
                accumulators[probe.party].meet(probe.rows, probe.block)
            return (batch for acc in accumulators.values() for batch in acc.links())

        assigned_queries = queries.withColumn("cell", F.explode(cells.closest(0, 1)))
        # Tiling shuffles the whole model, which is only worthwhile with at least as many queries as words.
        if count >= self._size:
            compare = partial(nearest_in_block, rounded=rounded)
            initial_neighbors = materialize(
                _compare_in_tiles(
                    assigned_queries, cells.words, compare, _NEAREST_COLUMNS, self._tile
                )
            )
        else:
            initial_probes = assigned_queries.withColumns(
                {"least": F.lit(-1.0), "cells": F.array("cell")}
            )
            initial_neighbors = materialize(
                self._sweep.run(
                    initial_probes, num_groups, accumulate_neighbors, schema
                )
            )
        lower_bounds = (
            initial_neighbors.where("rank = k")
            .groupBy("src")
            .agg(F.max("similarity").alias("least"))
        )
        remaining_probes = (
            assigned_queries.join(materialize_lookup_table(lower_bounds), "src", "left")
            .withColumn("least", F.coalesce("least", F.lit(-1.0)))
            .withColumn(
                "cells",
                F.array_remove(cells.within_reach(F.col("least")), F.col("cell")),
            )
        )
        return initial_neighbors.union(
            self._sweep.run(remaining_probes, num_groups, accumulate_neighbors, schema)
        )

    def _scan_queries(
        self, queries: DataFrame, compare: Comparison, columns: str
    ) -> DataFrame:
        """Compare each batch of ``queries`` with the broadcast model."""
        broadcast_model = self._block

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from compare(batch, broadcast_model.value)

        # Queries are small but compute-heavy, so size-based partitioning would leave cores idle.
        repartitioned = queries.repartition(get_parallelism(queries.sparkSession))
        return repartitioned.mapInArrow(
            compare_batches, _result_schema(queries, columns)
        )

    def _scan_model(self, queries: DataFrame) -> DataFrame:
        """Broadcast the queries and compare them with each batch of the model.

        Results for small ``k`` are merged within each task, giving one neighbor list per query and task.
        Results for large ``k`` are emitted per batch to limit memory use.
        """
        spark = queries.sparkSession
        rounded = self._rounded
        query_table = queries.withColumn("least", F.lit(-1.0)).toArrow()
        is_small_k = query_table["k"].to_numpy() <= _WORDS_PER_QUERY
        broadcast_queries = spark.sparkContext.broadcast(
            [
                query_table.filter(mask).combine_chunks()
                for mask in (is_small_k, ~is_small_k)
            ]
        )
        batch_size = self._tile.queries

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            small_k_batches, large_k_batches = (
                table.to_batches(batch_size) for table in broadcast_queries.value
            )
            accumulators = [
                (NearestNeighborAccumulator(batch, rounded), np.arange(len(batch)))
                for batch in small_k_batches
                if len(batch)
            ]
            for block in map(word_block, batches):
                for acc, row_indices in accumulators:
                    acc.meet(row_indices, block)
                for query_batch in large_k_batches:
                    yield from nearest_in_block(query_batch, block, rounded)
            for acc, _ in accumulators:
                yield from acc.links()

        # Cap the task count so the number of partial results per query does not grow with the model.
        coalesced_model = self._dealt.coalesce(2 * get_parallelism(spark))
        return coalesced_model.mapInArrow(
            compare_batches, _result_schema(queries, _NEAREST_COLUMNS)
        )


class PrecomputedSearch(NeighborSearch):
    """Looks up neighbors with a join against precomputed ``nearest_to_all`` output for the same model.

    Falls back to exact search for arbitrary vectors or when ``k`` exceeds the precomputed list size.
    """

    def __init__(self, vectors: DataFrame, neighbors: DataFrame):
        super().__init__(vectors)
        self._neighbors = neighbors.select(_LINK)
        self._list_size = neighbors.selectExpr("coalesce(max(rank), 0)").collect()[0][0]

    def nearest(self, queries: DataFrame) -> DataFrame:
        return ExactSearch(self.vectors).nearest(queries)

    def nearest_words(self, words: DataFrame, k: int | str) -> DataFrame:
        requested = store(_max_k_per_word(words, k), longest="coalesce(max(k), 0)")
        is_precomputed = F.col("k") <= self._list_size
        join_condition = F.expr("src = word AND rank <= k")
        neighbors = self._neighbors.join(
            requested.for_join().where(is_precomputed), join_condition, "left_semi"
        )
        if requested.totals["longest"] <= self._list_size:
            return neighbors
        return neighbors.union(
            super().nearest_words(requested.rows.where(~is_precomputed), "k")
        )


def nearest_within_cells(
    queries: DataFrame, words: DataFrame, longest: int, tile: TileSize = TileSize()
) -> DataFrame:
    """Find each query's nearest neighbors among ``words`` in the same ``cell``; a query may have several cells.

    Cell IDs are integers, with at most a few thousand cells. No query's ``k`` may exceed ``longest``.
    Both inputs are read twice, so they should be materialized.
    """
    return _best_of(
        _compare_in_tiles(queries, words, nearest_in_block, _NEAREST_COLUMNS, tile),
        longest,
    )


def _compare_in_tiles(
    queries: DataFrame,
    words: DataFrame,
    compare: Comparison,
    columns: str,
    tile: TileSize,
) -> DataFrame:
    """Compare queries and words per cell, splitting each cell into a grid of bounded tiles to handle skew."""
    cell_members = queries.selectExpr("cell", "true AS is_query").union(
        words.selectExpr("cell", "false AS is_query")
    )
    grids = cell_members.groupBy("cell").agg(
        F.expr(f"ceil(count_if(is_query) / {tile.queries}) AS height"),
        F.expr(f"ceil(count_if(NOT is_query) / {tile.words}) AS width"),
    )
    multi_tile_grids = grids.where("height * width > 1").collect()
    height = _cell_lookup_sql({grid.cell: grid.height for grid in multi_tile_grids})
    width = _cell_lookup_sql({grid.cell: grid.width for grid in multi_tile_grids})

    # Replicate each query across one grid row and each word across one grid column. Tiles get consecutive
    # IDs and are assigned to partitions round-robin, since hash partitioning would spread them unevenly.
    tile_id_sql = f"cell + tile_row * {width} + tile_column"
    query_tiles = queries.selectExpr(
        "*",
        f"pmod(hash(src), {height}) AS tile_row",
        f"explode(sequence(0, {width} - 1)) AS tile_column",
    ).selectExpr(*queries.columns, f"{tile_id_sql} AS tile")
    word_tiles = words.selectExpr(
        "*",
        f"explode(sequence(0, {height} - 1)) AS tile_row",
        f"pmod(hash(word), {width}) AS tile_column",
    ).selectExpr(
        "word",
        "vector AS word_vector",
        "cell AS word_cell",
        f"{tile_id_sql} AS word_tile",
    )

    def compare_tile(tile_queries: pa.Table, tile_words: pa.Table) -> pa.Table:
        if not len(tile_queries) or not len(tile_words):
            return pa.table({})
        block = word_block(tile_words.rename_columns({"word_vector": "vector"}))
        return pa.Table.from_batches(
            result
            for batch in tile_queries.to_batches()
            for result in compare(batch, block)
        )

    num_partitions = get_parallelism(queries.sparkSession)
    return (
        query_tiles.repartitionById(num_partitions, "tile")
        .groupBy("tile", "cell")
        .cogroup(
            word_tiles.repartitionById(num_partitions, "word_tile").groupBy(
                "word_tile", "word_cell"
            )
        )
        .applyInArrow(compare_tile, _result_schema(queries, columns))
    )


def _cell_lookup_sql(values_by_cell: dict[int, int]) -> str:
    """Build a SQL expression that maps the ``cell`` column to its value, defaulting to 1."""
    pairs = ", ".join(f"{cell}, {value}" for cell, value in values_by_cell.items())
    return f"coalesce(try_element_at(map({pairs}), cell), 1)" if pairs else "1"


def _best_of(partial_lists: DataFrame, longest: int, rounded: bool = True) -> DataFrame:
    """Merge partial neighbor lists into the top ``k`` per query; ``k`` must not exceed ``longest``."""
    order = (
        order_by_score("similarity", "dst")
        if rounded
        else [F.desc("similarity"), F.col("dst")]
    )
    merged = top_per_group(partial_lists, ["src"], order, longest)
    return merged.where("rank <= k").select(_LINK)


def _max_k_per_word(words: DataFrame, k: int | str) -> DataFrame:
    return words.groupBy("word").agg(
        F.max(F.col(k) if isinstance(k, str) else F.lit(k)).cast("int").alias("k")
    )


def _build_word_queries(words: DataFrame) -> DataFrame:
    return words.selectExpr("word AS src", "vector", "k", "array(word) AS excluded")


def _result_schema(queries: DataFrame, columns: str) -> StructType:
    return StructType([queries.schema["src"], *StructType.fromDDL(columns)])
