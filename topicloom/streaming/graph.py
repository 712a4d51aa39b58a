"""Build a single word graph incrementally from a stream of topic mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicloom.operators.expansion import LayerSizes
from topicloom.operators.neighbors import NeighborSearch
from topicloom.operators.topics import get_valid_mentions
from topicloom.runtime import materialize
from topicloom.sources.batch_tables import KeyedTable
from topicloom.streaming.runner import batch_writer


def edges_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the edges table, which records the first and last day each edge appears in a daily graph."""
    schema = "layer int, src string, dst string, first_day date, last_day date"
    return KeyedTable(spark, f"{base_dir}/edges", schema, ["layer", "src", "dst"])


def upsert_graph_edges(
    mentions_df: DataFrame,
    search: NeighborSearch,
    layer_sizes: LayerSizes,
    edges: KeyedTable,
) -> DataStreamWriter:
    """Upsert the edges that a stream of topic mentions adds or whose date range it extends.

    Min and max are unaffected by duplicates and ordering, so the query is stateless. The nearest-neighbor
    search runs only when a word first becomes a source node.
    """

    def get_changed_edges(layer: int, sources_df: DataFrame) -> DataFrame:
        date_ranges_df = materialize(
            sources_df.groupBy("src").agg(
                F.min("since").alias("since"), F.max("until").alias("until")
            )
        )
        existing_df = edges.read(
            matching=date_ranges_df.select(F.lit(layer).alias("layer"), "src")
        )
        new_words_df = date_ranges_df.join(
            existing_df, "src", "left_anti"
        ).withColumnRenamed("src", "word")
        new_edges_df = search.nearest_words(
            new_words_df, layer_sizes[layer - 1]
        ).select(F.lit(layer).alias("layer"), "src", "dst")
        return (
            existing_df.unionByName(new_edges_df, allowMissingColumns=True)
            .join(date_ranges_df, "src")
            .where("first_day IS NULL OR since < first_day OR until > last_day")
            .withColumns(
                {
                    "first_day": F.least("first_day", "since"),
                    "last_day": F.greatest("last_day", "until"),
                }
            )
            .drop("since", "until")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not edges.has(batch_id):
            layer1_df = materialize(
                get_changed_edges(
                    1,
                    batch_df.selectExpr("topic AS src", "day AS since", "day AS until"),
                )
            )
            layer2_df = get_changed_edges(
                2,
                layer1_df.selectExpr(
                    "dst AS src", "first_day AS since", "last_day AS until"
                ),
            )
            edges.upsert(batch_id, layer1_df.union(layer2_df))

    return batch_writer(
        get_valid_mentions(mentions_df).select("topic", "day"), write_batch
    )
