"""Jobs that import and export graphs and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.dates import DEFAULT_DAY, Day
from topicloom.operators.expansion import LayerSizes, expand_graph, with_word_indices
from topicloom.operators.topics import known_topics, count_topics_for_day
from topicloom.runtime import materialize, resolve_output_dir
from topicloom.sources import graph_files
from topicloom.sources.inputs import Inputs, Source
from topicloom.sources.models import load_model, save_model
from topicloom.sources.sinks import write_table

# Name of the output directory for the daily edge list.
EDGE_LIST_NAME = "result.csv"


def build_indexed_edges(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    layers: LayerSizes = LayerSizes(),
) -> DataFrame:
    """Return a day's graph in the edge list schema. An edge present in both layers appears twice."""
    inputs = Inputs(spark, source)
    graph_df = expand_graph(
        count_topics_for_day(inputs.mentions(), day), inputs.search(), layers
    )
    return with_word_indices(graph_df, inputs.vectors()).select(
        graph_files.EDGE_COLUMNS
    )


def edge_list_export(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    layers: LayerSizes = LayerSizes(),
    single_file: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Export a day's graph as CSV to ``result.csv``, overwriting any previous export, and read it back."""
    path = f"{resolve_output_dir(spark, output)}/{EDGE_LIST_NAME}"
    graph_files.write_edge_list(
        build_indexed_edges(spark, source, day=day, layers=layers), path, single_file
    )
    return graph_files.read_edge_list(spark, path)


def topic_list_export(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    single_file: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Publish a day's topics that the model knows, weighted by mentions, as text in ``result.csvtopic``."""
    inputs = Inputs(spark, source)
    seeds_df = known_topics(
        count_topics_for_day(inputs.mentions(), day), inputs.vectors()
    )
    weighted_df = materialize(
        seeds_df.selectExpr("topic", "double(mentions) AS weight")
    )
    path = graph_files.topic_list_path(
        f"{resolve_output_dir(spark, output)}/{EDGE_LIST_NAME}"
    )
    graph_files.write_topic_list(weighted_df, path, single_file)
    return graph_files.format_topic_lines(weighted_df)


def import_edge_list(
    spark: SparkSession, path: str, *, output: str | None = None
) -> DataFrame:
    """Parse the legacy unquoted edge list files at ``path`` into typed rows.

    Lines with exactly one valid parse are written to ``edges``, the rest to ``quarantine``. Returns their union.
    """
    output_dir = resolve_output_dir(spark, output)
    parsed_df = materialize(
        graph_files.parse_unquoted_edges(spark.read.text(path).toDF("line"))
    )
    edges_df = write_table(parsed_df.where("readings = 1"), f"{output_dir}/edges")
    return edges_df.union(
        write_table(parsed_df.where("readings != 1"), f"{output_dir}/quarantine")
    )


def model_save_load(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Save the source's vectors to ``model`` in the output directory, overwriting it, and load them back."""
    path = f"{resolve_output_dir(spark, output)}/model"
    save_model(Inputs(spark, source).vectors(), path)
    return load_model(spark, path)
