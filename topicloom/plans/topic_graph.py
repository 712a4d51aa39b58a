"""Topic graph jobs: daily, with model training, for manually specified topics, and backfill."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.dates import DEFAULT_DAY, Day, resolve_day
from topicloom.operators.approximate import ApproximateSearch
from topicloom.operators.corpus import id_in_range
from topicloom.operators.expansion import (
    LayerSizes,
    expand_graph,
    expand_graph_per_scope,
    with_word_indices,
)
from topicloom.operators.neighbors import ExactSearch
from topicloom.operators.requests import explode_topic_list, validate_requests
from topicloom.operators.topics import (
    flag_known,
    known_topics,
    count_topics_for_day,
    count_topics_per_day,
    unknown_topics,
)
from topicloom.plans.training import train_on_articles
from topicloom.runtime import materialize, resolve_output_dir
from topicloom.settings import Settings
from topicloom.sources.batch_tables import KeyedTable
from topicloom.sources.graph_files import (
    topic_list_path,
    write_edge_list,
    write_topic_list,
)
from topicloom.sources.inputs import Inputs, Source, as_locations
from topicloom.sources.models import save_model
from topicloom.sources.sinks import replace_partitions, write_table

_log = logging.getLogger(__name__)

_EDGE_COLUMNS = ["layer", "src_idx", "src", "rank", "dst_idx", "dst", "similarity"]
_BACKFILL_TABLES = {
    "edges": "day date, layer int, src string, dst string, rank int, similarity double",
    "seeds": "day date, topic string, mentions bigint",
}


def run_job(spark: SparkSession, settings: Settings) -> DataFrame:
    """Load or train the model, expand the topics, write the edges and topics, and return the edges.

    Edges are written to ``result_path`` and weighted topics to the same path suffixed with ``topic``.
    Manually specified topics that are out of vocabulary go to the path suffixed with ``missing``. A
    rerun overwrites all outputs.
    """
    inputs = Inputs(spark, settings.locations)
    if settings.train:
        id_filter = id_in_range(settings.lowest_article_id, settings.highest_article_id)
        save_model(
            train_on_articles(inputs, settings.segment_mode, id_filter),
            settings.locations.model,
        )
    vectors_df = inputs.vectors()

    if settings.approximate:
        search = ApproximateSearch(vectors_df)
    else:
        # A newly trained model has no precomputed neighbors, and no identical vectors that need rounding to break ties.
        search = (
            ExactSearch(vectors_df, rounded=False)
            if settings.train
            else inputs.search()
        )
    layers = LayerSizes(settings.first_layer, settings.second_layer)
    if settings.topics is None:
        daily_topics_df = known_topics(
            count_topics_for_day(inputs.mentions(), settings.day), vectors_df
        )
        seeds_df = materialize(
            daily_topics_df.selectExpr("topic", "double(mentions) AS weight")
        )
        graph_df = expand_graph(seeds_df, search, layers)
    else:
        manual_topics_df = explode_topic_list(
            spark.range(1, numPartitions=1).withColumn(
                "input_topic", F.lit(settings.topics)
            )
        )
        seeds_df = manual_topics_df.select("topic", "weight")
        write_table(unknown_topics(seeds_df, vectors_df), settings.missing_path)
        graph_df = expand_graph_per_scope(
            _with_layer_sizes(manual_topics_df, layers), "id", search
        )

    edges_df = with_word_indices(graph_df, vectors_df).select(_EDGE_COLUMNS)
    if settings.output_format == "parquet":
        write_table(seeds_df, topic_list_path(settings.result_path))
        return write_table(edges_df, settings.result_path)
    edges_df = materialize(edges_df)
    write_topic_list(
        seeds_df, topic_list_path(settings.result_path), settings.single_file
    )
    write_edge_list(edges_df, settings.result_path, settings.single_file)
    return edges_df


def topic_graph_daily(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    layers: LayerSizes = LayerSizes(),
    output: str | None = None,
) -> DataFrame:
    """Expand one day's topics with the stored model; writes ``edges`` and ``edgestopic``."""
    settings = Settings(
        as_locations(source), f"{resolve_output_dir(spark, output)}/edges", day, *layers
    )
    return run_job(spark, settings).drop("rank", "similarity")


def topic_graph_with_training(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    layers: LayerSizes = LayerSizes(),
    output: str | None = None,
) -> DataFrame:
    """Train a model on the articles and expand one day's topics with it; also writes the ``model``."""
    output_dir = resolve_output_dir(spark, output)
    locations = replace(as_locations(source), model=f"{output_dir}/model")
    return run_job(
        spark, Settings(locations, f"{output_dir}/edges", day, *layers, train=True)
    )


def topic_graph_approx(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    layers: LayerSizes = LayerSizes(),
) -> DataFrame:
    """Build a day's graph with approximate nearest neighbor search, trading recall for speed on very large models."""
    inputs = Inputs(spark, source)
    graph_df = expand_graph(
        count_topics_for_day(inputs.mentions(), day),
        ApproximateSearch(inputs.vectors()),
        layers,
    )
    return graph_df.select("layer", "src", "rank", "dst", "similarity")


def topic_graph_manual(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Expand each request's manually specified topics using that request's layer sizes.

    Writes ``edges``, weighted ``topics``, out-of-vocabulary ``missing_topics``, and
    ``rejected_requests`` with the rejection reason. A rerun overwrites them.
    """
    output_dir = resolve_output_dir(spark, output)
    inputs = Inputs(spark, source)
    vectors_df = inputs.vectors()
    valid_df, rejected_df = validate_requests(inputs.table("topic_requests"))
    write_table(rejected_df, f"{output_dir}/rejected_requests")
    topics_df = write_table(
        flag_known(explode_topic_list(valid_df), vectors_df), f"{output_dir}/topics"
    )
    write_table(
        topics_df.where("NOT in_model").select("request_id", "position", "topic"),
        f"{output_dir}/missing_topics",
    )
    graphs_df = expand_graph_per_scope(
        topics_df.where("in_model"), "request_id", inputs.search()
    )
    edges_df = with_word_indices(graphs_df, vectors_df).select(
        "request_id", *_EDGE_COLUMNS
    )
    return write_table(edges_df, f"{output_dir}/edges").drop("similarity")


def topic_graph_backfill(
    spark: SparkSession,
    source: Source,
    *,
    redo: Sequence[date | str] = (),
    days_per_step: int = 64,
    layers: LayerSizes = LayerSizes(),
    output: str | None = None,
) -> DataFrame:
    """Backfill the graph for every day in the topic table and return all stored edges.

    Writes ``edges`` and ``seeds`` partitioned by day, in batches of ``days_per_step`` days, and records completed
    days in ``progress``. A rerun with the same ``output`` processes only pending days and those in ``redo``.
    """
    output_dir = resolve_output_dir(spark, output)
    inputs = Inputs(spark, source)
    progress = KeyedTable(spark, f"{output_dir}/progress", "day date", ["day"])
    if redo:
        _reset_day_partitions(
            spark, output_dir, progress, [resolve_day(day) for day in redo]
        )

    vectors_df = inputs.vectors()
    # The progress table has one row per calendar day, so it is always small enough to broadcast.
    pending_mentions_df = inputs.mentions().join(
        F.broadcast(progress.read()), "day", "left_anti"
    )
    seeds_df = materialize(
        known_topics(count_topics_per_day(pending_mentions_df), vectors_df)
    )
    pending_days = sorted(
        row.day for row in seeds_df.select("day").distinct().collect()
    )
    search = inputs.search()
    for start in range(0, max(len(pending_days), 1), days_per_step):
        batch_days = pending_days[start : start + days_per_step]
        batch_df = seeds_df.where(F.col("day").isin(batch_days))
        replace_partitions(
            expand_graph_per_scope(_with_layer_sizes(batch_df, layers), "day", search),
            f"{output_dir}/edges",
            "day",
        )
        replace_partitions(batch_df, f"{output_dir}/seeds", "day")
        progress.upsert(progress.next_batch(), _create_days_df(spark, batch_days))
        _log.info(
            "finished %d of %d open days", start + len(batch_days), len(pending_days)
        )
    edges_df = spark.read.schema(_BACKFILL_TABLES["edges"]).parquet(
        f"{output_dir}/edges"
    )
    return edges_df.select("day", "layer", "src", "dst", "rank")


def _with_layer_sizes(seeds: DataFrame, layers: LayerSizes) -> DataFrame:
    return seeds.withColumns(
        {"first_layer": F.lit(layers[0]), "second_layer": F.lit(layers[1])}
    )


def _reset_day_partitions(
    spark: SparkSession, folder: str, progress: KeyedTable, days: list[date]
) -> None:
    """Mark ``days`` as pending, then truncate their partitions so a day with no remaining seeds leaves no stale rows."""
    progress.upsert(
        progress.next_batch(), _create_days_df(spark, days), deleted=F.lit(True)
    )
    for table_name, schema in _BACKFILL_TABLES.items():
        for day in days:
            write_table(
                spark.createDataFrame([], schema).drop("day"),
                f"{folder}/{table_name}/day={day}",
            )


def _create_days_df(spark: SparkSession, days: list[date]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(days).cast("array<date>")).alias("day")
    )
