"""Jobs that analyse a day's graph: its in-vocabulary topics, expanded by two layers of nearest neighbors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.dates import DEFAULT_DAY, Day, resolve_day
from topicloom.operators import graph_algorithms, graph_reports
from topicloom.operators.expansion import LayerSizes, expand_graph, first_layer
from topicloom.operators.neighbors import NeighborSearch
from topicloom.operators.text_search import count_edge_support
from topicloom.operators.topics import known_topics, count_topics_for_day
from topicloom.runtime import materialize, resolve_output_dir
from topicloom.sources.batch_tables import KeyedTable
from topicloom.sources.inputs import Inputs, Source


def first_layer_indegree(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    top: int = LayerSizes().first,
) -> DataFrame:
    """Compute each first-layer word's in-degree: the number of the day's topics that link to it."""
    seeds, search = _load_seeds_and_search(spark, source, day)
    return graph_reports.compute_in_degrees(first_layer(seeds, search, top), seeds)


def related_topics(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    top: int = LayerSizes().first,
) -> DataFrame:
    """Find pairs of the day's topics that share nearest neighbors and so likely belong to the same news story."""
    inputs = Inputs(spark, source)
    return graph_reports.find_overlapping_topics(
        first_layer(count_topics_for_day(inputs.mentions(), day), inputs.search(), top)
    )


def graph_nodes(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    layers: LayerSizes = LayerSizes(),
) -> DataFrame:
    """Build the node table for the day's edge list, with each word's level, weight, in-degree and out-degree."""
    seeds, search = _load_seeds_and_search(spark, source, day)
    return graph_reports.build_node_table(expand_graph(seeds, search, layers), seeds)


def topic_related_words(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    layers: LayerSizes = LayerSizes(),
) -> DataFrame:
    """Return the words within two hops of each of the day's topics, with the maximum path strength."""
    inputs = Inputs(spark, source)
    return graph_reports.find_related_words(
        expand_graph(
            count_topics_for_day(inputs.mentions(), day), inputs.search(), layers
        )
    )


def graph_components(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    layers: LayerSizes = LayerSizes(),
) -> DataFrame:
    """Find the connected components of the day's graph."""
    seeds, search = _load_seeds_and_search(spark, source, day)
    return graph_algorithms.connected_components(
        expand_graph(seeds, search, layers), seeds
    )


def graph_communities(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    layers: LayerSizes = LayerSizes(),
    iterations: int = 10,
) -> DataFrame:
    """Detect communities in the day's graph using label propagation."""
    seeds, search = _load_seeds_and_search(spark, source, day)
    return graph_algorithms.label_communities(
        expand_graph(seeds, search, layers), seeds, iterations
    )


def graph_word_rank(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    layers: LayerSizes = LayerSizes(),
    iterations: int = 20,
) -> DataFrame:
    """Rank the words in the day's graph by personalized PageRank, weighting seed topics by mention count."""
    seeds, search = _load_seeds_and_search(spark, source, day)
    return graph_algorithms.personalized_pagerank(
        expand_graph(seeds, search, layers), seeds, iterations
    )


def graph_deep_expansion(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    layers: LayerSizes = LayerSizes(),
) -> DataFrame:
    """Expand the graph until no new words are reached and return each word's distance from the day's topics."""
    seeds, search = _load_seeds_and_search(spark, source, day)

    def get_outgoing_edges(words: DataFrame, depth: int) -> DataFrame:
        return search.nearest_words(words, layers[0] if depth == 0 else layers[1])

    return graph_algorithms.distances_from_seeds(get_outgoing_edges, seeds)


def edge_article_support(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    layers: LayerSizes = LayerSizes(),
) -> DataFrame:
    """For each edge in the day's graph, count the articles in which its two words co-occur."""
    inputs = Inputs(spark, source)
    return count_edge_support(
        expand_graph(
            count_topics_for_day(inputs.mentions(), day), inputs.search(), layers
        ),
        inputs.article_texts(),
    )


def graph_day_changes(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    layers: LayerSizes = LayerSizes(),
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the stored ``graph`` to the given day and return the added and removed edges.

    A new table is first initialized with the previous day's graph. Only the changes are written,
    and rerunning for the same day is idempotent.
    """
    output_dir = resolve_output_dir(spark, output)
    inputs = Inputs(spark, source)
    run_date = resolve_day(day)
    search = inputs.search()
    graph = get_graph_table(spark, output_dir)
    batch_id = run_date.toordinal()
    if graph.next_batch() == 0:
        graph.upsert(
            batch_id - 1,
            expand_graph(
                count_topics_for_day(inputs.mentions(), run_date - timedelta(days=1)),
                search,
                layers,
            ),
        )
    if not graph.has(batch_id):
        new_edges = expand_graph(
            count_topics_for_day(inputs.mentions(), run_date), search, layers
        )
        graph.upsert(
            batch_id,
            graph_reports.diff_edges(graph.read(), new_edges),
            deleted=F.col("change") == "removed",
        )
    return graph.changes(batch_id).selectExpr(
        "layer", "src", "dst", "if(deleted, 'removed', 'added') AS change"
    )


def get_graph_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the edge table maintained by ``graph_day_changes``."""
    return KeyedTable(
        spark,
        f"{output_dir}/graph",
        "layer int, src string, dst string",
        ["layer", "src", "dst"],
    )


def _load_seeds_and_search(
    spark: SparkSession, source: Source, day: Day
) -> tuple[DataFrame, NeighborSearch]:
    inputs = Inputs(spark, source)
    search = inputs.search()
    return (
        materialize(
            known_topics(count_topics_for_day(inputs.mentions(), day), search.vectors)
        ),
        search,
    )
