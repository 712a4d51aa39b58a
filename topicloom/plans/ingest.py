"""Jobs that extract from or replicate the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.dates import (
    DEFAULT_DAY,
    LOOK_BACK_DAYS,
    Day,
    start_of_day,
    window_bounds,
)
from topicloom.operators.corpus import filter_date_window, id_in_range
from topicloom.operators.topics import get_invalid_mentions, get_valid_mentions
from topicloom.runtime import resolve_output_dir, scratch_tables
from topicloom.sources.batch_tables import KeyedTable, checksum
from topicloom.sources.inputs import Inputs, Source
from topicloom.sources.sinks import write_table
from topicloom.sources.tables import SCHEMAS, JdbcPartitioning, conform_to_schema


def article_id_range(
    spark: SparkSession,
    source: Source,
    *,
    lowest: int = 4_120_000,
    highest: int = 4_128_693,
    connections: int = 10,
) -> DataFrame:
    """Extract articles with ids between ``lowest`` and ``highest``, inclusive."""
    articles = Inputs(spark, source).table(
        "news_articles",
        split=JdbcPartitioning(lowest, max(lowest, highest), connections),
    )
    return articles.where(id_in_range(lowest, highest)).select("id", "title", "content")


def article_date_window(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = None,
    look_back: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Extract articles from ``day`` (default: the current date) and the preceding ``look_back`` days."""
    return filter_date_window(
        Inputs(spark, source).table("news_articles"), day, look_back
    )


def default_day_articles(spark: SparkSession, source: Source) -> DataFrame:
    """Extract articles in the look-back window ending on ``DEFAULT_DAY``, the default for jobs called from Python."""
    return article_date_window(spark, source, day=DEFAULT_DAY)


def topic_table_ingest(
    spark: SparkSession,
    source: Source,
    *,
    split: tuple[int, int, int] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest the topic table, deduplicated and partitioned by day, quarantining rows with a null timestamp or name.

    Writes ``topics`` and ``quarantine`` and returns their union; a rerun overwrites both. ``split`` (lower bound,
    upper bound, partition count) only controls JDBC read partitioning. Bounds default to the table's id range.
    """
    output_dir = resolve_output_dir(spark, output)
    topics = (
        Inputs(spark, source)
        .table("news_topics", verify=True, split=split and JdbcPartitioning(*split))
        .distinct()
    )
    with scratch_tables(spark) as stage_table:
        # Read the source once so that both outputs reflect the same snapshot of a live table.
        snapshot = stage_table(topics)
        valid_mentions = write_table(
            get_valid_mentions(snapshot), f"{output_dir}/topics", partition_by="day"
        )
        return valid_mentions.union(
            write_table(get_invalid_mentions(snapshot), f"{output_dir}/quarantine")
        )


def article_incremental_ingest(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    look_back: int = LOOK_BACK_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Ingest articles in two loads: all rows through ``day``, then all rows from ``look_back`` days earlier onward.

    The overlap captures late-arriving and updated articles, and the second load also includes rows with a null
    timestamp. A later run adds new loads unless the source data and date window match the previous run.
    """
    articles = Inputs(spark, source).table("news_articles", verify=True)
    table = get_article_table(spark, resolve_output_dir(spark, output))
    start, end = window_bounds(day, look_back)
    create_time = F.col("create_time")
    loads = [
        articles.where(create_time < start_of_day(end)),
        articles.where((create_time >= start_of_day(start)) | create_time.isNull()),
    ]
    run_key = f"{checksum(articles)} from {start} to {end}"
    for load_index, load_df in enumerate(loads):
        upsert_articles(
            table,
            table.batch_for(
                f"{run_key}, part {load_index}", recent=len(loads) - load_index
            ),
            load_df,
        )
    return table.read()


def get_article_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ingested article table, which tracks the first and last load that included each article."""
    return KeyedTable(
        spark,
        f"{output_dir}/articles",
        f"{SCHEMAS['news_articles']}, first_load int, last_load int",
        ["id"],
    )


def upsert_articles(table: KeyedTable, load_id: int, articles: DataFrame) -> None:
    """Upsert ``articles`` by id as load ``load_id``, preserving ``first_load`` for existing rows."""
    updates = conform_to_schema(articles, "news_articles").join(
        table.read().select("id", "first_load"), "id", "left"
    )
    table.upsert(
        load_id,
        updates.fillna(load_id, "first_load").withColumn("last_load", F.lit(load_id)),
    )
