"""Update daily topic mention counts incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicloom.operators.topics import (
    flag_known,
    get_invalid_mentions,
    get_valid_mentions,
)
from topicloom.sources.batch_tables import KeyedTable
from topicloom.streaming.deduplication import deduplicate_by_id


def counts_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the daily topic counts table."""
    schema = "day date, topic string, mentions bigint, last_time timestamp_ntz, in_model boolean"
    return KeyedTable(spark, f"{base_dir}/counts", schema, ["day", "topic"])


def count_topics(
    mentions_df: DataFrame, vectors_df: DataFrame, counts: KeyedTable
) -> DataStreamWriter:
    """Deduplicate a stream of mentions by id, count them by day and topic, and upsert the changed counts."""

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if counts.has(batch_id):
            # A replayed batch must still be fully consumed, or Spark cannot commit its state.
            updates_df.write.format("noop").save(mode="append")
        else:
            counts.upsert(batch_id, flag_known(updates_df, vectors_df))

    return (
        deduplicate_by_id(
            get_valid_mentions(mentions_df).select("id", "day", "topic", "create_time")
        )
        .groupBy("day", "topic")
        .agg(F.count("*").alias("mentions"), F.max("create_time").alias("last_time"))
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )


def quarantine_mentions(mentions_df: DataFrame, path: str) -> DataStreamWriter:
    """Append streamed mentions with a missing timestamp or name to a Parquet table, along with their ``status``."""
    return (
        get_invalid_mentions(mentions_df)
        .select(*mentions_df.columns, "status")
        .writeStream.format("parquet")
        .option("path", path)
    )
