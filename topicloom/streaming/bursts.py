"""Group topic mentions into sessions separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicloom.operators.topics import get_valid_mentions
from topicloom.runtime import store
from topicloom.sources.batch_tables import KeyedTable
from topicloom.streaming.deduplication import deduplicate_by_id
from topicloom.streaming.runner import batch_writer

_SESSION_COLUMNS = ["topic", "first_time", "last_time", "mentions"]


def sessions_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the sessions table. Short sessions are retained because late mentions can extend or merge them."""
    schema = "topic string, first_time timestamp_ntz, last_time timestamp_ntz, mentions bigint"
    return KeyedTable(spark, f"{base_dir}/spells", schema, ["topic", "first_time"])


def sessionize_mentions(
    mentions_df: DataFrame, sessions: KeyedTable, gap_minutes: int
) -> DataStreamWriter:
    """Deduplicate a stream of topic mentions by id and merge them into ``sessions``.

    A session window would send all mentions of a hot topic to a single task. To avoid that skew, mentions
    are pre-aggregated into time buckets of ``gap_minutes``, which cannot contain a session boundary. This
    leaves at most a few dozen rows per topic per day to sessionize.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        time_bucket = F.expr(
            f"(hour(create_time) * 60 + minute(create_time)) DIV {gap_minutes}"
        )
        # A replayed batch must still be fully consumed, or Spark cannot commit its state.
        buckets = store(
            batch_df.groupBy("topic", F.to_date("create_time"), time_bucket)
            .agg(
                F.min("create_time").alias("first_time"),
                F.max("create_time").alias("last_time"),
                F.count("*").alias("mentions"),
            )
            .select(_SESSION_COLUMNS),
            horizon=f"string(min(first_time) - INTERVAL {gap_minutes} MINUTES)",
        )
        if not sessions.has(batch_id):
            is_merge_candidate = F.col("last_time") >= F.lit(
                buckets.totals["horizon"]
            ).cast("timestamp_ntz")
            existing_df = sessions.read(matching=buckets.rows.select("topic")).where(
                is_merge_candidate
            )
            sessions.upsert(
                batch_id,
                _compute_session_changes(existing_df, buckets.rows, gap_minutes),
                deleted=F.col("absorbed"),
            )

    deduplicated_df = deduplicate_by_id(
        get_valid_mentions(mentions_df).select("id", "topic", "create_time")
    )
    return batch_writer(deduplicated_df, write_batch)


def _compute_session_changes(
    existing_df: DataFrame, buckets_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return new and extended sessions, plus the existing sessions merged into them, flagged as ``absorbed``."""
    window_prefix = "PARTITION BY topic ORDER BY first_time, is_new ROWS BETWEEN UNBOUNDED PRECEDING AND"
    gap_expr = f"first_time - max(last_time) OVER ({window_prefix} 1 PRECEDING)"
    over_session = "OVER (PARTITION BY topic, spell)"
    return (
        existing_df.withColumn("is_new", F.lit(False))
        .union(buckets_df.withColumn("is_new", F.lit(True)))
        .selectExpr("*", f"{gap_expr} > INTERVAL {gap_minutes} MINUTES AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({window_prefix} CURRENT ROW) AS spell")
        .selectExpr(
            "topic",
            "first_time",
            f"max(last_time) {over_session} AS last_time",
            f"sum(mentions) {over_session} AS mentions",
            f"first_time > min(first_time) {over_session} AS absorbed",
            f"max(is_new) {over_session} AS has_changed",
            "is_new",
        )
        .where("has_changed AND NOT (absorbed AND is_new)")
        .select(*_SESSION_COLUMNS, "absorbed")
        .distinct()
    )
