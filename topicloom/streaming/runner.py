"""Start streaming queries and await their termination."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicloom.runtime import get_parallelism, short_lived_results

# State is never evicted, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 1


def batch_writer(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` on each micro-batch, then releases its intermediate results."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_results(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


def run_streams(
    spark: SparkSession,
    base_dir: str,
    interval: str | None = None,
    **writers: DataStreamWriter,
) -> None:
    """Run the named ``writers`` concurrently, with their checkpoints under ``base_dir``.

    By default, the queries process all available data and terminate. With a trigger ``interval``, such as
    ``"1 minute"``, they run until any one of them is stopped or fails.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    queries: list[StreamingQuery] = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{base_dir}/checkpoints/{name}"
            )
            queries.append(_start_query(spark, checkpointed_writer.trigger(**trigger)))
        should_stop = any if interval else all
        while not should_stop(
            [query.awaitTermination(_POLL_SECONDS) for query in queries]
        ):
            continue
    finally:
        for query in queries:
            query.stop()


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with config defaults, set only temporarily because it copies the session config at startup."""
    # Each shuffle partition has its own state store, and Spark never coalesces small ones.
    defaults = {
        **_STATE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
