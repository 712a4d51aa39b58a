from __future__ import annotations

import threading
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.comparing import assert_rows
from topicloom import runtime
from topicloom.operators.blocks import assign_blocks, map_blocks
from topicloom.operators.ranking import number_rows
from topicloom.operators.sieve import BloomFilter


def mock_cluster_session(settings):
    """Return a mock session for a cluster with two cores currently allocated."""
    context = SimpleNamespace(
        master="yarn", defaultParallelism=2, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_scratch_dir(mock_cluster_session({}))


def test_parallelism_uses_shuffle_partitions_with_dynamic_allocation():
    settings = {"spark.sql.shuffle.partitions": "500"}
    assert runtime.get_parallelism(mock_cluster_session(settings)) == 2
    assert (
        runtime.get_parallelism(
            mock_cluster_session(settings | {"spark.dynamicAllocation.enabled": "true"})
        )
        == 500
    )


def test_store_measures_byte_size_and_computes_aggregates(spark, configure):
    configure({runtime.BROADCAST_BYTES_KEY: "1000"})
    small_df, large_df = (
        spark.range(3).selectExpr("id", f"struct(repeat('山', {size}) AS word)")
        for size in (10, 120)
    )
    stored = runtime.store(small_df, highest="max(id)")
    assert stored.is_small and stored.totals == {"highest": 2}
    assert not runtime.store(large_df).is_small
    assert runtime.store(small_df.where("false"), count="count(*)").totals == {
        "count": 0
    }


def test_aggregates_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(
        Observation, "get", property(lambda _: threading.Event().wait())
    )
    assert runtime.store(spark.range(3), highest="max(id)").totals == {"highest": 2}


def test_scratch_table_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_KEY))
    existing_paths = set(checkpoint_dir.iterdir())
    with runtime.scratch_tables(spark) as write_scratch:
        assert (
            write_scratch(spark.range(3)).count() == 3
            and len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
        )
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_only_small_scans_are_repartitioned(spark, odd_tables, configure):
    def read_articles():
        return spark.read.parquet(f"{odd_tables}/news_articles.parquet")

    assert all(
        runtime.repartition_if_small(read_articles(), "id")
        .rdd.glom()
        .map(len)
        .collect()
    )
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    many_splits_df = read_articles()
    assert runtime.repartition_if_small(many_splits_df, "id") is many_splits_df


def test_rows_are_numbered_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = number_rows(
        spark.range(500).selectExpr("string(id) AS word"), ["word"], "idx"
    ).rows
    assert numbered.rdd.getNumPartitions() > 1
    assert_rows(numbered.select("idx", "word"), enumerate(sorted(map(str, range(500)))))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(5000).selectExpr("xxhash64(id)")
    bloom_filter = BloomFilter(keys, 5000)
    hashes = keys.toArrow()[0].to_numpy()
    assert bloom_filter.passes(hashes).all()
    assert bloom_filter.passes(hashes // 3).mean() < 0.03


def test_blocks_are_bounded_and_deduplicate_hot_keys(spark):
    def summarize_block(batches, entries):
        rows = pa.Table.from_batches(batches)
        yield pa.record_batch(
            {
                "ids": [sorted(rows["id"].to_pylist())],
                "keys": [sorted(entries["key"].to_pylist())],
            }
        )

    blocks = assign_blocks(spark.range(1, 200), F.lit(3), budget=30)
    lookup_keys = blocks.selectExpr("_block", "explode(array(0L, id)) AS key")
    schema = StructType.fromDDL("ids array<long>, keys array<long>")
    summaries = map_blocks(
        blocks, lookup_keys, spark.range(1000).toDF("key"), summarize_block, schema
    ).collect()
    assert sorted(key for ids, _ in summaries for key in ids) == list(range(1, 200))
    assert max(len(ids) for ids, _ in summaries) == 10
    assert all(keys == [0, *ids] for ids, keys in summaries)
