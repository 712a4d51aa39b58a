"""Streams end with the result of their SQL however rows are batched, and wherever they are stopped."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows
from topicloom.plans import corpus, segmentation, streams, streams_sql
from topicloom.sources.batch_tables import BatchTable
from topicloom.streaming.articles import corpus_table


@pytest.fixture
def interrupted(spark, tmp_path, output, monkeypatch):
    """Runs a stream over three files, with a crash after the second is stored but before Spark notes that."""

    def run(job, table):
        rows = made_up.make_edge_case_rows()
        arriving = rows[table]
        folder = made_up.write_tables(
            tmp_path / "tables", **{**rows, table: arriving[::3]}
        )
        made_up.add_file(folder, table, arriving[1::3])
        made_up.add_file(folder, table, arriving[2::3])
        append = BatchTable.append

        def append_and_crash(self, batch, new_rows):
            append(self, batch, new_rows)
            if batch == 1:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(BatchTable, "append", append_and_crash)
            job(spark, folder, files_per_batch=1, output=output)
        result = job(spark, folder, files_per_batch=1, output=output)
        assert_matches_sql(result, getattr(streams_sql, job.__name__.upper()), folder)
        assert not spark.streams.active
        return folder

    return run


def test_topic_counts_and_their_quarantine(spark, interrupted, output):
    folder = interrupted(streams.stream_topic_counts, "news_topics")
    unusable = [row for row in made_up.read_rows(folder, "news_topics") if None in row]
    assert_rows(spark.read.parquet(f"{output}/quarantine").drop("status"), unusable)


def test_bursts(interrupted):
    interrupted(streams.stream_topic_bursts, "news_topics")


def test_graph(interrupted):
    interrupted(streams.stream_topic_graph, "news_topics")


def test_keywords(interrupted):
    interrupted(streams.stream_article_keywords, "news_articles")


def test_vocabulary_and_its_corpus(spark, interrupted, output):
    folder = interrupted(streams.stream_corpus_vocabulary, "news_articles")
    expected = segmentation.segment_basic(spark, folder).join(
        corpus.corpus_clean(spark, folder), "id", "left_semi"
    )
    assert_rows(corpus_table(spark, output).read().drop("day"), expected)


def test_a_late_mention_joins_two_spells_in_a_later_run(spark, tmp_path, output):
    def mentions(*minutes):
        return [
            (minute, made_up.DAY + timedelta(minutes=minute), "雨#云")
            for minute in minutes
        ]

    def bursts():
        rows = streams.stream_topic_bursts(spark, folder, output=output).collect()
        return [
            (
                *((time - made_up.DAY) // timedelta(minutes=1) for time in row[1:3]),
                row.mentions,
            )
            for row in rows
        ]

    folder = made_up.write_tables(
        tmp_path / "tables", news_topics=mentions(-20, -10, 50, 51, 52, 53, 54)
    )
    assert bursts() == [(50, 54, 5)]
    made_up.add_file(folder, "news_topics", mentions(20, 51, -50))
    assert bursts() == [(-50, 54, 9)]
    assert bursts() == [(-50, 54, 9)]


def test_state_is_divided_by_cores_unless_set_and_the_session_is_left_as_it_was(
    spark, odd_tables, output, configure
):
    partitions = "spark.sql.shuffle.partitions"
    configure({partitions: "3"})
    streams.stream_topic_bursts(spark, odd_tables, output=f"{output}/set")
    spark.conf.unset(partitions)
    streams.stream_topic_bursts(spark, odd_tables, output=f"{output}/unset")
    stores = [
        len(list(Path(output, run).glob("checkpoints/spells/state/0/[0-9]*")))
        for run in ("set", "unset")
    ]
    assert stores == [3, spark.sparkContext.defaultParallelism]
    assert spark.conf.get(partitions, None) is None


def test_micro_batches_leave_nothing_in_the_scratch_space(spark, odd_tables, output):
    scratch = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(scratch.glob("*/*"))
    assert not streams.stream_topic_graph(spark, odd_tables, output=output).isEmpty()
    assert set(scratch.glob("*/*")) <= before
