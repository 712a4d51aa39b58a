from __future__ import annotations

import csv
from collections import Counter
from datetime import date
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.brute_force import CosineMatrix
from tests.comparing import assert_matches_sql, assert_rows
from topicloom.plans import graph_analysis, topic_graph, topic_graph_sql
from topicloom.settings import Settings
from topicloom.sources.inputs import Locations
from topicloom.sources.models import ModelNotReady, load_model


@pytest.fixture(scope="module")
def cosines(odd_tables):
    return CosineMatrix(made_up.read_rows(odd_tables, "word_vectors"))


def list_files_by_partition(table_path):
    return {
        partition.name: sorted(partition.glob("*.parquet"))
        for partition in Path(table_path).glob("day=*")
    }


def test_daily_graph_has_expected_out_degrees_and_topic_weights(
    spark, sample_tables, output
):
    topic_graph.topic_graph_daily(spark, sample_tables, day="2018-07-01", output=output)
    edges = topic_graph.topic_graph_daily(spark, sample_tables, output=output).collect()
    seeds = brute_force.count_seed_mentions(
        sample_tables, dict(made_up.read_rows(sample_tables, "word_vectors"))
    )
    first_layer, second_layer = (
        [(row.src, row.dst) for row in edges if row.layer == layer] for layer in (1, 2)
    )
    targets = {dst for _, dst in first_layer}

    assert Counter(src for src, _ in first_layer) == dict.fromkeys(seeds, 10)
    assert Counter(src for src, _ in second_layer) == dict.fromkeys(targets, 5)
    assert len(set(first_layer) & set(second_layer)) == 5 * len(targets & seeds.keys())
    assert all(row.src != row.dst for row in edges)
    assert_rows(
        spark.read.parquet(f"{output}/edgestopic"),
        [(topic, float(count)) for topic, count in seeds.items()],
    )


def test_trained_model_is_saved_and_reproduces_graph_when_reloaded(
    spark, odd_tables, output
):
    edges_df = topic_graph.topic_graph_with_training(spark, odd_tables, output=output)
    reference = CosineMatrix(load_model(spark, f"{output}/model").collect())
    trainable_texts = filter(
        brute_force.is_trainable, brute_force.contents(odd_tables).values()
    )
    corpus = " ".join(map(brute_force.strip, trainable_texts))
    expected = reference.graph(
        brute_force.count_seed_mentions(odd_tables, reference.place)
    )

    assert expected and all(corpus.count(word) >= 5 for word in reference.words)
    assert_rows(edges_df.select("layer", "src", "dst", "rank"), expected)
    saved_model_settings = Settings(
        Locations(odd_tables, f"{output}/model"), f"{output}/again", "2018-07-15"
    )
    assert_rows(topic_graph.run_job(spark, saved_model_settings), edges_df)


def test_trained_model_edges_are_exact_nearest_neighbors_by_descending_cosine(
    spark, sample_tables, output
):
    edges_df = topic_graph.topic_graph_with_training(
        spark, sample_tables, output=output
    )
    reference = CosineMatrix(load_model(spark, f"{output}/model").collect())
    rows = edges_df.orderBy("layer", "src", "rank").collect()
    assert rows
    for (layer, src), out_edges in groupby(rows, lambda row: (row.layer, row.src)):
        targets, similarities = zip(*((row.dst, row.similarity) for row in out_edges))
        top_indices = np.argsort(
            reference.unit @ -reference.unit[reference.place[src]], kind="stable"
        )[:11]
        assert (
            list(targets)
            == [reference.words[i] for i in top_indices if reference.words[i] != src][
                : 10 // layer
            ]
        )
        assert list(similarities) == sorted(similarities, reverse=True)


def test_manual_topics_are_exported_as_single_text_files(
    spark, odd_tables, cosines, output
):
    settings = Settings(
        Locations(odd_tables),
        output,
        topics='周吴,nowhere,"',
        first_layer=20,
        output_format="text",
        single_file=True,
    )
    topic_graph.run_job(spark, settings)
    [edge_file], [topic_file] = Path(output).glob("part-*"), Path(
        f"{output}topic"
    ).glob("part-*")

    with edge_file.open(encoding="utf-8", newline="") as lines:
        expected = [
            (str(cosines.place[src]), src, str(cosines.place[dst]), dst)
            for _, src, dst, _ in cosines.graph(["周吴", '"'], 20)
        ]
        assert_rows(list(csv.reader(lines)), expected)
    assert sorted(topic_file.read_text(encoding="utf-8").split()) == [
        '(",0.3)',
        "(nowhere,0.3)",
        "(周吴,0.3)",
    ]
    assert_rows(spark.read.parquet(settings.missing_path), [("nowhere", 0.3)])


def test_missing_model_fails_without_writing_output(spark, odd_tables, tmp_path):
    with pytest.raises(ModelNotReady):
        topic_graph.run_job(
            spark,
            Settings(Locations(odd_tables, f"{tmp_path}/model"), f"{tmp_path}/edges"),
        )
    assert not list(tmp_path.iterdir())


def test_reports_rejected_requests_and_missing_topics(spark, odd_tables, output):
    topic_graph.topic_graph_manual(spark, odd_tables, output=output)
    reason_counts_df = (
        spark.read.parquet(f"{output}/rejected_requests").groupBy("reason").count()
    )
    assert_rows(
        reason_counts_df,
        [("no_topics", 1), ("bad_first_layer", 8), ("bad_second_layer", 1)],
    )
    assert_rows(
        spark.read.parquet(f"{output}/missing_topics").drop("topic"),
        [(1, 4), (1, 5), (3, 1)],
    )
    assert_rows(
        spark.read.parquet(f"{output}/topics").groupBy("weight").count(), [(0.3, 11)]
    )


def test_backfill_resumes_after_interruption_and_reprocesses_selected_days(
    spark, odd_tables, tmp_path, output, monkeypatch
):
    original_write = topic_graph.replace_partitions
    write_calls = []

    def fail_on_fourth_write(*args):
        write_calls.append(args)
        if len(write_calls) == 4:
            raise InterruptedError
        original_write(*args)

    monkeypatch.setattr(topic_graph, "replace_partitions", fail_on_fourth_write)
    with pytest.raises(InterruptedError):
        topic_graph.topic_graph_backfill(
            spark, odd_tables, days_per_step=2, output=output
        )
    interrupted_files = list_files_by_partition(f"{output}/edges")

    backfill_df = topic_graph.topic_graph_backfill(spark, odd_tables, output=output)
    assert_matches_sql(backfill_df, topic_graph_sql.TOPIC_GRAPH_BACKFILL, odd_tables)
    resumed_files = list_files_by_partition(f"{output}/edges")
    rows = backfill_df.collect()
    assert [
        interrupted_files[day] == resumed_files[day]
        for day in sorted(interrupted_files)
    ] == [True, True, False, False]
    assert list_files_by_partition(f"{output}/seeds").keys() == resumed_files.keys()

    removed_day = date(2018, 7, 14)
    tables = made_up.make_edge_case_rows()
    tables["news_topics"] = [
        row
        for row in tables["news_topics"]
        if not str(row[1]).startswith(str(removed_day))
    ]
    changed_dir = made_up.write_tables(tmp_path / "changed", **tables)
    reprocessed_df = topic_graph.topic_graph_backfill(
        spark, changed_dir, redo=[removed_day, "2018-07-15"], output=output
    )
    assert_rows(reprocessed_df, [row for row in rows if row.day != removed_day])
    rewritten_partitions = {
        day
        for day, files in list_files_by_partition(f"{output}/edges").items()
        if files != resumed_files[day]
    }
    assert rewritten_partitions == {"day=2018-07-14", "day=2018-07-15"}


def test_daily_changes_update_graph_table_idempotently(
    spark, odd_tables, cosines, output
):
    for day in ("2018-07-15", "2018-07-16", "2018-07-17"):
        changes = graph_analysis.graph_day_changes(
            spark, odd_tables, day=day, output=output
        ).collect()
        assert_rows(
            graph_analysis.graph_day_changes(spark, odd_tables, day=day, output=output),
            changes,
        )
        expected = cosines.graph(
            brute_force.count_seed_mentions(odd_tables, cosines.place, day)
        )
        assert_rows(
            graph_analysis.get_graph_table(spark, output).read(),
            [edge[:3] for edge in expected],
        )
