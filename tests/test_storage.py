from __future__ import annotations

from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.feature import Word2Vec
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows
from topicloom.plans import (
    dictionary,
    dictionary_sql,
    ingest,
    ingest_sql,
    publishing,
    segmentation,
)
from topicloom.sources import graph_files
from topicloom.sources.batch_tables import BatchTable, KeyedTable
from topicloom.sources.inputs import Inputs, Locations
from topicloom.sources.models import ModelNotReady, load_model, save_model
from topicloom.sources.sinks import NotAnOutput, write_table
from topicloom.sources.tables import SCHEMAS, SchemaMismatch

KEY_VALUE_SCHEMA = "key string, value int"


def write_without_success_marker(df, path):
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)


def test_edge_list_round_trips_special_characters(spark, output):
    chars = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\x00",
        "#",
        "山",
        made_up.ASTRAL,
        made_up.BYTE_ORDER_MARK,
    ]
    words = [
        "null",
        *(
            "".join(word)
            for length in range(4)
            for word in product(chars, repeat=length)
        ),
    ]
    edges = [(i, word, 1 << 40, words[-i]) for i, word in enumerate(words)]
    graph_files.write_edge_list(
        spark.createDataFrame([(0, "older", 1, "list")], graph_files.EDGE_COLUMNS),
        output,
    )
    graph_files.write_edge_list(
        spark.createDataFrame(edges, graph_files.EDGE_COLUMNS), output
    )
    assert_rows(graph_files.read_edge_list(spark, output), edges)


def test_edge_list_import_quarantines_ambiguous_and_malformed_lines(
    spark, tmp_path, output
):
    valid_lines = {
        "1,山,2,水": (1, "山", 2, "水"),
        "3,,,4,,": (3, ",", 4, ","),
        '05, a ,6,"': (5, " a ", 6, '"'),
        "7,12,8,34": (7, "12", 8, "34"),
        "9,a\x85b,1,c,2": (9, "a\x85b", 1, "c,2"),
    }
    invalid_lines = {
        "1,1,700,2,水": 2,
        "1,2,3,4,5,6": 3,
        "": 0,
        "1,,2,水": 0,
        "1,山,2,": 0,
        "-1,山,2,水": 0,
        "１,山,2,水": 0,
    }
    edge_file = tmp_path / "edges.txt"
    edge_file.write_text(
        "\n".join([*valid_lines, *invalid_lines, *valid_lines]), encoding="utf-8"
    )

    valid_rows = [(line, 2, 1, *edge) for line, edge in valid_lines.items()]
    invalid_rows = [
        (line, 1, num_parses, None, None, None, None)
        for line, num_parses in invalid_lines.items()
    ]
    assert_rows(
        publishing.import_edge_list(spark, str(edge_file), output=output),
        valid_rows + invalid_rows,
    )
    assert_rows(spark.read.parquet(f"{output}/quarantine"), invalid_rows)


def test_large_topic_weights_are_formatted_without_scientific_notation(spark):
    topics_df = spark.createDataFrame(
        [("a,b", 12_345_678_901.0)], "topic string, weight double"
    )
    assert (
        graph_files.format_topic_lines(topics_df).first().line == "(a,b,12345678901.0)"
    )


def test_topic_list_export_overwrites_previous_output(spark, sample_tables, output):
    publishing.topic_list_export(spark, sample_tables, day="2018-07-14", output=output)
    exported_df = publishing.topic_list_export(
        spark, sample_tables, single_file=True, output=output
    )
    [file] = Path(output, "result.csvtopic").glob("part-*")
    assert sorted(file.read_text(encoding="utf-8").splitlines()) == sorted(
        row.line for row in exported_df.collect()
    )


def test_model_save_load_overwrites_existing_model_and_round_trips(
    spark, odd_tables, output
):
    save_model(
        spark.createDataFrame([("older", [1.0])], SCHEMAS["word_vectors"]),
        f"{output}/model",
    )
    loaded_df = publishing.model_save_load(spark, odd_tables, output=output)
    assert dict(loaded_df.collect()) == dict(
        made_up.read_rows(odd_tables, "word_vectors")
    )


def test_save_model_can_overwrite_its_source_path(spark, output):
    path = f"{output}/my model"
    save_model(
        spark.createDataFrame([("a", [1.0]), ("b", [2.0])], SCHEMAS["word_vectors"]),
        path,
    )
    assert_rows(
        save_model(load_model(spark, path).where("word = 'b'"), path), [("b", [2.0])]
    )


def test_failed_save_preserves_previous_model(spark, output):
    previous_df = save_model(
        spark.createDataFrame([("a", [1.0])], SCHEMAS["word_vectors"]), output
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        save_model(
            previous_df.withColumn("word", F.raise_error("disk full").cast("string")),
            output,
        )
    assert_rows(load_model(spark, output), [("a", [1.0])])
    save_model(previous_df.withColumn("word", F.lit("b")), output)
    assert_rows(load_model(spark, output), [("b", [1.0])])


def test_rejects_missing_incomplete_and_malformed_models(spark, output):
    with pytest.raises(ModelNotReady, match="no model"):
        load_model(spark, output)
    write_without_success_marker(
        spark.createDataFrame([("a", [1.0])], SCHEMAS["word_vectors"]), output
    )
    with pytest.raises(ModelNotReady, match="half written"):
        load_model(spark, output)
    with pytest.raises(SchemaMismatch, match="vector is missing"):
        save_model(spark.createDataFrame([("a",)], "word string"), output)


def test_load_model_reads_spark_ml_format(spark, output):
    corpus_df = spark.createDataFrame(
        [(list("天地人山水"),)] * 5, "words array<string>"
    )
    model = Word2Vec(vectorSize=4, inputCol="words", outputCol="mean").fit(corpus_df)
    model.save(output)
    assert_rows(
        load_model(spark, output),
        [(word, vector.tolist()) for word, vector in model.getVectors().collect()],
    )


def test_write_table_overwrites_incomplete_output_but_not_unrelated_files(
    spark, output
):
    df = spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA)
    write_without_success_marker(spark.range(3), f"{output}/table")
    assert_rows(write_table(df, f"{output}/table"), [("a", 1)])
    notes_file = Path(output, "notes.txt")
    notes_file.write_text("keep")
    for path in (output, str(notes_file)):
        with pytest.raises(NotAnOutput, match="no job wrote"):
            write_table(df, path)
    assert notes_file.read_text() == "keep"


def test_unrelated_file_in_committed_output_blocks_overwrite(spark, output):
    write_table(spark.range(1), output)
    Path(output, "notes.txt").write_text("keep")
    with pytest.raises(NotAnOutput, match="notes.txt"):
        write_table(spark.range(2), output)


def test_batch_table_ignores_uncommitted_batches_and_appends_idempotently(
    spark, output
):
    table = BatchTable(spark, output, KEY_VALUE_SCHEMA)
    write_without_success_marker(
        spark.createDataFrame([("lost", 0)], KEY_VALUE_SCHEMA), f"{output}/batch=0"
    )
    assert_rows(table.read(), [])
    table.append(0, spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA))
    table.append(0, spark.createDataFrame([("a", 2)], KEY_VALUE_SCHEMA))
    assert_rows(table.read(), [("a", 1)])


def test_upserts_and_deletes_persist_across_snapshots(spark, output):
    table, expected = (
        KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"], snapshot_every=2),
        {},
    )
    changes_by_batch = {
        1: {"a": 1, "b": 2},
        2: {"a": None, "c": 3},
        9: {"b": 4},
        10: {"a": 5},
        11: {"c": None},
    }
    for batch_id, changes in changes_by_batch.items():
        table.upsert(
            batch_id,
            spark.createDataFrame(list(changes.items()), KEY_VALUE_SCHEMA),
            deleted=F.isnull("value"),
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows(table.read(), expected.items())
    assert sorted(path.name for path in Path(output).glob("snapshot=*")) == [
        "snapshot=10",
        "snapshot=2",
    ]
    assert_rows(
        table.read(matching=spark.createDataFrame([("b",), ("c",)], "key string")),
        [("b", 4)],
    )
    with pytest.raises(ValueError, match="later batch"):
        table.upsert(5, spark.createDataFrame([], KEY_VALUE_SCHEMA))


def test_article_ingest_recovers_from_interruption_and_upserts_later_loads(
    spark, odd_tables, output
):
    write_without_success_marker(spark.range(3), f"{output}/articles/batch=2")
    for _ in range(2):
        ingested_df = ingest.article_incremental_ingest(
            spark, odd_tables, output=output
        )
        assert_matches_sql(
            ingested_df, ingest_sql.ARTICLE_INCREMENTAL_INGEST, odd_tables
        )
    table = ingest.get_article_table(spark, output)
    incoming_rows = [(1, "edited", None, None), (2, "new", "", None)]
    ingest.upsert_articles(
        table, 3, spark.createDataFrame(incoming_rows, SCHEMAS["news_articles"])
    )
    unchanged_rows = [row for row in ingested_df.collect() if row.id != 1]
    assert_rows(
        table.read(),
        [*unchanged_rows, (1, "edited", None, None, 2, 3), (2, "new", "", None, 3, 3)],
    )


def test_topic_ingest_is_idempotent(spark, odd_tables, output):
    ingest.topic_table_ingest(spark, odd_tables, output=output)
    rerun_df = ingest.topic_table_ingest(spark, odd_tables, output=output)
    assert_matches_sql(rerun_df, ingest_sql.TOPIC_TABLE_INGEST, odd_tables)
    assert Path(output, "topics", "day=2018-07-15").is_dir()
    assert_rows(
        spark.read.parquet(f"{output}/quarantine").select("status"),
        [("no_time",), ("no_time",), ("no_name",)],
    )


def test_dictionary_upsert_is_idempotent_and_reports_invalid_lines(
    spark, odd_tables, output
):
    write_without_success_marker(spark.range(3), f"{output}/merged_dictionary/batch=1")
    for _ in range(2):
        merged_df = dictionary.dictionary_upsert(spark, odd_tables, output=output)
        assert_matches_sql(merged_df, dictionary_sql.DICTIONARY_UPSERT, odd_tables)
    error_counts_df = (
        spark.read.parquet(f"{output}/faulty_lines").groupBy("problem").count()
    )
    assert_rows(error_counts_df, [("empty_word", 3), ("unreadable_frequency", 4)])
    loaded_df = Inputs(
        spark, Locations(odd_tables, dictionary=f"{output}/merged_dictionary")
    ).dictionary()
    assert_rows(loaded_df, merged_df.drop("change"))


def test_reruns_apply_new_input_and_skip_already_processed_input(
    spark, tmp_path, output
):
    tables_dir = made_up.write_tables(
        tmp_path,
        news_articles=[(1, "first", "天地人山", made_up.DAY)],
        dictionary_additions=[(1, "more.dic", "天地")],
    )

    def run_jobs():
        return (
            dictionary.dictionary_upsert(spark, tables_dir, output=output).select(
                "word"
            ),
            segmentation.resegment_after_additions(
                spark, tables_dir, output=output
            ).select("id", "words"),
            ingest.article_incremental_ingest(spark, tables_dir, output=output).select(
                "id", "first_load", "last_load"
            ),
        )

    run_jobs()
    made_up.add_file(tables_dir, "dictionary_additions", [(2, "more.dic", "人山")])
    made_up.add_file(
        tables_dir, "news_articles", [(2, "second", None, datetime(2018, 7, 20))]
    )
    for _ in range(2):
        words_df, resegmented_df, articles_df = run_jobs()
        assert_rows(words_df, [("天地",), ("人山",)])
        assert_rows(resegmented_df, [(1, ["天地", "人山"])])
        assert_rows(articles_df, [(1, 1, 4), (2, 4, 4)])


def test_date_window_defaults_to_current_date(spark, tmp_path):
    tables_dir = made_up.write_tables(
        tmp_path, news_articles=[(1, "", "", made_up.DAY), (2, "", "", datetime.now())]
    )
    assert_rows(ingest.article_date_window(spark, tables_dir).select("id"), [(2,)])
