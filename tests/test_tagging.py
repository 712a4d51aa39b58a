from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from topicloom.operators import tagging
from topicloom.operators.classifier import classify, train_classifier
from topicloom.operators.folds import UNSEEN_FOLD
from topicloom.operators.tagging import (
    build_labelled_examples,
    tag_words,
    to_term_lists,
)
from topicloom.runtime import materialize

WORDS = ["山", "山水", "水山人", "人", "ab", "abcde", "12", "。", "😀", "", None]


def learned(spark):
    rng = random.Random(0)
    rows = [
        (key, [(word, rng.choice("nvx")) for word in rng.choices(WORDS, k=key % 9)])
        for key in range(80)
    ]
    sentences_df = spark.createDataFrame(
        [*rows, (80, None)], "id long, terms array<struct<word: string, tag: string>>"
    )
    dictionary_df = spark.createDataFrame(
        [("山", "n"), ("山水", ""), ("人", None)], "word string, tag string"
    )
    examples_df = materialize(
        build_labelled_examples(sentences_df, "id", dictionary_df)
    )
    model_df = materialize(train_classifier(examples_df.where("id < 40")))
    return (
        sentences_df.selectExpr("id", "terms.word AS words"),
        dictionary_df,
        examples_df,
        model_df,
    )


def test_packed_tagging_matches_per_token_classification(spark, either_way):
    texts_df, dictionary_df, examples_df, model_df = learned(spark)
    per_token_df = classify(
        examples_df.withColumn("fold", F.lit(UNSEEN_FOLD)), model_df
    )
    expected = map(
        tuple, per_token_df.select("id", "position", "word", "predicted").collect()
    )
    assert_rows(tag_words(texts_df, "id", dictionary_df, model_df), expected)
    empty_texts_df = texts_df.where("id IN (0, 80)")
    assert_rows(
        to_term_lists(
            tag_words(empty_texts_df, "id", dictionary_df, model_df, per_text=True)
        ),
        [(0, []), (80, [])],
    )


def test_tagging_avoids_per_token_shuffle_and_sort(spark, capsys):
    texts_df, dictionary_df, _, model_df = learned(spark)
    tag_words(texts_df, "id", dictionary_df, model_df).explain()
    to_term_lists(
        tag_words(texts_df, "id", dictionary_df, model_df, per_text=True)
    ).explain()
    plans = capsys.readouterr().out
    assert "hashpartitioning(id" not in plans and "Sort" not in plans


def test_packed_texts_use_about_two_bytes_per_token():
    words = [[f"w{i}" for i in range(300)]] * 200
    batch = pa.record_batch(
        {"key": range(200), "words": words, "guesses": [["?"] * 300] * 200}
    )
    packed = tagging._pack_texts(batch, pa.table({"word": ["w1"], "tag": ["n"]}))
    assert packed.nbytes < 2.5 * 300 * 200


@pytest.mark.parametrize("count", [256, 257, 70_000])
def test_preserves_token_positions_in_high_cardinality_text(spark, count):
    _, dictionary_df, _, model_df = learned(spark)
    words = [None, *map(str, range(count)), "", "0"]
    texts_df = spark.createDataFrame([(1, words)], "id long, words array<string>")
    expected = [(position, word) for position, word in enumerate(words, 1) if word]
    assert (
        sorted(
            tag_words(texts_df, "id", dictionary_df, model_df)
            .select("position", "word")
            .collect()
        )
        == expected
    )
