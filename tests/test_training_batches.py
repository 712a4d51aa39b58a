"""Tests that texts are processed in small batches regardless of partition size."""

from __future__ import annotations

import pytest

from tests.comparing import assert_rows
from topicloom.functions.matching import text_batches
from topicloom.operators import new_words, skipgram
from topicloom.operators.modes import LEARNING, create_segmenter
from topicloom.operators.skipgram import SkipGram
from topicloom.plans.training import word_vectors_train_all_sources
from topicloom.sources.inputs import Inputs


@pytest.fixture
def long_texts(spark, monkeypatch):
    """Return 6 MB of synthetic text in one partition, and make new-word discovery fail on batches over 3 MiB."""

    def reject_large_batches(batches, **kwargs):
        for batch in batches:
            if batch.nbytes > 3 << 20:
                raise MemoryError(f"{batch.nbytes} bytes at once")
            yield from text_batches([batch], **kwargs)

    monkeypatch.setattr(new_words, "text_batches", reject_large_batches)
    return spark.range(1500, numPartitions=1).selectExpr(
        "concat('山', repeat(' ', 4000), '水') AS text"
    )


def test_new_words_are_discovered_in_small_batches(spark, empty_tables, long_texts):
    segmenter = create_segmenter(
        long_texts, Inputs(spark, empty_tables).dictionary(), LEARNING, None
    )
    assert_rows(segmenter.words(long_texts.limit(1)), [(["山", "水"],)])


def test_training_on_all_sources_packs_segmented_texts_in_small_batches(
    spark, empty_tables, long_texts, output, monkeypatch
):
    original_pack_texts = skipgram._pack_texts

    def pack_texts_with_limit(word_lists):
        if len(word_lists) > 300:
            raise MemoryError(f"{len(word_lists)} texts at once")
        return original_pack_texts(word_lists)

    monkeypatch.setattr(skipgram, "_pack_texts", pack_texts_with_limit)
    monkeypatch.setattr(Inputs, "all_training_texts", lambda _: long_texts)
    monkeypatch.setattr(
        Inputs,
        "corpus_lines",
        lambda _: spark.range(6).selectExpr("id AS line_id", "'山水' AS line"),
    )
    model_df = word_vectors_train_all_sources(
        spark, empty_tables, trainer=SkipGram(size=4), output=output
    )
    assert_rows(
        model_df.select("word", "occurrences"),
        [("山", 1500), ("水", 1500), ("山水", 6)],
    )
