from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import Word2Vec

from tests import brute_force, made_up
from tests.brute_force import CosineMatrix, ReferenceSegmenter
from tests.comparing import assert_rows
from topicloom.operators import skipgram
from topicloom.operators.skipgram import SkipGram
from topicloom.plans import training
from topicloom.sources.inputs import Inputs, Locations
from topicloom.sources.models import load_model, save_model


def make_topic_texts(count, topics="abcdef"):
    """Generate synthetic texts, each sampled from the 12-word vocabulary of a single topic."""
    rng = random.Random(count)
    return [
        [f"{topic}{rng.randrange(12)}" for _ in range(40)]
        for topic in rng.choices(topics, k=count)
    ]


def create_corpus_df(spark, texts):
    return spark.createDataFrame([(words,) for words in texts], "words array<string>")


def article_words(tables_dir):
    segment = ReferenceSegmenter(brute_force.read_word_frequencies(tables_dir)).forward
    return [
        segment(text)
        for text in brute_force.contents(tables_dir).values()
        if brute_force.is_trainable(text)
    ]


def pairwise_cosines(matrix):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (normalized @ normalized.T)[np.triu_indices(len(normalized), 1)]


def assert_trained_on(model_df, texts):
    rows = model_df.collect()
    counts = Counter(word for words in texts for word in words)
    assert_rows(
        [row[:2] for row in rows], [item for item in counts.items() if item[1] >= 5]
    )
    matrix = np.array([row.vector for row in rows])
    assert (
        matrix.shape[1] == 100
        and np.isfinite(matrix).all()
        and matrix.any(axis=1).all()
    )
    if counts.total() >= 20_000:
        assert (
            brute_force.overlap_lift([(row.word, row.vector) for row in rows], texts)
            >= 1.2
        )
        assert pairwise_cosines(matrix).mean() < 0.3


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_training_on_articles(spark, request, tables, output):
    tables_dir = request.getfixturevalue(tables)
    model_df = training.word_vectors_train(spark, tables_dir, output=output)
    assert_trained_on(model_df, article_words(tables_dir))
    assert_rows(load_model(spark, f"{output}/model"), model_df.drop("occurrences"))


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_training_on_all_sources(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    lines = [line for _, line in made_up.read_rows(tables_dir, "corpus_lines")]
    bodies = [
        body
        for path, body in made_up.read_rows(tables_dir, "crawl_files")
        if path.count("/") == 1
        and not any(name.startswith((".", "_")) for name in path.split("/"))
    ]
    segmented = map(
        ReferenceSegmenter(brute_force.read_word_frequencies(tables_dir)).forward,
        filter(brute_force.is_trainable, lines + bodies),
    )
    short_lines = [
        [line] for line in lines if brute_force.is_han(line[:1]) and len(line) <= 5
    ]
    assert_trained_on(
        training.word_vectors_train_all_sources(spark, tables_dir),
        [*article_words(tables_dir), *segmented, *short_lines],
    )


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_training_on_presegmented_text(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    sentences = made_up.read_rows(tables_dir, "tagged_sentences")
    texts = [
        [term["word"] for term in terms or [] if term and term["word"]]
        for _, terms in sentences
    ]
    assert_trained_on(training.word_vectors_from_split_text(spark, tables_dir), texts)


def test_training_filters_by_id_range_and_date_window(spark, odd_tables):
    segment = ReferenceSegmenter(brute_force.read_word_frequencies(odd_tables)).precise
    texts = [
        segment(content)
        for article_id, _, content, timestamp in made_up.read_rows(
            odd_tables, "news_articles"
        )
        if 4_121_005 <= article_id <= 4_121_030
        and str(timestamp).startswith("2018-07-15")
        and brute_force.is_trainable(content or "")
    ]
    model_df = training.word_vectors_train(
        spark, odd_tables, mode="To", lowest=4_121_005, highest=4_121_030, look_back=0
    )
    assert_trained_on(model_df, texts)


def test_nearest_neighbors_share_a_topic_after_merging_shards(spark):
    texts = [*make_topic_texts(7000), [], None, ["echo"] * 30_000]
    cosines = CosineMatrix(
        SkipGram()
        .fit(create_corpus_df(spark, texts))
        .select("word", "vector")
        .collect()
    )
    assert np.isfinite(cosines.matrix).all()
    for word in set(cosines.words) - {"echo"}:
        assert {neighbor[0] for neighbor in cosines.nearest(word, 10)} == {word[0]}


def test_trains_on_full_corpus_when_shards_exceed_cores(spark, monkeypatch):
    monkeypatch.setattr(skipgram, "_MAX_SHARD_WORDS", 10_000)
    monkeypatch.setattr(skipgram, "_PACK_WORDS", 1000)
    texts = make_topic_texts(6000)
    for i, words in enumerate(texts):
        words[20] = f"rare{i // 20}"
    trained, untrained = (
        dict(
            SkipGram(learning_rate=rate)
            .fit(create_corpus_df(spark, texts))
            .select("word", "vector")
            .collect()
        )
        for rate in (0.05, 0.0)
    )
    assert len(trained) == 72 + 300 and all(
        trained[word] != untrained[word] for word in trained
    )
    cosines = CosineMatrix(
        (word, vector)
        for word, vector in trained.items()
        if not word.startswith("rare")
    )
    assert all(
        neighbor[0] == word[0]
        for word in cosines.words
        for neighbor in cosines.nearest(word, 10)
    )


def test_near_synonym_rate_does_not_exceed_spark_ml(spark, sample_tables):
    corpus_df = create_corpus_df(spark, article_words(sample_tables))
    models = (
        SkipGram().fit(corpus_df),
        Word2Vec(inputCol="words", outputCol="mean", seed=1)
        .fit(corpus_df)
        .getVectors(),
    )
    skipgram_cosines, spark_ml_cosines = (
        pairwise_cosines(np.array([list(row.vector) for row in df.collect()]))
        for df in models
    )
    assert (skipgram_cosines >= 0.8).mean() <= (spark_ml_cosines >= 0.8).mean()


def test_training_rejects_unknown_segmentation_mode(spark, odd_tables):
    with pytest.raises(ValueError, match="mode must be"):
        training.word_vectors_train(spark, odd_tables, mode="base")


def test_incremental_training_embeds_new_word_near_its_topic(spark):
    base_model_df = SkipGram().fit(create_corpus_df(spark, make_topic_texts(900)))
    new_texts = [
        [word.replace("a3", "new") for word in words]
        for words in make_topic_texts(400, "abc")
    ]
    updated = dict(
        SkipGram()
        .fit(create_corpus_df(spark, new_texts), start_from=base_model_df)
        .select("word", "vector")
        .collect()
    )
    assert {word[0] for word in CosineMatrix(updated.items()).nearest("new", 8)} == {
        "a"
    }
    for word, _, vector in base_model_df.collect():
        assert (updated[word] == vector) == (word[0] in "def" or word == "a3")


def test_update_preserves_existing_vocabulary_and_most_neighbors(spark, sample_tables):
    baseline = dict(made_up.read_rows(sample_tables, "word_vectors"))
    rows = training.word_vectors_update(spark, sample_tables).collect()
    assert {row.word for row in rows} > baseline.keys()
    assert all(row.occurrences >= 5 for row in rows if row.word not in baseline)
    assert all(row.vector == baseline[row.word] for row in rows if not row.occurrences)
    assert np.isfinite([row.vector for row in rows]).all()

    before = CosineMatrix(baseline.items())
    after = CosineMatrix((row.word, row.vector) for row in rows if row.word in baseline)
    assert (
        np.mean(
            [
                len({*before.nearest(word, 10)} & {*after.nearest(word, 10)})
                for word in baseline
            ]
        )
        >= 8
    )


def test_update_relearns_removed_words_and_adds_out_of_dictionary_words(
    spark, sample_tables, output
):
    baseline = dict(made_up.read_rows(sample_tables, "word_vectors"))
    dictionary = brute_force.read_word_frequencies(sample_tables)
    counts = Counter(word for words in article_words(sample_tables) for word in words)
    removed_words = sorted(word for word in baseline if counts[word] >= 20)[::6]
    vectors_df = Inputs(spark, sample_tables).vectors()
    save_model(
        vectors_df.where(~vectors_df.word.isin(removed_words)), f"{output}/smaller"
    )
    locations = Locations(sample_tables, f"{output}/smaller")
    model_df = training.word_vectors_update(
        spark, locations, day="2018-08-02", look_back=60
    )
    updated = dict(model_df.select("word", "vector").collect())

    before = CosineMatrix(baseline.items())
    after = CosineMatrix((word, updated[word]) for word in baseline if word in updated)
    overlaps = [
        len({*before.nearest(word, 10)} & {*after.nearest(word, 10)})
        for word in removed_words
        if word in updated
    ]
    assert len(overlaps) >= 10 and np.mean(overlaps) >= 3.5
    added_words = updated.keys() - baseline.keys()
    assert any(len(word) > 1 and word not in dictionary for word in added_words)
    assert (
        pairwise_cosines(np.array([updated[word] for word in added_words])).mean() < 0.3
    )


def test_release_publishes_valid_retrained_model_and_reports_neighbors(
    spark, sample_tables, output
):
    baseline = dict(made_up.read_rows(sample_tables, "word_vectors"))
    report_df = training.model_retrain_release(spark, sample_tables, output=output)
    published = dict(load_model(spark, f"{output}/model").collect())
    segment = ReferenceSegmenter(
        dict.fromkeys([*baseline, *brute_force.read_word_frequencies(sample_tables)], 1)
    ).forward
    texts = [
        segment(text)
        for text in brute_force.contents(sample_tables).values()
        if brute_force.is_trainable(text)
    ]
    counts = Counter(word for words in texts for word in words)
    assert published.keys() == {word for word, count in counts.items() if count >= 5}

    shared_words = baseline.keys() & published.keys()
    old, new = (
        CosineMatrix((word, model[word]) for word in shared_words)
        for model in (baseline, published)
    )
    mean_cosines = dict(
        zip(
            new.words,
            ((new.unit @ new.unit.T).sum(axis=1) - 1) / (len(shared_words) - 1),
        )
    )
    neighbors = {
        word: (old.nearest(word, 10), new.nearest(word, 10)) for word in shared_words
    }
    assert_rows(
        report_df,
        [
            (w, counts[w], a, b, len({*a} & {*b}), float(mean_cosines[w]))
            for w, (a, b) in neighbors.items()
        ],
    )
    assert np.mean(list(mean_cosines.values())) < 0.3
    assert (
        brute_force.overlap_lift(
            [(word, published[word]) for word in shared_words], texts
        )
        >= 1.2
    )
    overall_mean = float(pairwise_cosines(np.array([*published.values()])).mean())
    assert_rows(
        spark.read.parquet(f"{output}/summary").where("in_use"),
        [("successor", len(published), overall_mean, True)],
    )


def test_rejected_release_keeps_current_model_and_writes_report(
    spark, odd_tables, output
):
    report_df = training.model_retrain_release(
        spark, odd_tables, max_mean_cosine=-1.0, output=output
    )
    assert_rows(
        load_model(spark, f"{output}/model"),
        made_up.read_rows(odd_tables, "word_vectors"),
    )
    assert spark.read.parquet(f"{output}/neighbors").count() == report_df.count() > 0
