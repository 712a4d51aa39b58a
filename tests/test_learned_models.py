from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests import brute_force, made_up
from tests.comparing import assert_rows
from topicloom.operators.boundaries import BoundaryLearner
from topicloom.operators.classifier import classify, features, train_classifier
from topicloom.operators.dictionary import load_raw_tags
from topicloom.operators.tagging import tag_words
from topicloom.plans import labelled
from topicloom.runtime import materialize
from topicloom.sources.inputs import Inputs


def count_training_tags(tables):
    tag_counts = defaultdict(Counter)
    for _, terms in made_up.read_rows(tables, "tagged_sentences"):
        for term in terms or []:
            if term and term["word"] and term["tag"]:
                tag_counts[brute_force.strip(term["word"])][term["tag"]] += 1
    return dict(tag_counts)


def get_training_names(tag_counts):
    return {
        word: tag
        for word, counts in tag_counts.items()
        for tag in labelled.NAME_TAGS
        if len(word) >= 3 and counts[tag] >= 3 and 2 * counts[tag] > counts.total()
    }


def read_tagged_terms(tables):
    return [
        (key, position, term["word"], term["tag"])
        for key, terms in made_up.read_rows(tables, "tagged_sentences")
        for position, term in enumerate(terms or [], 1)
        if term and term["word"]
    ]


def assert_segments_every_sentence(rows, gold):
    assert_rows(
        [row[:2] for row in rows],
        [(key, "".join(words)) for key, words in gold.items()],
    )
    assert all(all(row.words) and "".join(row.words) == row.text for row in rows)


def test_boundary_model_outperforms_both_dictionary_baselines(
    spark, sample_tables, output
):
    gold = brute_force.true_words(sample_tables)
    reference = brute_force.ReferenceSegmenter(
        brute_force.read_word_frequencies(sample_tables)
    )
    rows = labelled.segment_model_train(spark, sample_tables, output=output).collect()
    assert_segments_every_sentence(rows, gold)
    n_gold, n_predicted, n_correct, f1 = brute_force.score_segmentation(
        [(gold[row.sentence_id], row.words) for row in rows]
    )
    for baseline in (reference.forward, reference.precise):
        assert (
            f1
            > brute_force.score_segmentation(
                [(words, baseline("".join(words))) for words in gold.values()]
            )[3]
            + 0.02
        )
    assert_rows(
        spark.read.parquet(f"{output}/accuracy"),
        [
            (
                n_gold,
                n_predicted,
                n_correct,
                n_correct / n_predicted,
                n_correct / n_gold,
                f1,
            )
        ],
    )

    unlabelled = [
        (-1, " "),
        (-2, None),
        *((key, " ".join("".join(words))) for key, words in gold.items()),
    ]
    learner = BoundaryLearner(Inputs(spark, sample_tables).dictionary())
    texts = spark.createDataFrame(unlabelled, "id long, text string")
    model = spark.read.parquet(f"{output}/model")
    predictions = dict(learner.cut(texts, model).collect())
    assert predictions.pop(-1) == [] and predictions.keys() == gold.keys()
    assert (
        brute_force.score_segmentation(
            [(gold[key], words) for key, words in predictions.items()]
        )[3]
        >= f1
    )


def test_tag_model_outperforms_dictionary_baseline(spark, sample_tables, output):
    lines = [
        [*line.split("\t"), ""]
        for _, _, line in sorted(made_up.read_rows(sample_tables, "dictionary_lines"))
    ]
    dictionary_tags = {
        fields[0].strip(brute_force.PADDING): fields[1].strip(brute_force.PADDING)
        for fields in lines
    }
    rows = labelled.tag_model_train(spark, sample_tables, output=output).collect()
    assert_rows([row[:4] for row in rows], read_tagged_terms(sample_tables))
    labelled_rows = [row for row in rows if row.true_tag is not None]
    assert {row.predicted_tag for row in rows} <= {
        row.true_tag for row in labelled_rows
    }

    def accuracy(subset, predict=lambda row: row.predicted_tag):
        return sum(predict(row) == row.true_tag for row in subset) / len(subset)

    known, unknown = (
        [row for row in labelled_rows if (row.word in dictionary_tags) == is_known]
        for is_known in (True, False)
    )
    assert accuracy(known) > accuracy(known, lambda row: dictionary_tags[row.word])
    assert accuracy(unknown) > 0.8
    expected_metrics = (
        len(labelled_rows),
        accuracy(labelled_rows),
        len(unknown),
        accuracy(unknown),
    )
    assert_rows(spark.read.parquet(f"{output}/accuracy"), [expected_metrics])

    texts = (
        Inputs(spark, sample_tables)
        .tagged_sentences()
        .selectExpr("sentence_id", "terms.word AS words")
    )
    tags = load_raw_tags(Inputs(spark, sample_tables).dictionary_lines())
    model = spark.read.parquet(f"{output}/model")
    predictions = {
        row[:2]: row.tag
        for row in tag_words(texts, "sentence_id", tags, model).collect()
    }
    assert accuracy(labelled_rows, lambda row: predictions[row[:2]]) >= accuracy(
        labelled_rows
    )


def test_saved_models_segment_and_tag_articles(spark, odd_tables, output):
    contents = brute_force.contents(odd_tables)
    labelled.segment_model_train(spark, odd_tables, output=f"{output}/cut")
    segmented = dict(
        labelled.segment_with_learned_model(
            spark, odd_tables, model=f"{output}/cut/model"
        ).collect()
    )
    assert segmented.keys() == contents.keys()
    assert all(
        all(segmented[key]) and "".join(segmented[key]) == brute_force.strip(text)
        for key, text in contents.items()
    )
    assert len({(text, *segmented[key]) for key, text in contents.items()}) == len(
        set(contents.values())
    )
    assert_rows(
        labelled.segment_with_learned_model(spark, odd_tables), segmented.items()
    )

    labelled.tag_model_train(spark, odd_tables, output=f"{output}/tag")
    model_paths = {"cut_model": f"{output}/cut/model", "model": f"{output}/tag/model"}
    tagged = labelled.tag_with_learned_model(spark, odd_tables, **model_paths).collect()
    assert_rows(
        [row[:3] for row in tagged],
        [
            (key, *indexed_word)
            for key in segmented
            for indexed_word in enumerate(segmented[key], 1)
        ],
    )
    assert {row.tag for row in tagged} == {"n", "v"}
    assert_rows(labelled.tag_with_learned_model(spark, odd_tables), tagged)


def test_oov_names_and_numbers_are_tagged_as_single_tokens(spark, sample_tables):
    frequencies = brute_force.read_word_frequencies(sample_tables)
    names = get_training_names(count_training_tags(sample_tables))
    tagged = (
        labelled.tag_with_learned_model(spark, sample_tables)
        .select("word", "tag")
        .distinct()
        .collect()
    )
    oov_terms = {(word, tag) for word, tag in tagged if word not in frequencies}
    assert len(oov_terms & set(names.items())) >= 10
    assert any(
        word.isdigit() and len(word) > 2 and tag == "m" for word, tag in oov_terms
    )


def test_name_index_finds_seen_and_unseen_names(spark, sample_tables, output):
    texts = {
        key: brute_force.strip(text)
        for key, text in brute_force.contents(sample_tables).items()
    }
    rows = sorted(
        labelled.article_name_index(spark, sample_tables, output=output).collect()
    )
    tag_counts = count_training_tags(sample_tables)
    frequencies = brute_force.read_word_frequencies(sample_tables)
    assert all(
        row.word and texts[row.id].startswith(row.word, row.start - 1) for row in rows
    )
    assert all(
        a.id != b.id or a.start + len(a.word) <= b.start for a, b in pairwise(rows)
    )

    mentions = {
        (key, match.start() + 1, name, tag)
        for name, tag in get_training_names(tag_counts).items()
        for key, text in texts.items()
        for match in re.finditer(re.escape(name), text)
    }
    assert len(mentions & set(map(tuple, rows))) >= 0.7 * len(mentions) > 0
    tag_matches = [
        row.tag in tag_counts[row.word] for row in rows if row.word in tag_counts
    ]
    assert sum(tag_matches) >= 0.8 * len(tag_matches)
    assert (
        {row.word for row in rows if len(row.word) > 1}
        - tag_counts.keys()
        - frequencies.keys()
    )
    stored = spark.read.parquet(f"{output}/terms").selectExpr(
        "id", "array_join(terms.word, '')"
    )
    assert_rows(stored, texts.items())


def test_predicts_majority_label_for_unseen_context_and_null_for_untrained_fold(
    spark, either_way
):
    def create_examples(rows):
        df = spark.createDataFrame(
            rows, "fold int, situation string, cue string, label string"
        )
        return df.select("fold", "label", features(df.situation, [df.cue]))

    train_rows = (
        [(0, "x", "usual", "m")] * 9
        + [(0, "x", "telling", "a")] * 4
        + [(0, "y", None, "z"), (1, "y", None, None)]
    )
    test_rows = [
        (1, "x", "new", "m"),
        (1, "x", "telling", "a"),
        (1, "y", "telling", "z"),
        (1, "new", None, "m"),
    ]
    predictions = classify(
        create_examples([*test_rows, (0, "x", "usual", None)]),
        materialize(train_classifier(create_examples(train_rows))),
    )
    assert_rows(predictions, [(label, label) for label in ("m", "a", "z", "m", None)])


def test_boundary_model_does_not_leak_duplicate_sentences_across_folds(spark, tmp_path):
    rng = random.Random(1)
    texts = [chr(0x5000 + i) + chr(0x6000 + i) for i in range(400)]
    random_segmentations = [rng.choice([[text], list(text)]) for text in texts] * 5
    sentences = [
        (key, [(word, "n") for word in words])
        for key, words in enumerate(random_segmentations)
    ]
    rows = labelled.segment_model_train(
        spark, made_up.write_tables(tmp_path, tagged_sentences=sentences)
    ).collect()
    assert sum(
        row.words == random_segmentations[row.sentence_id] for row in rows
    ) / len(rows) == pytest.approx(0.5, abs=0.1)


def test_edge_case_sentences_are_segmented_and_tagged(spark, odd_tables):
    rows = labelled.segment_model_train(spark, odd_tables).collect()
    assert_segments_every_sentence(rows, brute_force.true_words(odd_tables))
    assert_rows(
        labelled.tag_model_train(spark, odd_tables).drop("predicted_tag"),
        read_tagged_terms(odd_tables),
    )


def test_tag_model_does_not_leak_duplicate_sentences_across_folds(spark, tmp_path):
    rng = random.Random(1)
    randomly_tagged = [[(chr(0x5000 + i), rng.choice("nv"))] for i in range(400)]
    tables = made_up.write_tables(
        tmp_path, tagged_sentences=list(enumerate(randomly_tagged * 5))
    )
    rows = labelled.tag_model_train(spark, tables).collect()
    assert sum(row.true_tag == row.predicted_tag for row in rows) / len(
        rows
    ) == pytest.approx(0.5, abs=0.1)


def test_classifier_supports_high_cardinality_labels(spark):
    df = spark.range(1500).selectExpr("0 AS fold", "string(id) AS label")
    examples = df.select("*", features(df.label, []))
    predictions = classify(
        examples.withColumn("fold", examples.fold + 1),
        materialize(train_classifier(examples)),
    )
    assert predictions.where("predicted = label").count() == 1500
