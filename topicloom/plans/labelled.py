"""Jobs that train and evaluate on manually segmented and tagged (gold) sentences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.text import strip_white_space
from topicloom.operators.boundaries import (
    BoundaryLearner,
    evaluate_segmentation,
    prepare_gold_sentences,
)
from topicloom.operators.classifier import train_classifier
from topicloom.operators.dictionary import load_raw_tags
from topicloom.operators.folds import assign_fold
from topicloom.operators.modes import BASIC, PRECISE, segment
from topicloom.operators.tagging import (
    predict_held_out_tags,
    build_labelled_examples,
    evaluate_tagging,
    tag_words,
    to_term_lists,
)
from topicloom.runtime import materialize, resolve_output_dir
from topicloom.sources.inputs import Inputs, Source
from topicloom.sources.models import read_model_table
from topicloom.sources.sinks import write_table

# Named-entity tags for persons, places and organisations.
NAME_TAGS = ("nr", "ns", "nt")


def segment_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the basic and precise segmentation modes against the gold sentences."""
    inputs = Inputs(spark, source)
    sentences = prepare_gold_sentences(inputs.tagged_sentences())
    basic_metrics, precise_metrics = (
        evaluate_segmentation(segment(sentences, dictionary, mode)).withColumn(
            "mode", F.lit(mode)
        )
        for mode, dictionary in (
            (BASIC, inputs.dictionary_words()),
            (PRECISE, inputs.dictionary()),
        )
    )
    return basic_metrics.union(precise_metrics).select(
        "mode", "true_words", "cut_words", "correct", "f1"
    )


def segment_model_train(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Train a word boundary model that keeps out-of-dictionary names and numbers as single tokens.

    Returns the out-of-fold segmentation of every sentence. Writes those ``held_out`` predictions, their
    ``accuracy``, and the ``model``, which ``segment_with_learned_model`` applies to the articles.
    """
    output_dir = resolve_output_dir(spark, output)
    inputs = Inputs(spark, source)
    sentences = materialize(_load_sentences_with_folds(inputs)).where("text != ''")
    learner = BoundaryLearner(inputs.dictionary())
    model = write_table(learner.train(sentences), f"{output_dir}/model")
    segmented = write_table(learner.cut(sentences, model), f"{output_dir}/held_out")
    write_table(evaluate_segmentation(segmented), f"{output_dir}/accuracy")
    return segmented.selectExpr(
        "sentence_id", "concat_ws('', true_words) AS text", "words"
    )


def segment_with_learned_model(
    spark: SparkSession, source: Source, *, model: str | None = None
) -> DataFrame:
    """Segment every article with the boundary model, keeping out-of-dictionary names and numbers as single tokens.

    ``model`` is the path to a model saved by ``segment_model_train``. If omitted, a model is trained first.
    """
    inputs = Inputs(spark, source)
    learner = BoundaryLearner(inputs.dictionary())
    weights = (
        read_model_table(spark, model)
        if model
        else learner.train(_load_sentences_with_folds(inputs))
    )
    return learner.cut(inputs.article_texts("id"), weights)


def tag_model_train(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Train a part-of-speech tagger for out-of-dictionary words and words whose tag depends on context.

    Returns the out-of-fold tag of every word, with whole sentences held out. Writes those ``held_out`` tags,
    their ``accuracy``, and the ``model``, which ``tag_with_learned_model`` applies to the articles.
    """
    output_dir = resolve_output_dir(spark, output)
    inputs = Inputs(spark, source)
    dictionary = load_raw_tags(inputs.dictionary_lines())
    examples = materialize(
        build_labelled_examples(inputs.tagged_sentences(), "sentence_id", dictionary)
    )
    model = write_table(train_classifier(examples), f"{output_dir}/model")
    tagged = write_table(
        predict_held_out_tags(examples, model), f"{output_dir}/held_out"
    )
    write_table(evaluate_tagging(tagged), f"{output_dir}/accuracy")
    return tagged.select("sentence_id", "position", "word", "true_tag", "predicted_tag")


def tag_with_learned_model(
    spark: SparkSession,
    source: Source,
    *,
    cut_model: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Segment every article with the boundary model and tag all words, including out-of-dictionary ones.

    ``cut_model`` and ``model`` are paths to models saved by ``segment_model_train`` and ``tag_model_train``,
    respectively. Any omitted model is trained first.
    """
    inputs = Inputs(spark, source)
    dictionary = materialize(load_raw_tags(inputs.dictionary_lines()))
    weights = (
        read_model_table(spark, model)
        if model
        else materialize(_train_tag_model(inputs, dictionary))
    )
    return tag_words(
        segment_with_learned_model(spark, source, model=cut_model),
        "id",
        dictionary,
        weights,
    )


def article_name_index(
    spark: SparkSession,
    source: Source,
    *,
    tags: Sequence[str] = NAME_TAGS,
    output: str | None = None,
) -> DataFrame:
    """Index named entities (persons, places, organisations) in all articles, including out-of-dictionary names.

    Writes the trained ``cut_model`` and ``tag_model``, each article's ``terms``, and ``names``. Returns ``names``,
    where ``start`` is the name's 1-based position in the article content after whitespace removal.
    """
    output_dir = resolve_output_dir(spark, output)
    inputs = Inputs(spark, source)
    learner = BoundaryLearner(inputs.dictionary())
    dictionary = materialize(load_raw_tags(inputs.dictionary_lines()))
    segmentation_model = write_table(
        learner.train(_load_sentences_with_folds(inputs)), f"{output_dir}/cut_model"
    )
    tag_model = write_table(
        _train_tag_model(inputs, dictionary), f"{output_dir}/tag_model"
    )
    tagged = tag_words(
        learner.cut(inputs.article_texts("id"), segmentation_model),
        "id",
        dictionary,
        tag_model,
        per_text=True,
    )
    terms = write_table(to_term_lists(tagged), f"{output_dir}/terms")
    names = terms.selectExpr("id", "inline(terms)").where(F.col("tag").isin(*tags))
    return write_table(names, f"{output_dir}/names")


def _train_tag_model(inputs: Inputs, dictionary: DataFrame) -> DataFrame:
    """Train a tagger on whitespace-stripped words, since segmenter output never contains whitespace."""
    stripped_terms = F.transform(
        "terms", lambda term: term.withField("word", strip_white_space(term["word"]))
    )
    sentences = inputs.tagged_sentences().withColumn("terms", stripped_terms)
    return train_classifier(
        build_labelled_examples(sentences, "sentence_id", dictionary)
    )


def _load_sentences_with_folds(inputs: Inputs) -> DataFrame:
    return prepare_gold_sentences(inputs.tagged_sentences()).select(
        "*", assign_fold("text")
    )
