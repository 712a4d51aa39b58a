"""Word vector training jobs. Each overwrites ``model`` in its output directory and returns the saved model."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.dates import DEFAULT_DAY, LOOK_BACK_DAYS, Day, within_days
from topicloom.operators.corpus import extract_short_words, id_in_range
from topicloom.operators.model_reports import summarize_model, compare_neighbors
from topicloom.operators.modes import BASIC, create_segmenter
from topicloom.operators.new_words import discover_words
from topicloom.operators.skipgram import SkipGram
from topicloom.runtime import resolve_output_dir, small_batches
from topicloom.sources.inputs import Inputs, Source
from topicloom.sources.models import has_model, load_model, save_model
from topicloom.sources.sinks import write_table

_log = logging.getLogger(__name__)


def train_on_articles(
    inputs: Inputs, mode: str, where: Column, trainer: SkipGram = SkipGram()
) -> DataFrame:
    """Segment the trainable articles that match ``where`` and train word vectors on them."""
    texts = inputs.training_texts(where=where)
    return trainer.cut_and_fit(
        texts,
        create_segmenter(
            texts, inputs.dictionary_for(mode), mode, inputs.ambiguity_rules()
        ),
    )


def word_vectors_train(
    spark: SparkSession,
    source: Source,
    *,
    mode: str = BASIC,
    lowest: int | None = None,
    highest: int | None = None,
    day: Day = DEFAULT_DAY,
    look_back: int | None = None,
    trainer: SkipGram = SkipGram(),
    output: str | None = None,
) -> DataFrame:
    """Train a vector for every frequent word in the articles.

    Uses all articles by default. ``lowest`` and ``highest`` bound the article ids, and ``look_back``
    restricts the input to ``day`` and that many preceding days.
    """
    where = id_in_range(lowest, highest)
    if look_back is not None:
        where &= within_days(day, look_back)
    vectors = train_on_articles(Inputs(spark, source), mode, where, trainer)
    return save_model(vectors, _model_path(spark, output))


def word_vectors_train_all_sources(
    spark: SparkSession,
    source: Source,
    *,
    trainer: SkipGram = SkipGram(),
    output: str | None = None,
) -> DataFrame:
    """Train one model on articles, crawled files and the line corpus, treating short corpus lines as single words."""
    inputs = Inputs(spark, source)
    short_words = extract_short_words(inputs.corpus_lines()).select(
        F.array("word").alias("words")
    )
    vectors = trainer.cut_and_fit(
        inputs.all_training_texts(), inputs.basic_segmenter(), ready_cut=short_words
    )
    return save_model(vectors, _model_path(spark, output))


def word_vectors_from_split_text(
    spark: SparkSession,
    source: Source,
    *,
    trainer: SkipGram = SkipGram(),
    output: str | None = None,
) -> DataFrame:
    """Train word vectors on the manually segmented sentences, without a dictionary."""
    sentences = Inputs(spark, source).tagged_sentences()
    vectors = trainer.fit(
        sentences.selectExpr("filter(terms.word, word -> word != '') AS words")
    )
    return save_model(vectors, _model_path(spark, output))


def word_vectors_update(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    look_back: int = LOOK_BACK_DAYS,
    trainer: SkipGram = SkipGram(),
    output: str | None = None,
) -> DataFrame:
    """Continue training the stored model on recent articles, adding their frequent new words.

    The model's vocabulary and the words discovered in the recent articles are added to the dictionary, so
    existing and new names are segmented as single tokens. No word is dropped: words without recent
    ``occurrences`` keep their vectors unchanged.
    """
    inputs = Inputs(spark, source)
    stored_model = inputs.vectors()
    recent_texts = inputs.training_texts(where=within_days(day, look_back))
    new_words = discover_words(recent_texts, inputs.dictionary()).select("word")
    segmenter = inputs.basic_segmenter(
        more_words=stored_model.select("word").union(new_words)
    )
    return save_model(
        trainer.cut_and_fit(recent_texts, segmenter, start_from=stored_model),
        _model_path(spark, output),
    )


def model_retrain_release(
    spark: SparkSession,
    source: Source,
    *,
    max_mean_cosine: float = 0.3,
    top: int = 10,
    trainer: SkipGram = SkipGram(),
    output: str | None = None,
) -> DataFrame:
    """Train a candidate model and publish it only if its word vectors are sufficiently distinct.

    The first run saves the source's model as the current ``model``. The candidate replaces it if its mean
    pairwise cosine similarity is below ``max_mean_cosine``; a rejected or interrupted release leaves the
    current model in place.

    Two reports are written whether or not the candidate is accepted: ``summary``, with each model's
    vocabulary size and mean cosine similarity, and ``neighbors``, with the changes in the ``top`` nearest
    neighbors of each word in both models. Returns the ``neighbors`` report.
    """
    output_dir = resolve_output_dir(spark, output)
    inputs = Inputs(spark, source)
    path = f"{output_dir}/model"
    current = (
        load_model(spark, path)
        if has_model(spark, path)
        else save_model(inputs.vectors(), path)
    )
    candidate = trainer.cut_and_fit(
        inputs.training_texts(), inputs.basic_segmenter(more_words=current)
    )

    (old_vocab_size, old_cosine), (new_vocab_size, new_cosine) = summarize_model(
        current
    ), summarize_model(candidate)
    is_accepted = new_cosine is not None and new_cosine < max_mean_cosine
    summary = [
        ("current", old_vocab_size, old_cosine, not is_accepted),
        ("successor", new_vocab_size, new_cosine, is_accepted),
    ]
    summary_schema = "model string, words long, mean_cosine double, in_use boolean"
    with small_batches(spark):
        report = write_table(
            compare_neighbors(current, candidate, top), f"{output_dir}/neighbors"
        )
    if is_accepted:
        save_model(candidate, path)
    else:
        _log.warning(
            "the successor is refused: its mean cosine is %s, not below %s",
            new_cosine,
            max_mean_cosine,
        )
    write_table(
        spark.createDataFrame(summary, summary_schema).coalesce(1),
        f"{output_dir}/summary",
    )
    return report


def _model_path(spark: SparkSession, output: str | None) -> str:
    return f"{resolve_output_dir(spark, output)}/model"
