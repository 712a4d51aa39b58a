"""Update the training corpus, word counts and keywords from a stream of articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicloom.functions.dates import to_day_column
from topicloom.functions.text import is_trainable
from topicloom.operators.keywords import MIN_TERM_LENGTH, KeywordExtractor
from topicloom.operators.segmenter import Segmenter
from topicloom.runtime import materialize, repartition_if_small
from topicloom.sources.batch_tables import BatchTable, KeyedTable
from topicloom.streaming.runner import batch_writer


def corpus_table(spark: SparkSession, base_dir: str) -> BatchTable:
    """Return the training corpus table."""
    return BatchTable(
        spark, f"{base_dir}/corpus", "id bigint, day date, words array<string>"
    )


def vocabulary_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the word count table. Rare words are retained because they may become frequent later."""
    schema = "word string, occurrences bigint, articles bigint, first_day date"
    return KeyedTable(spark, f"{base_dir}/vocabulary", schema, ["word"])


def keywords_table(spark: SparkSession, base_dir: str) -> BatchTable:
    """Return the article keywords table."""
    schema = "id bigint, word string, rank int, score_share double, freq_share double"
    return BatchTable(spark, f"{base_dir}/keywords", schema)


def append_to_corpus(
    articles_df: DataFrame,
    segmenter: Segmenter,
    corpus: BatchTable,
    vocabulary: KeyedTable,
) -> DataStreamWriter:
    """Tokenize the stream's trainable articles, append them to the corpus and update the vocabulary counts."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        corpus.append(batch_id, segmenter.words(repartition_if_small(batch_df, "id")))
        if vocabulary.has(batch_id):
            return
        # Explode each article's tokens (for term frequency), followed by its distinct tokens (for document frequency).
        words_df = corpus.read([batch_id]).selectExpr(
            "day",
            "size(words) AS running",
            "posexplode(concat(words, array_distinct(words))) AS (place, word)",
        )
        counts_df = words_df.selectExpr(
            "word",
            "int(place < running) AS occurrences",
            "int(place >= running) AS articles",
            "day AS first_day",
        )
        delta_df = materialize(_totals(counts_df))
        vocabulary.upsert(
            batch_id,
            _totals(delta_df.union(vocabulary.read(matching=delta_df.select("word")))),
        )

    texts_df = articles_df.where(is_trainable("content")).select(
        "id", to_day_column(), F.col("content").alias("text")
    )
    return batch_writer(texts_df, write_batch)


def append_keywords(
    articles_df: DataFrame,
    segmenter: Segmenter,
    extractor: KeywordExtractor,
    top_k: int,
    keywords: BatchTable,
) -> DataStreamWriter:
    """Append the ``top_k`` highest-ranked keywords for each article in the stream."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        word_counts_df = segmenter.word_counts(
            repartition_if_small(batch_df, "id"), MIN_TERM_LENGTH
        )
        keywords.append(batch_id, extractor.keywords(word_counts_df, "id", top_k))

    return batch_writer(articles_df.selectExpr("id", "content AS text"), write_batch)


def _totals(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("articles").alias("articles"),
        F.min("first_day").alias("first_day"),
    )
