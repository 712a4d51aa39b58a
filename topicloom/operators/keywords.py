"""TF-IDF keyword extraction. ``term_counts`` has one row per text, with its bag of words in ``counts``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.operators.ranking import order_by_score, top_per_group
from topicloom.operators.segmenter import Segmenter
from topicloom.operators.vocabulary import count_vocabulary, explode_word_counts
from topicloom.runtime import materialize_lookup_table, store

# Single-character tokens are mostly punctuation and particles, so they are never keywords.
MIN_TERM_LENGTH = 2
# When normalizing, a score or frequency total below this threshold is replaced by 1.
_NEGLIGIBLE_SUM = 0.1


def document_frequencies(texts: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Count the ``documents`` containing each ``word``. The empty-string row holds the total document count."""
    return count_vocabulary(texts, segmenter).selectExpr(
        "word", "articles AS documents"
    )


class KeywordExtractor:
    """Scores texts using ``document_frequencies``, which may come from a different corpus."""

    def __init__(self, frequencies: DataFrame):
        self._frequencies = store(frequencies, documents="coalesce(max(documents), 0)")

    def keywords(
        self,
        term_counts: DataFrame,
        key: str,
        top_k: int,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return each text's ``top_k`` terms with their ``rank``, optionally restricted to the words in ``among``.

        The words in ``among`` must be distinct. ``score_share`` and ``freq_share`` are a term's score and
        occurrence count, normalized over the text's selected terms.
        """
        terms = explode_word_counts(term_counts.select(key, "counts"))
        if among is None:
            terms = terms.join(self._frequencies.for_join(), "word", "left")
        else:
            # Join the terms only once: Spark does not split a skewed key between two joins on that key.
            terms = terms.join(
                materialize_lookup_table(
                    among.select("word").join(self._frequencies.rows, "word", "left")
                ),
                "word",
            )
        scored = terms.withColumn(
            "score", _tf_idf(self._frequencies.totals["documents"])
        )
        top_terms = top_per_group(scored, [key], order_by_score("score", "word"), top_k)
        shares = _normalize_by_key("score", key).alias(
            "score_share"
        ), _normalize_by_key("occurrences", key).alias("freq_share")
        return top_terms.select(key, "word", "rank", *shares)


def keywords_per_day(term_counts: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` terms per ``day``, treating each day's texts as a single document."""
    terms = term_counts.select(
        "day", F.explode_outer("counts").alias("word", "occurrences")
    )
    daily_counts = store(
        terms.groupBy("day", "word").agg(F.sum("occurrences").alias("occurrences")),
        days="size(collect_set(day))",
    )
    scored = (
        daily_counts.rows.where("word IS NOT NULL")
        .selectExpr("*", "count(*) OVER (PARTITION BY word) AS documents")
        .withColumn("score", _tf_idf(daily_counts.totals["days"]))
    )
    top_terms = top_per_group(scored, ["day"], order_by_score("score", "word"), top_k)
    return top_terms.select("day", "word", "rank", "occurrences", "score")


def _tf_idf(num_documents: int) -> Column:
    return F.col("occurrences") * F.log(
        (num_documents + 1) / F.expr("coalesce(documents, 0) + 1")
    )


def _normalize_by_key(value_col: str, key: str) -> Column:
    total_sql = f"sum({value_col}) OVER (PARTITION BY `{key}`)"
    return F.expr(f"{value_col} / if({total_sql} < {_NEGLIGIBLE_SUM}, 1, {total_sql})")
