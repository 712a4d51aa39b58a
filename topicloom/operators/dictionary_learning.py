"""Refine a dictionary by iteratively segmenting a corpus."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.dictionary import DEFAULT_TAG
from topicloom.operators.new_words import NewWordCriteria, discover_compounds
from topicloom.operators.ranking import top_per_group
from topicloom.operators.segmenter import Segmenter
from topicloom.operators.vocabulary import count_vocabulary
from topicloom.runtime import materialize, store


def refit_frequencies(
    texts: DataFrame, dictionary: DataFrame, iterations: int = 3
) -> DataFrame:
    """Run Viterbi training on the ``text`` column and return ``word``, ``tag``, ``old_freq`` and ``freq``.

    Each iteration runs precise segmentation and sets each word's frequency to its token count.
    """
    original = materialize(
        dictionary.selectExpr("word", "tag", "bigint(freq) AS old_freq")
    )
    current = original.withColumn("freq", F.col("old_freq"))
    for _ in range(iterations):
        counts = count_vocabulary(
            texts, Segmenter(current.select("word", "freq"), precise=True)
        )
        current = original.join(
            counts.selectExpr("word", "occurrences AS freq"), "word", "left"
        ).fillna(0, "freq")
    return current


def grow_dictionary(
    texts: DataFrame,
    dictionary: DataFrame,
    iterations: int = 3,
    criteria: NewWordCriteria = NewWordCriteria(),
) -> tuple[DataFrame, DataFrame]:
    """Return the extended dictionary and the new words with their ``iteration``, ``pieces`` and scores.

    Each iteration segments ``text`` and merges sequences of single characters and previously discovered words
    that meet ``criteria``, building long names incrementally. Stops early if no new words are found.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    dictionary = materialize(
        dictionary.selectExpr("word", "tag", "bigint(freq) AS freq", "false AS is_new")
    )
    new_word_dfs = []
    for iteration in range(1, iterations + 1):
        compounds = discover_compounds(
            texts, Segmenter(dictionary.drop("tag"), precise=True), dictionary, criteria
        )
        # Different token sequences can form the same word; deduplicate by keeping the most frequent.
        words = top_per_group(
            compounds, ["word"], [F.desc("occurrences"), F.col("pieces")], 1
        )
        new_words = store(
            words.selectExpr(
                "word",
                f"{iteration} AS iteration",
                "pieces",
                "occurrences",
                "cohesion",
                "freedom",
            ),
            count="count(*)",
        )
        new_word_dfs.append(new_words.rows)
        if not new_words.totals["count"]:
            break
        dictionary = dictionary.union(
            new_words.rows.select(
                "word", F.lit(DEFAULT_TAG), "occurrences", F.lit(True)
            )
        )
    return dictionary.drop("is_new"), reduce(DataFrame.union, new_word_dfs)
