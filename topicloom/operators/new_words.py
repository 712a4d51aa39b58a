"""Discovery of out-of-vocabulary words.

An n-gram is likely a word if its parts are strongly associated and it occurs in varied contexts. Its
*cohesion* is the minimum pointwise mutual information (PMI) over its binary splits. Its *freedom* is
the smaller of its left and right branching entropy, with a text boundary counted as an extra symbol.
Its *score* is the sum of the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.functions.grams import (
    MAX_GRAM_LENGTH,
    count_grams,
    count_adjacent_symbols,
    score_repeated_ngrams,
)
from topicloom.functions.matching import is_han, text_batches
from topicloom.operators.lexicon import Columns, sanitize_texts
from topicloom.operators.ranking import order_by_score, top_overall, top_per_group
from topicloom.operators.segmenter import SegmentedBatch, Segmenter
from topicloom.operators.sieve import BloomFilter
from topicloom.runtime import store

# Placeholder ("none") shown in the editors' report when a text has no new words.
NOTHING_NEW = "无"


@dataclass(frozen=True)
class NewWordCriteria:
    """Thresholds an n-gram must meet to qualify as a new word in a corpus."""

    max_length: int = MAX_GRAM_LENGTH
    min_occurrences: int = 5
    min_cohesion: float = 4.0
    min_freedom: float = 1.0

    def __post_init__(self) -> None:
        if not 2 <= self.max_length <= MAX_GRAM_LENGTH:
            raise ValueError(f"max_length must be from 2 to {MAX_GRAM_LENGTH}")


class _GramExpressions(NamedTuple):
    """SQL expressions for a ``gram``'s length in units, its prefix and suffix split at ``cut``, and its word."""

    size: str
    head: str
    tail: str
    word: str


_PACKED_CHARACTERS = _GramExpressions(
    size="length(hex(gram)) DIV 4",
    head="shiftrightunsigned(gram, 16 * (size - cut))",
    tail="gram & (shiftleft(1L, 16 * (size - cut)) - 1)",
    word="decode(unhex(hex(gram)), 'UTF-16BE')",
)
_SPACED_PIECES = _GramExpressions(
    size="size(split(gram, ' '))",
    head="substring_index(gram, ' ', cut)",
    tail="substring_index(gram, ' ', cut - size)",
    word="replace(gram, ' ')",
)


def discover_words(
    texts: DataFrame, known: DataFrame, criteria: NewWordCriteria = NewWordCriteria()
) -> DataFrame:
    """Find all Han character n-grams in the ``text`` column that meet ``criteria`` and are not in ``known``.

    Returns ``word``, ``occurrences``, ``cohesion``, ``freedom`` and ``score``. The first pass only counts
    n-grams. Contexts have much higher cardinality, so a second pass counts them for the remaining candidates only.
    Counting needs far more memory than the text, so tasks emit partial counts for small batches and Spark sums them.
    """
    texts = sanitize_texts(texts.select("text"))
    max_length = criteria.max_length

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, text in text_batches(batches):
            yield from count_grams(text, max_length)

    counts = (
        texts.mapInArrow(count_batch_ngrams, "gram long, seen long")
        .groupBy("gram")
        .agg(F.sum("seen").alias("occurrences"))
    )
    candidates = store(
        _find_candidates(counts, _PACKED_CHARACTERS, known, criteria), count="count(*)"
    )
    bloom_filter = BloomFilter(
        candidates.rows.select("gram"), candidates.totals["count"]
    )

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text in text_batches(batches):
            yield from count_adjacent_symbols(text, max_length, bloom_filter.passes)

    entropies = _compute_branching_entropy(
        texts.mapInArrow(count_contexts, "gram long, side int, symbol int, seen long")
    ).drop("occurrences")
    return _filter_by_branching_entropy(
        entropies.join(candidates.for_join(), "gram"), criteria
    ).drop("gram")


def discover_compounds(
    texts: DataFrame,
    segmenter: Segmenter,
    known: DataFrame,
    criteria: NewWordCriteria = NewWordCriteria(),
) -> DataFrame:
    """Find new words like ``discover_words``, but over n-grams of loose tokens; also return their ``pieces``.

    Loose tokens are single Han characters and words flagged ``is_new`` in the segmenter's dictionary.
    """
    max_length = criteria.max_length
    ngrams = segmenter.scan(
        texts.select("text"),
        lambda batch: _extract_loose_ngrams(batch, max_length),
        "gram string, before string, after string",
    )
    contexts = ngrams.selectExpr(
        "gram",
        "posexplode(if(before IS NULL, array(NULL), array(before, after))) AS (side, symbol)",
        "1 AS seen",
    )
    words = _filter_by_branching_entropy(
        _find_candidates(
            _compute_branching_entropy(contexts), _SPACED_PIECES, known, criteria
        ),
        criteria,
    )
    return words.withColumn("pieces", F.split("gram", " ")).drop("gram")


def top_new_words(new_words: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` new words with their ``rank``, or one row with an empty word if there are none."""
    metric_cols = ["occurrences", "cohesion", "freedom", "score"]
    placeholder = new_words.sparkSession.range(1, numPartitions=1).select(
        F.lit(""), *(F.lit(0) for _ in metric_cols)
    )
    candidates = new_words.select("word", *metric_cols).union(placeholder)
    ranked = top_overall(
        candidates, [F.col("occurrences") == 0, *order_by_score("score", "word")], count
    )
    return ranked.where("occurrences > 0 OR rank = 1").select(
        "word", "rank", *metric_cols
    )


def exclude_listed_words(top_words: DataFrame, excluded_words: DataFrame) -> DataFrame:
    """Remove ``excluded_words`` from the ranked lists in ``top_words`` without refilling them.

    This may leave a list empty. Only lists that had no new words to begin with report ``NOTHING_NEW``.
    """
    filtered = top_words.join(
        excluded_words.select("word").where("word != ''"), "word", "left_anti"
    )
    return filtered.select(top_words.columns).replace("", NOTHING_NEW, "word")


def new_words_per_text(
    texts: DataFrame,
    key: str,
    known: DataFrame,
    count: int,
    max_length: int = MAX_GRAM_LENGTH,
) -> DataFrame:
    """Return ``rank``, ``word`` and ``score`` for each text's top ``count`` new words, scored within that text.

    A word needs at least two distinct adjacent symbols on each side. A text with no new words yields one
    row with an empty word. Counting is local to each text, so only the candidates are shuffled.
    """

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, text in text_batches(batches):
            yield pa.record_batch(
                {
                    key: batch[key],
                    "word": [""] * len(batch),
                    "score": np.zeros(len(batch)),
                }
            )
            for row_indices, words, scores in score_repeated_ngrams(text, max_length):
                yield pa.record_batch(
                    {key: batch[key].take(row_indices), "word": words, "score": scores}
                )

    schema = StructType(
        [texts.schema[key], *StructType.fromDDL("word string, score double")]
    )
    candidates = sanitize_texts(texts.select(key, "text")).mapInArrow(
        extract_candidates, schema
    )
    # Every text has an empty-word row, so salt its join key to avoid skew. Words contain no tabs, so it never matches.
    salted_key = F.when(
        F.col("word") == "", F.concat(F.lit("\t"), F.col(key).cast("string"))
    ).otherwise(F.col("word"))
    new_words = candidates.join(
        known.selectExpr("word AS listed"), salted_key == F.col("listed"), "left_anti"
    )
    ranked = top_per_group(
        new_words, [key], [F.col("word") == "", *order_by_score("score", "word")], count
    )
    return ranked.where("word != '' OR rank = 1").select(key, "rank", "word", "score")


def _find_candidates(
    ngrams: DataFrame,
    gram_exprs: _GramExpressions,
    known: DataFrame,
    criteria: NewWordCriteria,
) -> DataFrame:
    """Keep unknown ``ngrams`` that meet the frequency and cohesion thresholds, adding ``word`` and ``cohesion``.

    Every part of a frequent n-gram is also frequent, so rare n-grams can be pruned first.
    """
    sized_ngrams = ngrams.withColumn("size", F.expr(gram_exprs.size).cast("int"))
    counts = store(
        sized_ngrams.where(f"occurrences >= {criteria.min_occurrences} OR size = 1"),
        units="coalesce(sum(if(size = 1, occurrences, 0)), 0)",
    )
    part_counts = (
        counts.for_join()
        .where(F.col("size") < criteria.max_length)
        .select("gram", "occurrences")
    )
    return (
        counts.rows.where("size > 1")
        .selectExpr("*", "explode(sequence(1, size - 1)) AS cut")
        .selectExpr(
            *ngrams.columns, f"{gram_exprs.head} AS head", f"{gram_exprs.tail} AS tail"
        )
        .join(part_counts.toDF("head", "heads"), "head")
        .join(part_counts.toDF("tail", "tails"), "tail")
        .groupBy(ngrams.columns)
        .agg(
            F.expr(
                f"min(ln(occurrences * {counts.totals['units']}D / (double(heads) * tails))) AS cohesion"
            )
        )
        .where(F.col("cohesion") >= criteria.min_cohesion)
        .withColumn("word", F.expr(gram_exprs.word))
        .join(known.select("word"), "word", "left_anti")
    )


def _compute_branching_entropy(contexts: DataFrame) -> DataFrame:
    """Compute each ``gram``'s ``occurrences`` and ``freedom`` from ``seen`` counts per ``side`` and ``symbol``.

    The entropy of counts c with total n is ln(n) - sum(c ln c) / n, so only sum aggregations are needed.
    """
    return (
        contexts.groupBy("gram", "side", "symbol")
        .agg(F.sum("seen").alias("seen"))
        .groupBy("gram")
        .agg(
            F.expr("sum(seen) FILTER (WHERE side = 0) AS occurrences"),
            F.expr("sum(seen * ln(seen)) FILTER (WHERE side = 0) AS before"),
            F.expr("sum(seen * ln(seen)) FILTER (WHERE side = 1) AS after"),
        )
        .selectExpr(
            "gram",
            "occurrences",
            "ln(occurrences) - greatest(before, after) / occurrences AS freedom",
        )
    )


def _filter_by_branching_entropy(
    candidates: DataFrame, criteria: NewWordCriteria
) -> DataFrame:
    filtered = candidates.where(F.col("freedom") >= criteria.min_freedom)
    return filtered.selectExpr(
        "word",
        "gram",
        "occurrences",
        "cohesion",
        "freedom",
        "cohesion + freedom AS score",
    )


def _extract_loose_ngrams(batch: SegmentedBatch, max_length: int) -> Columns:
    """Extract space-joined n-grams of loose tokens with their previous and next tokens (null for unigrams)."""
    words = batch.words()
    row_indices = batch.text.rows_at(batch.starts)
    is_new = batch.lookup("is_new").fill_null(False).to_numpy(zero_copy_only=False)
    is_loose = is_new | (
        (batch.lengths() == 1) & is_han(batch.text.points[batch.starts])
    )
    is_text_boundary = np.diff(row_indices, prepend=-1, append=-1) != 0
    extends_ngram = np.append(is_loose, False) & ~is_text_boundary

    starts = np.flatnonzero(is_loose)
    nulls = pa.nulls(len(starts), words.type)
    ngrams = [(words.take(starts), nulls, nulls)]
    for length in range(2, max_length + 1):
        starts = starts[extends_ngram[starts + length - 1]]
        gram = pc.binary_join_element_wise(
            *(words.take(starts + offset) for offset in range(length)), " "
        )
        before = words.take(pa.array(starts - 1, mask=is_text_boundary[starts]))
        after = words.take(
            pa.array(starts + length, mask=is_text_boundary[starts + length])
        )
        ngrams.append((gram, before.fill_null(""), after.fill_null("")))
    return [pa.concat_arrays(column) for column in zip(*ngrams)]
