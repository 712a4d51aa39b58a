"""Part-of-speech tagging trained on manually annotated sentences.

A word's tag is predicted from its dictionary tag, the word itself, its first and last characters
(for out-of-dictionary words), and the dictionary tags of adjacent words. The ``situation`` column holds
the word's *base tag*: its dictionary tag, or a word-shape fallback if it is not in the dictionary.

Texts are tagged in *packs*: dictionary-encoded rows that hold whole texts as token IDs, along with their distinct
words and distinct base tag bigrams. This avoids sorting or shuffling individual tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from topicloom.functions.batches import (
    to_list_array,
    to_contiguous_array,
    split_by_size,
    sizes_to_offsets,
)
from topicloom.functions.text import character_class
from topicloom.operators.blocks import map_with_entries
from topicloom.operators.classifier import (
    FeatureWeights,
    classify,
    features,
    map_with_weights,
)
from topicloom.operators.folds import UNSEEN_FOLD, assign_fold
from topicloom.runtime import (
    materialize_lookup_table,
    materialize,
    get_parallelism,
    small_batches,
)

_PACK_WORDS = 200_000
_PACKS_PER_TASK = 8
# Tokens are ``vocabulary`` indices in the smallest integer type that fits. ``kinds`` holds each word's base tag ID,
# ``sizes`` the number of entries per text, and ``gaps`` the indices of empty entries in the flattened texts.
_PACK_SCHEMA = """sizes array<int>, gaps array<int>, tokens binary, kinds array<int>,
    vocabulary array<struct<word: string, listed: boolean, situation: string>>,
    pairs array<struct<before: string, after: string>>"""
_TERMS_SCHEMA = (
    "terms array<struct<position: int, start: int, word: string, tag: string>>"
)


def build_labelled_examples(
    sentences: DataFrame, key_col: str, dictionary: DataFrame
) -> DataFrame:
    """Build one classifier example per non-empty word in the annotated ``terms``, with its tag as the ``label``."""
    fold = assign_fold(F.expr("filter(terms.word, word -> word != '')"))
    terms = sentences.select(key_col, fold, "terms").select(
        key_col, "fold", F.posexplode("terms").alias("place", "term")
    )
    return _build_examples(
        terms.selectExpr(key_col, "fold", "place", "term.word", "term.tag AS label"),
        key_col,
        dictionary,
    )


def predict_held_out_tags(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return each labelled word with its ``true_tag`` and a ``predicted_tag`` made with its sentence held out."""
    return classify(examples, model).withColumnsRenamed(
        {"label": "true_tag", "predicted": "predicted_tag"}
    )


def evaluate_tagging(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of ``predict_held_out_tags``, overall and for out-of-dictionary words."""
    is_correct_sql = "int(true_tag <=> predicted_tag)"
    return predictions.where("true_tag IS NOT NULL").selectExpr(
        "count(*) AS words",
        f"avg({is_correct_sql}) AS accuracy",
        "count_if(NOT listed) AS unlisted_words",
        f"avg({is_correct_sql}) FILTER (WHERE NOT listed) AS unlisted_accuracy",
    )


def tag_words(
    texts: DataFrame,
    key_col: str,
    dictionary: DataFrame,
    model: DataFrame,
    per_text: bool = False,
) -> DataFrame:
    """Tag segmented text, returning ``position``, ``word`` and ``tag`` for each non-empty entry of ``words``.

    With ``per_text``, return one row per text, whose ``terms`` also include a 1-based character offset, ``start``.
    """

    def pack_batches(
        batches: Iterable[pa.RecordBatch], entries: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_by_size(
                pc.list_value_length(batch["words"]).to_numpy(), _PACK_WORDS
            ):
                yield _pack_texts(batch[row_slice], entries)

    def tag_packs(
        packs: pa.RecordBatch, weights: FeatureWeights
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(_tag_pack(packs[i : i + 1], weights), [key_col, "terms"])
            for i in range(len(packs))
        )

    def build_word_features(entry: Column) -> Column:
        return F.slice(
            _build_features(entry["situation"], entry["word"], entry["listed"]), 1, 4
        )

    def build_bigram_features(bigram: Column) -> Column:
        before, after = bigram["before"], bigram["after"]
        return F.array(
            _build_features(after, before=before)[4],
            _build_features(before, after=after)[5],
        )

    words = F.coalesce("words", F.array())
    with_fallback_tags = texts.select(
        F.col(key_col).alias("key"),
        words.alias("words"),
        F.transform(words, _classify_unknown_word).alias("guesses"),
    )
    keys_field = StructField("texts", ArrayType(texts.schema[key_col].dataType))
    pack_schema = StructType([keys_field, *StructType.fromDDL(_PACK_SCHEMA)])
    dictionary_tags = materialize(dictionary.select("word", "tag"))
    with small_batches(texts.sparkSession):
        packs = materialize(
            map_with_entries(
                with_fallback_tags,
                F.col("words"),
                dictionary_tags,
                pack_batches,
                pack_schema,
            )
        )
    # The Python worker receives all of a task's packs in one batch, so keep partitions small.
    packs = packs.repartition(
        max(packs.count() // _PACKS_PER_TASK, get_parallelism(texts.sparkSession)),
        "texts",
    )
    hashed_features = F.flatten(
        F.concat(
            F.transform("vocabulary", build_word_features),
            F.transform("pairs", build_bigram_features),
        )
    )
    featurized = packs.withColumns(
        {
            "fold": F.lit(UNSEEN_FOLD),
            "features": hashed_features,
            "vocabulary": F.col("vocabulary.word"),
        }
    )
    output_schema = StructType(
        [texts.schema[key_col], *StructType.fromDDL(_TERMS_SCHEMA)]
    )
    tagged = map_with_weights(
        featurized.drop("pairs"),
        model.where(F.col("fold") == UNSEEN_FOLD),
        tag_packs,
        output_schema,
    )
    return (
        tagged
        if per_text
        else tagged.selectExpr(key_col, "inline(terms)").drop("start")
    )


def to_term_lists(tagged: DataFrame) -> DataFrame:
    """Project the ``terms`` of per-text tagging output to ``start``, ``word`` and ``tag``, preserving word order."""
    return tagged.withColumn(
        "terms", F.arrays_zip("terms.start", "terms.word", "terms.tag")
    )


def _pack_texts(texts: pa.RecordBatch, dictionary: pa.Table) -> pa.RecordBatch:
    flat_words = texts["words"].flatten()
    empty_indices = np.flatnonzero(
        pc.binary_length(flat_words).fill_null(0).to_numpy() == 0
    )
    sizes = pc.list_value_length(texts["words"]).to_numpy()
    token_indices, lengths = _locate_tokens(sizes, empty_indices)

    encoded_words = flat_words.take(token_indices).dictionary_encode()
    tokens = encoded_words.indices.to_numpy()
    sample_indices = np.empty(len(encoded_words.dictionary), np.int64)
    sample_indices[tokens] = token_indices
    tags = to_contiguous_array(dictionary["tag"]).take(
        pc.index_in(
            encoded_words.dictionary, value_set=to_contiguous_array(dictionary["word"])
        )
    )
    base_tags = pc.coalesce(tags, texts["guesses"].flatten().take(sample_indices))

    encoded_tags = base_tags.dictionary_encode()
    tag_ids = encoded_tags.indices.to_numpy()
    tag_names = encoded_tags.dictionary
    bigrams, _ = _find_distinct_bigrams(tag_ids, tokens, lengths)
    vocabulary = [encoded_words.dictionary, tags.is_valid(), base_tags]
    pack = {
        "texts": texts["key"],
        "sizes": sizes.astype(np.int32),
        "gaps": empty_indices.astype(np.int32),
        "kinds": tag_ids,
        "vocabulary": pa.StructArray.from_arrays(
            vocabulary, ["word", "listed", "situation"]
        ),
        "pairs": pa.StructArray.from_arrays(
            [*map(tag_names.take, bigrams)], ["before", "after"]
        ),
    }
    batch = pa.record_batch(
        {name: to_list_array([0, len(values)], values) for name, values in pack.items()}
    )
    return batch.add_column(
        3,
        "tokens",
        pa.array([tokens.astype(np.min_scalar_type(len(tag_ids))).tobytes()]),
    )


def _locate_tokens(
    sizes: np.ndarray, empty_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the non-empty entries and their count per text."""
    token_indices = np.delete(np.arange(sizes.sum()), empty_indices)
    return token_indices, np.diff(
        np.searchsorted(token_indices, sizes_to_offsets(sizes))
    )


def _find_distinct_bigrams(
    tag_ids: np.ndarray, tokens: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tag bigrams as a 2 x N array, and the index of the bigram ending at each token (or -1)."""
    token_tags = tag_ids.astype(np.int64)[tokens]
    radix = max(len(tag_ids), 1)
    end_indices = np.delete(
        np.arange(len(tokens)), sizes_to_offsets(lengths)[:-1][lengths > 0]
    )
    bigrams = pa.array(
        token_tags[end_indices - 1] * radix + token_tags[end_indices]
    ).dictionary_encode()
    bigram_ids = np.full(len(tokens), -1, np.int32)
    bigram_ids[end_indices] = bigrams.indices.to_numpy()
    return np.stack(np.divmod(bigrams.dictionary.to_numpy(), radix)), bigram_ids


def _tag_pack(pack: pa.RecordBatch, weights: FeatureWeights) -> list[pa.Array]:
    """Tag one pack and return its text keys and their tagged terms."""
    sizes, empty_indices, tag_ids = (
        pack[name].flatten().to_numpy() for name in ("sizes", "gaps", "kinds")
    )
    tokens = np.frombuffer(pack["tokens"][0].as_py(), np.min_scalar_type(len(tag_ids)))
    token_indices, lengths = _locate_tokens(sizes, empty_indices)
    _, bigram_ids = _find_distinct_bigrams(tag_ids, tokens, lengths)
    vocabulary = pack["vocabulary"].flatten()
    feature_indices = weights.find(pack["keys"])
    word_features, bigram_features, bias_feature = np.split(
        feature_indices, [4 * len(vocabulary), -1]
    )
    prev_features, next_features = (
        np.append(bigram_features, np.int32([-1, -1])).reshape(-1, 2).T
    )
    token_features = [
        word_features.reshape(-1, 4)[tokens],
        prev_features[bigram_ids],
        next_features[np.roll(bigram_ids, -1)],
        bias_feature.repeat(len(tokens)),
    ]

    words = vocabulary.take(tokens)
    offsets = sizes_to_offsets(lengths)
    text_starts = np.repeat(offsets[:-1], lengths)
    char_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    terms = {
        "position": (
            token_indices - np.repeat(sizes_to_offsets(sizes)[:-1], lengths) + 1
        ).astype(np.int32),
        "start": (char_offsets[:-1] - char_offsets[text_starts] + 1).astype(np.int32),
        "word": words,
        "tag": weights.decide(np.column_stack(token_features)),
    }
    return [
        pack["texts"].flatten(),
        to_list_array(offsets, pa.StructArray.from_arrays([*terms.values()], [*terms])),
    ]


def _classify_unknown_word(word: Column) -> Column:
    """Derive a base tag for an out-of-dictionary word from its first character's class and its length, capped at 4."""
    return F.concat(
        F.lit("?"),
        character_class(F.substring(word, 1, 1)),
        F.least(F.length(word), F.lit(4)),
    )


def _build_features(
    base_tag: Column,
    word: Column | None = None,
    in_dictionary: Column | None = None,
    before: Column | None = None,
    after: Column | None = None,
) -> Column:
    """Build six features: the base tag alone, and crossed with the word, first and last character and adjacent tags."""
    word, before, after = (
        F.lit(value).cast("string") for value in (word, before, after)
    )
    affixes = (
        F.when(~F.lit(in_dictionary).cast("boolean"), extract(word, F.lit(1)))
        for extract in (F.left, F.right)
    )
    return features(base_tag, [word, *affixes, before, after])


def _build_examples(words: DataFrame, key_col: str, dictionary: DataFrame) -> DataFrame:
    dictionary_tags = materialize_lookup_table(
        dictionary.selectExpr("word", "tag AS listed_tag")
    )
    sentence_window = Window.partitionBy(key_col).orderBy("place")
    with_context = (
        words.where("word != ''")
        .join(dictionary_tags, "word", "left")
        .selectExpr("*", "place + 1 AS position", "listed_tag IS NOT NULL AS listed")
        .withColumn(
            "situation", F.coalesce("listed_tag", _classify_unknown_word(F.col("word")))
        )
        .withColumns(
            {
                "before": F.lag("situation").over(sentence_window),
                "after": F.lead("situation").over(sentence_window),
            }
        )
    )
    hashed_features = _build_features(
        *map(F.col, ["situation", "word", "listed", "before", "after"])
    )
    return with_context.select(
        *words.drop("place").columns, "position", "listed", hashed_features
    )
