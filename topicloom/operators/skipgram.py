"""Distributed skip-gram training with the model stored as a DataFrame.

The corpus is split into shards, which are trained over a fixed number of rounds, one shard per core
in parallel. In each round, a shard is joined with the weights for its vocabulary, runs one SGD pass
over its tokens and emits weight deltas, which are aggregated by word. No process ever loads the full
model, so the vocabulary is limited by cluster disk space rather than by one machine's memory, and
training can resume from a saved model. Each shard has a bounded token count and vocabulary size, and
a task keeps one copy of the shard's weights in memory.

Context vectors are initialized as random unit-length vectors derived from a hash of the word. This
aligns all shards from the first step and spreads the vectors across all dimensions.

Texts are batched into *packs*: dictionary-encoded rows that hold a vocabulary and token IDs.
"""

from __future__ import annotations

import logging
import math
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.batches import (
    to_list_array,
    to_contiguous_array,
    split_by_size,
    from_matrix,
    sizes_to_offsets,
    lookup_indices,
    to_matrix,
)
from topicloom.functions.gradient import run_sgd_pass, count_occurrences
from topicloom.operators.lexicon import Columns
from topicloom.operators.segmenter import SegmentedBatch, Segmenter
from topicloom.operators.vector_sums import sum_by_key
from topicloom.runtime import (
    MaterializedFrame,
    materialize,
    get_parallelism,
    scratch_tables,
    small_batches,
    store,
)

_log = logging.getLogger(__name__)

_PACK = "vocabulary array<string>, occurrences array<long>, tokens array<int>, text_lengths array<int>"
_CHANGE = "word string, seen long, settled double, change array<float>"
_PACK_WORDS = 5_000
# Fibonacci hashing: with consecutive Fibonacci numbers as step and modulus, adjacent rows spread evenly over buckets.
_LOT_STEP, _LOTS = 1_134_903_170, 1_836_311_903
_PARTITION_STEP = int(_LOTS * (math.sqrt(2) - 1))
_MAX_SHARD_WORDS = 4_000_000
_MAX_SHARD_WEIGHTS = 32_000_000
_BATCH_BYTES = 10 << 20
_ROWS_AT_ONCE = 2_000
_FIRST_VECTOR_LENGTH = 0.03
# Approximate number of occurrences needed for a word's weights to converge within one shard.
_SETTLING_OCCURRENCES = 30.0


class _TrainingRound(NamedTuple):
    number: int
    width: int
    rates: tuple[float, float]
    window: int
    negatives: int
    seed: int
    vector_pace: float = 1.0
    context_pace: float = 1.0


class _SpillFile:
    """Record batches with a common schema, spilled to ``file``. Can be read repeatedly once writing is complete."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._schema = None
        self._sizes = []

    def __bool__(self) -> bool:
        return bool(self._sizes)

    def append(self, batch: pa.RecordBatch) -> None:
        """Append the rows of ``batch`` to the file."""
        self._schema = batch.schema
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            self._sizes.append(
                self._file.write(batch.slice(start, _ROWS_AT_ONCE).serialize())
            )

    def to_batches(self) -> Iterator[pa.RecordBatch]:
        """Read the spilled rows back in small batches."""
        self._file.seek(0)
        return (
            pa.ipc.read_record_batch(self._file.read(size), self._schema)
            for size in self._sizes
        )


@dataclass(frozen=True)
class SkipGram:
    """Skip-gram trainer and its hyperparameters.

    Shard deltas are merged once in each of the ``rounds``, and the learning rate decays to a quarter of its
    initial value. Pretrained vectors and the context vectors fitted to them are updated at ``earlier_pace``
    times the learning rate, which keeps the embedding space stable as new words are added.
    """

    size: int = 100
    window: int = 5
    min_count: int = 5
    negatives: int = 5
    learning_rate: float = 0.05
    rounds: int = 2
    earlier_pace: float = 0.03
    seed: int = 1

    def fit(self, texts: DataFrame, start_from: DataFrame | None = None) -> DataFrame:
        """Train for one epoch on the ``words`` column and return ``word``, ``occurrences`` and ``vector``.

        Words with at least ``min_count`` occurrences get a vector. ``start_from`` warm-starts training from
        a model of the same ``size``: all its words are retained and initialized with their existing vectors.
        Models do not store context vectors, so an extra pass first fits those to the pretrained vectors.
        """
        return self._fit_packs(_packed(texts), start_from)

    def cut_and_fit(
        self,
        texts: DataFrame,
        segmenter: Segmenter,
        start_from: DataFrame | None = None,
        ready_cut: DataFrame | None = None,
    ) -> DataFrame:
        """Segment and pack the ``text`` column in a single scan with ``segmenter``, then train as in ``fit``.

        ``ready_cut`` supplies additional, pre-segmented texts whose ``words`` are used as is.
        """

        def pack_batch(segmented: SegmentedBatch) -> Columns:
            return _pack_texts(segmented.text.word_lists(segmented.starts)).columns

        packs = segmenter.scan(texts.select("text"), pack_batch, _PACK)
        return self._fit_packs(
            packs if ready_cut is None else packs.union(_packed(ready_cut)), start_from
        )

    def _fit_packs(self, packs: DataFrame, start_from: DataFrame | None) -> DataFrame:
        # Assign buckets (``lot``) by row position rather than content, so duplicate texts spread across all shards.
        # Each round reads a bucket range, so sorting the files by bucket lets it skip the other rounds' packs.
        row_index_sql = f"monotonically_increasing_id() % {1 << 32}"
        bucket = F.expr(
            f"({row_index_sql} * {_LOT_STEP} + spark_partition_id() * {_PARTITION_STEP}L) % {_LOTS}"
        )
        with scratch_tables(packs.sparkSession) as write_scratch:
            corpus = write_scratch(
                packs.withColumn("lot", bucket).sortWithinPartitions("lot")
            )
            counts = (
                corpus.selectExpr(
                    "inline(arrays_zip(vocabulary, occurrences)) AS (word, occurrences)"
                )
                .where("word IS NOT NULL")
                .groupBy("word")
                .agg(F.sum("occurrences").alias("occurrences"))
            )
            total_exprs = {"size": "count(*)", "total": "coalesce(sum(occurrences), 0)"}
            vocabulary = store(self._model_words(counts, start_from), **total_exprs)
            model = self._initial_model(
                vocabulary.rows, context_length=1.0 if start_from is None else 0.0
            )
            num_shards = self._shards_per_round(vocabulary)
            buckets_per_shard = math.ceil(_LOTS / (self.rounds * num_shards))
            rate_schedule = pairwise(
                np.linspace(
                    self.learning_rate, self.learning_rate / 4, self.rounds + 1
                ).tolist()
            )
            rounds = [
                _TrainingRound(
                    i, num_shards, rates, self.window, self.negatives, self.seed
                )
                for i, rates in enumerate(rate_schedule)
            ]
            if start_from is not None:
                context_rounds = [config._replace(vector_pace=0.0) for config in rounds]
                rounds = context_rounds + [
                    config._replace(context_pace=self.earlier_pace) for config in rounds
                ]
            for config in rounds:
                first_bucket = config.number * num_shards * buckets_per_shard
                round_packs = corpus.where(
                    F.col("lot").between(
                        first_bucket, first_bucket + num_shards * buckets_per_shard - 1
                    )
                )
                shards = round_packs.selectExpr(
                    f"int(lot DIV {buckets_per_shard}) AS shard",
                    "* EXCEPT (occurrences)",
                )
                trained = self._train_round(model, shards, config)
                with small_batches(packs.sparkSession, _BATCH_BYTES):
                    model = (
                        materialize(trained)
                        if config == rounds[-1]
                        else write_scratch(trained)
                    )
                _log.info(
                    "merged %d shards in round %d of %d",
                    num_shards,
                    rounds.index(config) + 1,
                    len(rounds),
                )
        return model.select(
            "word", "occurrences", F.slice("weights", 1, self.size).alias("vector")
        )

    def _shards_per_round(self, words: MaterializedFrame) -> int:
        """Return the shard count per round: one per core, or more to stay within the token and weight limits."""
        min_shards = math.ceil(words.totals["total"] / (self.rounds * _MAX_SHARD_WORDS))
        num_shards = max(get_parallelism(words.rows.sparkSession), min_shards)
        max_vocab_size = _MAX_SHARD_WEIGHTS / (2 * self.size)

        def estimate_vocab_size(shards: int) -> float:
            return words.rows.selectExpr(
                f"sum(-expm1(-occurrences / {shards}))"
            ).first()[0]

        while (
            words.totals["size"] > max_vocab_size
            and (
                load_factor := estimate_vocab_size(self.rounds * num_shards)
                / max_vocab_size
            )
            > 1
        ):
            num_shards = math.ceil(num_shards * load_factor)
        return num_shards

    def _model_words(
        self, counts: DataFrame, start_from: DataFrame | None
    ) -> DataFrame:
        """Build the model vocabulary, with each word's ``occurrences`` and pretrained ``vector``, if any."""
        is_frequent = F.col("occurrences") >= self.min_count
        if start_from is None:
            return counts.where(is_frequent).withColumn(
                "vector", F.lit(None).cast("array<float>")
            )
        words = counts.join(start_from.select("word", "vector"), "word", "full").fillna(
            0, "occurrences"
        )
        size_check_sql = f"""CASE WHEN vector IS NULL OR size(vector) = {self.size} THEN vector
                      ELSE raise_error('the earlier model has vectors of another size than {self.size}') END"""
        return words.where(is_frequent | F.isnotnull("vector")).withColumn(
            "vector", F.expr(size_check_sql)
        )

    def _initial_model(self, words: DataFrame, context_length: float) -> DataFrame:
        """Initialize ``weights`` as the word vector (pretrained, or small and random) followed by the context vector."""

        def random_vector_sql(salt: str, norm: float) -> str:
            element_sql = f"xxhash64(word, '{salt}', place, {self.seed}) * {norm * math.sqrt(12 / self.size) / 2.0**64:e}"
            return f"transform(sequence(1, {self.size}), place -> float({element_sql}))"

        vector_sql = (
            f"coalesce(vector, {random_vector_sql('word', _FIRST_VECTOR_LENGTH)})"
        )
        return words.repartition(
            get_parallelism(words.sparkSession), "word"
        ).selectExpr(
            "word",
            "occurrences",
            f"float(if(vector IS NULL, 1, {self.earlier_pace})) AS pace",
            f"concat({vector_sql}, {random_vector_sql('context', context_length)}) AS weights",
        )

    def _train_round(
        self, model: DataFrame, shards: DataFrame, config: _TrainingRound
    ) -> DataFrame:
        """Train the shards in parallel and merge their weight deltas into the model.

        Rare words get small updates in each shard, so their deltas are summed. Frequent words converge
        within every shard, so their deltas are averaged. ``settled`` interpolates between the two.
        """
        shard_words = shards.selectExpr(
            "shard", "explode(vocabulary) AS word"
        ).distinct()
        weights = shard_words.join(model.drop("occurrences").hint("merge"), "word")
        deltas = (
            shards.unionByName(weights, allowMissingColumns=True)
            .repartitionById(config.width, "shard")
            .sortWithinPartitions("shard", "lot")
            .mapInArrow(lambda batches: _train_shards(batches, config), _CHANGE)
        )
        merged = sum_by_key(deltas, "word", ["seen", "settled", "change"]).selectExpr(
            "word",
            "change",
            f"float(-expm1(-seen / {_SETTLING_OCCURRENCES}D) / settled) AS scale",
        )
        return model.join(merged.hint("merge"), "word", "left").selectExpr(
            "word",
            "occurrences",
            "pace",
            "coalesce(zip_with(weights, change, (weight, step) -> weight + scale * step), weights) AS weights",
        )


def _train_shards(
    batches: Iterable[pa.RecordBatch], config: _TrainingRound
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's weight deltas. Input must be sorted by ``shard``; rows with a null ``lot`` hold weights."""
    for _, chunks in groupby(
        _split_batches_by_shard(batches), lambda chunk: chunk["shard"][0]
    ):
        # Training allocates its own arrays, so spill the input rows to disk.
        with tempfile.TemporaryFile() as pack_file, tempfile.TemporaryFile() as word_file:
            packs, words = _SpillFile(pack_file), _SpillFile(word_file)
            for chunk in chunks:
                if chunk["lot"].null_count:
                    words.append(chunk.select(["word", "pace", "weights"]))
                else:
                    packs.append(chunk.drop_columns(["word", "pace", "weights"]))
            if words:
                yield from _copy_in_chunks(_train_shard(packs, words, config))


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices that each hold either packs or word weights from a single shard."""
    for batch in batches:
        group_keys = 2 * batch["shard"].to_numpy() + batch["lot"].is_valid().to_numpy(
            zero_copy_only=False
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(group_keys, prepend=-1)), len(batch)]
        ):
            yield batch[start:stop]


def _copy_in_chunks(deltas: pa.Table) -> Iterator[pa.RecordBatch]:
    """Copy ``deltas`` into small batches, so the last batch emitted does not keep the whole table in memory."""
    return (
        batch.take(np.arange(len(batch))) for batch in deltas.to_batches(_ROWS_AT_ONCE)
    )


def _train_shard(
    packs: pa.Table | _SpillFile, words: pa.Table | _SpillFile, config: _TrainingRound
) -> pa.Table:
    rng = np.random.default_rng(
        [config.seed, next(iter(packs.to_batches()))["shard"][0].as_py()]
    )
    word_metadata = pa.Table.from_batches(
        batch.select(["word", "pace"]).take(np.arange(len(batch)))
        for batch in words.to_batches()
    )
    sort_order = pc.sort_indices(word_metadata["word"]).to_numpy()
    vocabulary = to_contiguous_array(word_metadata["word"]).take(sort_order)
    word_ids = np.argsort(sort_order)
    tokens, text_ids = _unpack_texts(
        pa.Table.from_batches(packs.to_batches()), vocabulary
    )
    pa.default_memory_pool().release_unused()

    def iter_initial_weights() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        offset = 0
        for batch in words.to_batches():
            yield word_ids[offset : offset + len(batch)], to_matrix(
                batch["weights"], np.float32
            )
            offset += len(batch)

    # Copy the weights once, batch by batch, then train and compute the deltas in place.
    weights = np.empty(
        (len(vocabulary), next(iter_initial_weights())[1].shape[1]), np.float32
    )
    for indices, initial_weights in iter_initial_weights():
        weights[indices] = initial_weights
    run_sgd_pass(
        tokens,
        text_ids,
        *np.hsplit(weights, 2),
        window=config.window,
        negatives=config.negatives,
        rates=config.rates,
        paces=word_metadata["pace"].to_numpy()[sort_order] * config.vector_pace,
        context_pace=config.context_pace,
        random=rng,
    )
    for indices, initial_weights in iter_initial_weights():
        weights[indices] -= initial_weights
    occurrences = count_occurrences(tokens, len(vocabulary))
    return pa.table(
        {
            "word": vocabulary,
            "seen": occurrences,
            "settled": -np.expm1(-occurrences / _SETTLING_OCCURRENCES),
            "change": from_matrix(weights),
        }
    )


def _packed(texts: DataFrame) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_texts(batch["words"]) for batch in batches)

    return texts.select("words").mapInArrow(pack_batches, _PACK)


def _pack_texts(word_lists: pa.ListArray) -> pa.RecordBatch:
    """Dictionary-encode one or more texts into packs, one row per pack, without splitting any text."""
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    packs = []
    for row_slice in split_by_size(lengths, _PACK_WORDS):
        encoded_words = (
            word_lists[row_slice].flatten().dictionary_encode(null_encoding="encode")
        )
        pack = {
            "vocabulary": encoded_words.dictionary,
            "occurrences": np.bincount(encoded_words.indices.to_numpy()),
            "tokens": encoded_words.indices,
            "text_lengths": lengths[row_slice],
        }
        packs.append(
            pa.record_batch(
                {
                    name: to_list_array([0, len(values)], values)
                    for name, values in pack.items()
                }
            )
        )
    return pa.concat_batches(packs)


def _unpack_texts(
    packs: pa.Table, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's ``vocabulary`` index and text ID in ``lot`` order, dropping out-of-vocabulary tokens."""
    word_ids = pc.index_in(pc.list_flatten(packs["vocabulary"]), value_set=vocabulary)
    vocab_offsets = sizes_to_offsets(
        pc.list_value_length(packs["vocabulary"]).to_numpy()
    )
    tokens, text_ids = np.empty(
        (2, pc.sum(pc.list_value_length(packs["tokens"])).as_py()), np.int32
    )
    token_offset = text_offset = 0
    for pack_index in pc.sort_indices(packs["lot"]).to_pylist():
        local_ids, lengths = (
            packs[name][pack_index].values.to_numpy()
            for name in ("tokens", "text_lengths")
        )
        pack_tokens = (
            word_ids[vocab_offsets[pack_index] : vocab_offsets[pack_index + 1]]
            .fill_null(-1)
            .to_numpy()[local_ids]
        )
        valid_indices = np.flatnonzero(pack_tokens >= 0)
        tokens[token_offset : token_offset + len(valid_indices)] = pack_tokens[
            valid_indices
        ]
        text_ids[token_offset : token_offset + len(valid_indices)] = (
            text_offset + np.repeat(np.arange(len(lengths)), lengths)[valid_indices]
        )
        token_offset = token_offset + len(valid_indices)
        text_offset = text_offset + len(lengths)
    return tokens[:token_offset], text_ids[:token_offset]
