"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

The vocabulary grows with the corpus, so it stays in a distributed table where each block of text looks up its words.
The hashed weights grow only with the square root of the corpus size, so they are broadcast. In each training round,
every task runs gradient descent on its own partition, and the tasks' updates are averaged on the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.batches import split_by_size, sizes_to_offsets, lookup_indices
from topicloom.llm.exchange import (
    ShardRequest,
    query_shards,
    assign_blocks,
    get_num_partitions,
    shard_column,
    hash_to_shard,
)
from topicloom.llm.frames import slice_batches, join_results
from topicloom.llm.kernels.arrays import Grouping, byte_sizes, pack, unpack
from topicloom.llm.kernels.maxent import (
    NUM_CLASSES,
    FIRST_SHAPE,
    NUM_SECTIONS,
    NUM_SHAPES,
    Network,
    WordTree,
    tokenize,
)
from topicloom.operators.ranking import number_rows, top_overall
from topicloom.runtime import get_parallelism, scratch_tables, store

ROUNDS = 3
LEARNING_RATE = 0.5

_FEWEST_BUCKETS = 1 << 14
_SMOOTHING = 0.5
_COUNTING_BYTES = 4 << 20
_TOKENS_PER_TASK = 8_000_000
_TOKENS_AT_ONCE = 100_000
_ROWS_PER_UPDATE = 1024
_UPDATES_PER_MERGE = 128
# A row's weight delta and its sum of squared gradients, which weights the delta when updates are averaged.
_UPDATE = np.dtype([("change", np.float16, NUM_CLASSES), ("evidence", np.float32)])
_UPDATES = "part long, task long, update binary"
_SCORES = "doc_id long, version long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its ``vocabulary`` (hashed ``word``, ``count``, ``leaf``), totals and ``Network`` parameters."""

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    tree: WordTree
    table: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``score`` (log10 probability) for each ``text``.

        ``base_score`` is the log10 probability under a unigram model with add-0.5 smoothing over the vocabulary and
        one unknown word. Null text is treated as empty, and empty text has a single end-of-text token. Each row is
        scored independently on its full text, even if its id is null or duplicated.
        """
        spark = documents.sparkSession
        total = self.n_tokens + _SMOOTHING * (self.n_types + 1)
        broadcast_model = spark.sparkContext.broadcast((self.tree, self.table))

        def score_block(
            rows: pa.Table, leaves: np.ndarray, counts: np.ndarray
        ) -> pa.Table:
            (tree, table), words, starts = (
                broadcast_model.value,
                Grouping(leaves),
                sizes_to_offsets(counts)[:-1],
            )
            smoothed_counts = words.to_rows(tree.masses(words.keys[0]))
            network = Network(tree, table)
            log_probs = np.empty(len(leaves))
            for chunk in split_by_size(counts, _TOKENS_AT_ONCE):
                token_slice = slice(
                    starts[chunk.start], starts[chunk.start] + counts[chunk].sum()
                )
                log_probs[token_slice] = network.log10_chances(
                    leaves[token_slice], counts[chunk]
                )
            return pa.table(
                {
                    "doc_id": rows["doc_id"],
                    "version": rows["version"],
                    "n_tokens": counts,
                    "n_known": np.add.reduceat(smoothed_counts > _SMOOTHING, starts),
                    "base_score": np.add.reduceat(
                        np.log10(smoothed_counts) - np.log10(total), starts
                    ),
                    "score": np.add.reduceat(log_probs, starts),
                }
            )

        scored = _map_token_leaves(
            documents, self.vocabulary, self.tree, score_block, _SCORES
        )

        def drop_join_keys(result: Column) -> Column:
            return result.dropFields("doc_id", "version")

        return join_results(
            documents,
            store(scored.dropDuplicates(["doc_id", "version"])),
            drop_join_keys,
        )


def train_language_model(
    documents: DataFrame,
    *,
    bucket_bits: int | None = None,
    rounds: int = ROUNDS,
    rate: float = LEARNING_RATE,
) -> LanguageModel:
    """Build the vocabulary of ``documents`` and train for one epoch, split across ``rounds`` rounds.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Duplicate rows are
    counted each time. With no documents, the model is uniform over the unknown words.

    Each feature has ``2 ** bucket_bits`` hash buckets per softmax level. The default is four times the square root of
    the token count, with a minimum of 16,384.
    """
    if bucket_bits is not None and bucket_bits < 7:
        raise ValueError("bucket_bits must be 7 or more")

    def pack_leaves(rows: pa.Table, leaves: np.ndarray, counts: np.ndarray) -> pa.Table:
        return pa.table({"doc_id": rows["doc_id"], "leaves": pack(leaves, counts)})

    with scratch_tables(documents.sparkSession) as materialize:
        word_counts = store(
            _count_vocabulary(documents),
            materialize,
            tokens="coalesce(sum(count), 0)",
            types="count(*)",
        )
        n_tokens, (vocabulary, tree) = word_counts.totals["tokens"], _build_word_tree(
            word_counts.rows
        )
        n_buckets = (
            max(4 * isqrt(n_tokens), _FEWEST_BUCKETS)
            if bucket_bits is None
            else 1 << bucket_bits
        )
        table = np.zeros(
            (
                -(-NUM_SECTIONS * n_buckets // _ROWS_PER_UPDATE) * _ROWS_PER_UPDATE,
                NUM_CLASSES + 1,
            ),
            np.float32,
        )
        texts = materialize(
            _map_token_leaves(
                documents, vocabulary, tree, pack_leaves, "doc_id long, leaves binary"
            )
        )
        n_tasks = max(
            get_parallelism(documents.sparkSession),
            n_tokens // (rounds * _TOKENS_PER_TASK),
        )
        for round_idx in range(rounds):
            subset = (
                texts.where(f"pmod(xxhash64(doc_id), {rounds}) = {round_idx}")
                .select("leaves")
                .repartition(n_tasks)
            )
            _train_round(subset, n_tasks, tree, table, rate)
    return LanguageModel(vocabulary, n_tokens, word_counts.totals["types"], tree, table)


def _count_vocabulary(documents: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _COUNTING_BYTES):
            tokens = tokenize(batch["text"])
            words = Grouping(tokens.hashes)
            shapes = tokens.shapes[words.order[words.starts]]
            yield pa.record_batch(
                {
                    "word": words.keys[0].view(np.int64),
                    "shape": shapes,
                    "count": words.sizes,
                }
            )

    partial_counts = documents.select("text").mapInArrow(
        count_words, "word long, shape long, count long"
    )
    return partial_counts.groupBy("word").agg(
        F.min("shape").alias("shape"), F.sum("count").alias("count")
    )


def _build_word_tree(word_counts: DataFrame) -> tuple[DataFrame, WordTree]:
    """Return the vocabulary (``word``, ``count``, ``leaf``) and tree. Each shape's last leaf is its unknown word."""
    top_words = top_overall(
        word_counts, [F.desc("count"), F.col("word")], FIRST_SHAPE
    ).select("word", "rank")
    with_outcome = word_counts.join(F.broadcast(top_words), "word", "left").selectExpr(
        "word", "count", f"coalesce(rank - 1, {FIRST_SHAPE} + shape) AS outcome"
    )
    numbered = number_rows(
        with_outcome.withColumn("rarity", -F.col("count")),
        ["outcome", "rarity", "word"],
        "number",
    ).rows
    runs = (
        numbered.groupBy("outcome", "count").agg(F.count("*").alias("words")).toArrow()
    )
    tree = WordTree(
        np.append(runs["outcome"].to_numpy(), FIRST_SHAPE + np.arange(NUM_SHAPES)),
        np.append(runs["count"].to_numpy(), np.zeros(NUM_SHAPES)) + _SMOOTHING,
        np.append(runs["words"].to_numpy(), np.ones(NUM_SHAPES, np.int64)),
    )
    return (
        numbered.selectExpr(
            "word", "count", f"number + greatest(outcome - {FIRST_SHAPE}, 0) AS leaf"
        ),
        tree,
    )


def _map_token_leaves(
    documents: DataFrame,
    vocabulary: DataFrame,
    tree: WordTree,
    map_block: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_block`` to each block's rows, the leaf indices of their tokens, and the token count per row."""
    texts = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )
    total_bytes = (
        texts.selectExpr("sum(8 + coalesce(octet_length(text), 0))").first()[0] or 0
    )
    n_shards = get_num_partitions(
        documents.sparkSession, total_bytes // 4 + 8 * tree.bounds.item(-1)
    )
    unknown_leaves = tree.last_of(np.arange(NUM_SHAPES))

    def build_request(rows: pa.Table) -> ShardRequest:
        tokens = tokenize(rows["text"])
        words = Grouping(tokens.hashes)

        def handle_response(word_leaves: np.ndarray) -> pa.Table:
            leaves = words.to_rows(word_leaves)
            return map_block(
                rows,
                np.where(leaves >= 0, leaves, unknown_leaves[tokens.shapes]),
                tokens.counts,
            )

        return ShardRequest(
            words.keys[0], hash_to_shard(words.keys[0], n_shards), handle_response
        )

    def lookup_leaves(words: np.ndarray, shard: pa.Table) -> np.ndarray:
        return np.append(shard["leaf"].to_numpy(), -1)[
            lookup_indices(words, shard["word"].combine_chunks())
        ]

    sharded_vocab = vocabulary.select(
        "word", "leaf", shard_column("word", n_shards).alias("shard")
    )
    blocks = assign_blocks(texts, total_bytes, "doc_id", "version")
    return query_shards(
        blocks,
        build_request,
        lookup_leaves,
        record=np.int64,
        reply=np.int64,
        schema=schema,
        known=sharded_vocab,
    )


def _train_round(
    texts: DataFrame, n_tasks: int, tree: WordTree, table: np.ndarray, rate: float
) -> None:
    """Train on ``texts`` in up to ``n_tasks`` parallel tasks and add their averaged updates to ``table`` in place."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast((tree, table))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(*broadcast_model.value)
        initial_table = broadcast_model.value[-1]
        for batch in batches:
            counts = byte_sizes(batch["leaves"]) // np.dtype(np.int64).itemsize
            for part in split_by_size(counts, _TOKENS_AT_ONCE):
                network.learn(
                    unpack(batch["leaves"][part], np.int64), counts[part], rate
                )
        updates = np.empty(len(initial_table), _UPDATE)
        np.subtract(network.weights, initial_table[:, :-1], out=updates["change"])
        np.subtract(network.squares, initial_table[:, -1], out=updates["evidence"])
        updates = updates.reshape(-1, _ROWS_PER_UPDATE)
        for part in np.flatnonzero(updates["evidence"].any(axis=1)):
            yield pa.record_batch(
                {
                    "part": [part],
                    "update": pack(updates[part], np.array([_ROWS_PER_UPDATE])),
                }
            )

    updates = texts.mapInArrow(train_partition, "part long, update binary").withColumn(
        "task", F.spark_partition_id()
    )
    while n_tasks > 1:
        grouped = updates.selectExpr(
            "part", f"task DIV {_UPDATES_PER_MERGE} AS task", "update"
        ).groupBy("part", "task")
        updates, n_tasks = grouped.applyInArrow(_average_updates, _UPDATES), -(
            -n_tasks // _UPDATES_PER_MERGE
        )
    merged = updates.toArrow()
    broadcast_model.destroy()
    parts = table.reshape(-1, _ROWS_PER_UPDATE, NUM_CLASSES + 1)
    for part, update in zip(
        merged["part"].to_numpy(),
        unpack(merged["update"], _UPDATE).reshape(-1, _ROWS_PER_UPDATE),
    ):
        parts[part] += np.column_stack([update["change"], update["evidence"]])


def _average_updates(rows: pa.Table) -> pa.Table:
    updates = unpack(rows["update"], _UPDATE).reshape(-1, _ROWS_PER_UPDATE)
    squared_grad_sum = updates["evidence"].sum(axis=0, dtype=np.float64)
    merged = np.empty(_ROWS_PER_UPDATE, _UPDATE)
    weights = updates["evidence"] / np.where(squared_grad_sum > 0, squared_grad_sum, 1)
    merged["change"], merged["evidence"] = (
        updates["change"] * weights[:, :, None]
    ).sum(axis=0), squared_grad_sum
    return rows.select(["part", "task"])[:1].append_column(
        "update", pack(merged, np.array([len(merged)]))
    )
