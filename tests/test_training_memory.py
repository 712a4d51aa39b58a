from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from topicloom.functions.batches import to_list_array, from_matrix
from topicloom.operators import skipgram


def test_shard_peak_memory_is_one_copy_of_weights_plus_per_token_overhead():
    rng = np.random.default_rng(0)
    num_tokens = 500_000
    vocab_size = 20_000
    vocab = pa.array([f"w{i}" for i in range(vocab_size)])
    packs = skipgram._pack_texts(
        to_list_array(
            np.arange(0, num_tokens + 1, 500),
            vocab.take(rng.integers(vocab_size, size=num_tokens)),
        )
    )
    packs = (
        pa.table(packs)
        .append_column("lot", [np.arange(len(packs))])
        .append_column("shard", [[0] * len(packs)])
    )
    weights = rng.normal(scale=0.1, size=(vocab_size, 200)).astype(np.float32)
    weights_table = pa.table(
        {
            "word": vocab,
            "pace": np.ones(vocab_size, np.float32),
            "weights": from_matrix(weights),
        }
    )
    weights_table = pa.Table.from_batches(weights_table.to_batches(1000))
    tracemalloc.start()
    try:
        updates = skipgram._train_shard(
            packs, weights_table, skipgram._TrainingRound(0, 1, (0.05, 0.02), 5, 5, 1)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert updates["seen"].to_numpy().sum() == num_tokens
    assert peak_bytes < weights.nbytes + 40 * num_tokens


def test_task_peak_memory_stays_near_one_copy_of_single_shard_weights():
    vocab_size, weights_per_word = 100_000, 200
    vocab = pa.array([f"w{i}" for i in range(vocab_size)])
    packs = pa.table(
        skipgram._pack_texts(to_list_array([0, 500], vocab[:500]))
    ).append_column("lot", [[0]])

    def generate_batches():
        for shard in range(2):
            for start in range(0, vocab_size, 2000):
                weights = from_matrix(
                    np.full((2000, weights_per_word), 0.1, np.float32)
                )
                columns = {
                    "word": vocab[start : start + 2000],
                    "pace": np.ones(2000, np.float32),
                    "weights": weights,
                }
                table = pa.concat_tables(
                    [pa.table(columns), packs[: int(start == 0)]],
                    promote_options="default",
                )
                yield from table.append_column(
                    "shard", [[shard] * len(table)]
                ).combine_chunks().to_batches()

    peak_bytes = num_output_rows = 0
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for updates in skipgram._train_shards(
            generate_batches(), skipgram._TrainingRound(0, 1, (0.05, 0.02), 5, 5, 1)
        ):
            peak_bytes = max(
                peak_bytes,
                tracemalloc.get_traced_memory()[1]
                + pa.total_allocated_bytes()
                - baseline_bytes,
            )
            num_output_rows += len(updates)
    finally:
        tracemalloc.stop()
    assert num_output_rows == 2 * vocab_size
    assert peak_bytes < 1.3 * vocab_size * weights_per_word * 4


def test_large_vocabulary_increases_shard_count_not_shard_size(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    original_train_round = skipgram.SkipGram._train_round
    shard_vocab_sizes = []

    def spy_train_round(trainer, model_df, shards_df, training_round):
        shard_vocab_df = shards_df.selectExpr("shard", "explode(vocabulary)").distinct()
        shard_vocab_sizes.extend(
            size for _, size in shard_vocab_df.groupBy("shard").count().collect()
        )
        return original_train_round(trainer, model_df, shards_df, training_round)

    monkeypatch.setattr(skipgram.SkipGram, "_train_round", spy_train_round)
    monkeypatch.setattr(skipgram, "_MAX_SHARD_WEIGHTS", 100 * 8, raising=False)
    corpus_df = spark.range(2000, numPartitions=1).selectExpr(
        "array_repeat(concat('w', id), 5) AS words"
    )
    model_df = skipgram.SkipGram(size=4).fit(corpus_df)
    assert (
        model_df.where("occurrences = 5 AND size(vector) = 4").count()
        == sum(shard_vocab_sizes)
        == 2000
    )
    assert max(shard_vocab_sizes) <= 100
