"""Match a word list against a DataFrame of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.functions.matching import (
    CodePointBatch,
    Matches,
    Trie,
    build_trie,
    find_matches,
    text_batches,
)
from topicloom.functions.text import WHITE_SPACE
from topicloom.functions.word_hashes import prefix_hashes, substring_hashes, word_hashes
from topicloom.operators.blocks import assign_blocks, map_blocks
from topicloom.operators.sieve import BloomFilter
from topicloom.runtime import MaterializedFrame, store

# Column arrays for one output batch.
Columns = Sequence[pa.Array | np.ndarray]

_BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class MatchBatch:
    """A batch of ``rows`` with their ``text`` and its ``matches``, which index into ``words``."""

    rows: pa.RecordBatch
    text: CodePointBatch
    matches: Matches
    words: pa.Table


def sanitize_texts(texts: DataFrame) -> DataFrame:
    """Drop rows with a null ``text`` and replace invalid UTF-8 byte sequences."""
    return texts.where("text IS NOT NULL").withColumn("text", F.make_valid_utf8("text"))


class Lexicon:
    """A table of words to match in texts, with optional extra columns.

    A word list within the broadcast limit is indexed once and broadcast, so texts are scanned without
    a shuffle. For larger lists, each block of texts receives only the words it contains, found by
    joining on word hashes. Both strategies produce the same results.
    """

    def __init__(self, words: MaterializedFrame):
        self._index = None
        if words.is_small:
            table = words.rows.toArrow().combine_chunks()
            self._index = words.rows.sparkSession.sparkContext.broadcast(
                (table, build_trie(table["word"]))
            )
        else:
            distinct_words = words.rows.where("word != ''").dropDuplicates(["word"])
            hashed_words = distinct_words.withColumn(
                "_hash", F.arrow_udf(word_hashes, "long")("word")
            )
            self._words = store(hashed_words, prefixes="coalesce(sum(length(word)), 0)")
            prefixes = self._words.rows.select(
                F.explode(F.arrow_udf(prefix_hashes, "array<long>")("word"))
            )
            self._prefixes = BloomFilter(prefixes, self._words.totals["prefixes"])

    def scan(
        self,
        texts: DataFrame,
        process_matches: Callable[[MatchBatch], Columns],
        output_schema: str | StructType,
        skipped: str = WHITE_SPACE,
    ) -> DataFrame:
        """Match words in ``text`` and apply ``process_matches`` to each batch, returning rows with ``output_schema``.

        Rows with a null text are dropped, and the ``skipped`` characters are removed before matching.
        """
        texts, index = sanitize_texts(texts), self._index
        schema = (
            StructType.fromDDL(output_schema)
            if isinstance(output_schema, str)
            else output_schema
        )

        def search(
            batches: Iterable[pa.RecordBatch], words: pa.Table, trie: Trie
        ) -> Iterator[pa.RecordBatch]:
            for batch, text in text_batches(batches, skipped=skipped):
                columns = process_matches(
                    MatchBatch(batch, text, find_matches(text, trie), words)
                )
                yield pa.record_batch(list(columns), names=schema.names)

        def search_block(
            batches: Iterable[pa.RecordBatch], words: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            return search(batches, words, build_trie(words["word"]))

        if index is not None:
            return texts.mapInArrow(
                lambda batches: search(batches, *index.value), schema
            )
        blocks = assign_blocks(texts, F.octet_length("text"), _BLOCK_BYTES)
        return map_blocks(
            blocks,
            self._possible_words(blocks, skipped),
            self._words.rows,
            search_block,
            schema,
        )

    def _possible_words(self, blocks: DataFrame, skipped: str) -> DataFrame:
        """For each ``_block``, return the ``_hash`` of every substring that may be a lexicon word or prefix."""
        might_be_prefix = self._prefixes.passes

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id in batch["_block"].unique():
                    text = CodePointBatch(
                        batch["text"].filter(pc.equal(batch["_block"], block_id)),
                        skipped,
                    )
                    for hashes in substring_hashes(text, might_be_prefix):
                        yield pa.record_batch(
                            {
                                "_block": pa.repeat(block_id, len(hashes)),
                                "_hash": hashes,
                            }
                        )

        return blocks.select("_block", "text").mapInArrow(
            probe, "_block long, _hash long"
        )
