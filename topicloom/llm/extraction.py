"""Main text extraction for web pages, using a conditional random field to classify each block."""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.frames import apply_text_kernel
from topicloom.llm.kernels.crf import LinearChainCRF, fit_crf
from topicloom.llm.kernels.page_blocks import (
    Block,
    extract_block_features,
    extract_leaf_blocks,
)
from topicloom.llm.kernels.words import decode_texts
from topicloom.runtime import materialize, get_parallelism

BLOCK_SEPARATOR = "\n\n"
TRAINING_PAGES = 1000
MAX_TRAINING_PAGE_BYTES = 256 << 10

_EXAMPLE_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "features": pa.list_(pa.list_(pa.string())),
        "labels": pa.list_(pa.bool_()),
    }
)
# Fallback when there are no training pages: keep every block unless its markup identifies it as boilerplate.
_UNTRAINED_MODEL = LinearChainCRF(
    {"unmarked:True": 1.0, "unmarked:False": -1.0}, [[0.0, 0.0], [0.0, 0.0]]
)


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a ``text`` column with the blocks of each page's full ``html`` that ``model`` classifies as main content.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined in
    page order with a blank line. Scripts, styles and hidden elements are always excluded. A page that is null, empty
    or has no main content yields an empty string. Rows are processed independently, so ids and duplicates have no effect.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, model) for html in decode_texts(batch)], pa.string()
        )

    return pages.withColumn("text", apply_text_kernel(extract, "string", "html"))


def main_text(html: str, model: LinearChainCRF) -> str:
    """Return the main text of a single page, as described in ``extract_main_text``."""
    blocks = extract_leaf_blocks(html)
    return BLOCK_SEPARATOR.join(
        block.text
        for block in compress(blocks, model.decode(extract_block_features(blocks)))
    )


def train_extractor(
    labelled_pages: DataFrame, sample_size: int = TRAINING_PAGES
) -> LinearChainCRF:
    """Fit the model on a sample of at most ``sample_size`` rows with ``html`` and ``main_text`` columns.

    Pages are parsed and labelled on the executors; only the sample's features and labels are collected to the driver.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [extract_leaf_blocks(html) for html in decode_texts(batch["html"])]
            labels = list(map(block_labels, pages, decode_texts(batch["main_text"])))
            features = [
                list(map(sorted, extract_block_features(blocks))) for blocks in pages
            ]
            yield pa.record_batch(
                [batch["key"], features, labels], schema=_EXAMPLE_SCHEMA
            )

    sample = sample_pages(
        labelled_pages.select("html", "main_text"), sample_size
    ).withColumn("key", F.xxhash64("html"))
    examples = sample.mapInArrow(
        build_examples, "key long, features array<array<string>>, labels array<boolean>"
    ).toArrow()
    if not len(examples):
        return _UNTRAINED_MODEL
    examples = examples.sort_by("key")
    return fit_crf(
        examples["features"].combine_chunks(), examples["labels"].combine_chunks()
    )


def block_labels(blocks: list[Block], wanted: str) -> list[bool]:
    """Label the ``blocks`` that make up the ``wanted`` text. Sequence alignment distinguishes a paragraph from its copy in a teaser."""
    labels = [False] * len(blocks)
    texts = [block.text for block in blocks]
    for start, _, size in SequenceMatcher(
        None, texts, wanted.split(BLOCK_SEPARATOR)
    ).get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels


def sample_pages(pages: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows by hash, excluding empty pages and those over ``MAX_TRAINING_PAGE_BYTES``."""
    stride = max(pages.count() // (2 * sample_size), 1)
    sample = pages.where(f"pmod(xxhash64(html), {stride}) = 0")
    sample = sample.where(
        F.octet_length("html").between(1, MAX_TRAINING_PAGE_BYTES)
    ).distinct()
    return materialize(
        sample.orderBy(F.xxhash64("html"))
        .limit(sample_size)
        .repartition(get_parallelism(pages.sparkSession))
    )
