"""Prefilter that drops texts which cannot meet the edit similarity threshold with any other, without generating pairs.

Texts of similar length form a *band*. A large band is split by character position into independently tested stripes,
so a task needs only a short slice of each text and each character is shuffled at most a few times. The index side is
partitioned only if even a narrow stripe is too large for one task; the stripe's entire probe side is then streamed
against each partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.batches import split_by_size
from topicloom.llm.exchange import block_bytes
from topicloom.llm.frames import slice_batches
from topicloom.llm.kernels.arrays import byte_sizes, changes, unpack
from topicloom.llm.kernels.stripes import (
    CHAIN,
    MAX_WIDTH,
    ByteEncodedTexts,
    Stripe,
    StripeIndex,
    edit_limit,
)
from topicloom.llm.kernels.words import decode_texts
from topicloom.runtime import (
    Materializer,
    materialize_lookup_table,
    get_parallelism,
    small_batches,
)

BAND_RATIO = 1.1

# Narrower segments are shared by too many texts to filter any out.
_MIN_WIDTH = 4
_PACKED_BYTES = 4 << 20


class _StripePartition(NamedTuple):
    """One of ``parts`` partitions of a stripe's index side plus its entire probe side, about ``size`` bytes in total."""

    stripe: Stripe
    part: int
    parts: int
    size: int


def prefilter_candidates(
    texts: DataFrame, threshold: Fraction, materializer: Materializer
) -> DataFrame:
    """Return the rows of ``texts`` that may be similar to a row with a different ``root``, with no false negatives.

    ``texts`` should be materialized, with a ``text`` column and its ``length`` in code points. Scans are fastest when
    the files are sorted by length.
    """
    spark = texts.sparkSession
    block_size = block_bytes(texts.sparkSession)
    by_band = texts.groupBy(F.floor(F.log(BAND_RATIO, "length")))
    bands = sorted(
        tuple(band[1:])
        for band in by_band.agg(
            F.min("length"), F.max("length"), F.count("*")
        ).collect()
    )
    max_unfiltered_length = max(
        (
            band[1]
            for band in bands
            if _choose_segment_layout(*band[:2], threshold)[0] < _MIN_WIDTH
        ),
        default=0,
    )
    partitions = [
        partition
        for band in bands
        if band[1] > max_unfiltered_length
        for partition in _partition_band(band, bands, threshold, block_size)
    ]
    if not partitions:
        return texts

    # Process partitions in multiple passes so that no shuffle uses more disk than the texts themselves.
    shuffle_budget = max(
        sum(max_length * count for _, max_length, count in bands),
        8 * get_parallelism(spark) * _PACKED_BYTES,
    )
    sizes = np.array([partition.size for partition in partitions])
    pass_slices = split_by_size(
        sizes, sizes.sum() // math.ceil(sizes.sum() / shuffle_budget) + 1
    )
    with small_batches(spark, 2 * _PACKED_BYTES):
        roots = reduce(
            DataFrame.union,
            [
                materializer(_find_candidate_roots(texts, partitions[pass_slice]))
                for pass_slice in pass_slices
            ],
        )
    candidates = texts.where(f"length > {max_unfiltered_length}").join(
        materialize_lookup_table(roots.distinct(), materializer), "root", "left_semi"
    )
    return texts.where(f"length <= {max_unfiltered_length}").unionByName(candidates)


def _choose_segment_layout(
    min_length: int, max_length: int, threshold: Fraction
) -> tuple[int, int]:
    """Return a band's segment width and the number of segments in excess of a text's edit limit."""
    lengths = np.arange(min_length, max_length + 1)
    max_edits = edit_limit(lengths, threshold)
    width = int(np.clip((lengths // (max_edits + 2)).min(), 1, MAX_WIDTH))
    return width, min(int((lengths // width - max_edits).min()), CHAIN + 1)


def _partition_band(
    band: tuple[int, ...],
    bands: list[tuple[int, ...]],
    threshold: Fraction,
    max_segments: int,
) -> Iterator[_StripePartition]:
    """Split a ``band`` (min length, max length, row count) into partitions of up to about ``max_segments`` segments."""
    min_length, max_length, num_indexed = band
    (width, extra_segments), max_edits = _choose_segment_layout(
        min_length, max_length, threshold
    ), edit_limit(max_length, threshold)
    num_probes = sum(
        count
        for _, band_end, count in bands
        if min_length - edit_limit(min_length, threshold) <= band_end <= max_length
    )
    full_stripe = Stripe(
        threshold,
        min_length,
        max_length,
        width,
        extra_segments,
        extra_segments - 1,
        extra_segments - 1 + max_edits,
    )
    # A stripe is never much narrower than its overlap with the next.
    for stripe in full_stripe.split(
        max(max_segments // num_indexed, max_edits // width + CHAIN)
    ):
        num_parts = min(
            math.ceil(num_indexed * len(stripe.places(True)) / max_segments),
            num_indexed,
        )
        yield from (
            _StripePartition(
                stripe, part, num_parts, num_probes * stripe.record().itemsize
            )
            for part in range(num_parts)
        )


def _find_candidate_roots(
    texts: DataFrame, partitions: list[_StripePartition]
) -> DataFrame:
    """Return each ``root`` that passes the filter in at least one of ``partitions``.

    For partition ``n``, index records have ``side = 2 * n`` and probe records have ``side = 2 * n + 1``.
    """

    def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _PACKED_BYTES):
            encoded = ByteEncodedTexts(
                decode_texts(batch["text"]), batch["root"].to_numpy()
            )
            for partition_id, (stripe, part, num_parts, _) in enumerate(partitions):
                if len(records := encoded.cut(stripe, False)):
                    index_positions = np.flatnonzero(
                        records["length"] >= stripe.shortest
                    )
                    index_positions = index_positions[
                        (records["root"].item(0) + part) % num_parts :: num_parts
                    ]
                    record_bytes = records.view(np.uint8).reshape(len(records), -1)
                    payload = [
                        record_bytes[index_positions].tobytes(),
                        np.delete(record_bytes, index_positions, axis=0).tobytes(),
                    ]
                    yield pa.record_batch(
                        {
                            "side": [2 * partition_id, 2 * partition_id + 1],
                            "payload": payload,
                        }
                    )

    def build_and_probe_index(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for side, chunks in groupby(_iter_payload_chunks(batches), itemgetter(0)):
            stripe, is_index_side = partitions[side // 2].stripe, side % 2 == 0
            records = (unpack(payloads).view(stripe.record()) for _, payloads in chunks)
            if is_index_side:
                index_records = np.concatenate(list(records))
                index = (
                    StripeIndex(stripe, index_records) if len(index_records) else None
                )
                index_records = None
            elif index:
                roots = [*map(index.meet, records), index.passed()]
                index = None
                yield pa.record_batch({"root": np.unique(np.concatenate(roots))})

    length_range = partitions[0].stripe.lengths(False)[0], partitions[-1].stripe.longest
    packets = texts.where(F.col("length").between(*length_range)).mapInArrow(
        pack_records, "side long, payload binary"
    )
    num_tasks = min(
        len(partitions),
        2 * get_parallelism(texts.sparkSession)
        + sum(partition.size for partition in partitions) // (128 << 20),
    )
    repartitioned = packets.repartitionById(num_tasks, F.expr("int(side DIV 2)"))
    return repartitioned.sortWithinPartitions("side").mapInArrow(
        build_and_probe_index, "root long"
    )


def _iter_payload_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(side, payloads)`` from ``batches`` in chunks of bounded size."""
    for batch in batches:
        sides = batch["side"].to_numpy()
        for start, stop in pairwise([*np.flatnonzero(changes(sides)), len(sides)]):
            payloads = batch["payload"][start:stop]
            yield from (
                (sides.item(start), payloads[chunk])
                for chunk in split_by_size(byte_sizes(payloads), _PACKED_BYTES)
            )
