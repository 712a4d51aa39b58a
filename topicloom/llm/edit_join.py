"""Similarity self-join that links all texts within an edit similarity threshold of each other.

A prefilter first drops the texts that cannot have a match; only the remaining ones are compared in full.

Texts of similar length form a *band*. A text is on the index side (a *host*) in its own band, and on the probe side
(a *guest*) in every band that can contain a similar text of equal or greater length. Both sides are hash-partitioned
into buckets of bounded size (``parts`` on the index side, ``parties`` on the probe side), and each pair of buckets in
a band (a ``team``) is compared in one task. The cost is therefore quadratic in the size of a band after prefiltering.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.edit_screen import BAND_RATIO, prefilter_candidates
from topicloom.llm.exchange import block_bytes
from topicloom.llm.kernels.edit_distance import (
    PAIRS_AT_ONCE,
    SHORT_LENGTH,
    pairs_within_edits,
)
from topicloom.llm.kernels.pieces import SegmentIndex
from topicloom.llm.kernels.words import decode_texts
from topicloom.runtime import Materializer, get_parallelism, store

_BLOCKS_PER_PART = 6
_BLOCKS_PER_PARTY = 12
# Estimated size of a text in a task, including per-row overhead.
_WEIGHT = "(length + 50)"
_TEAMS_OF_HOST = "transform(sequence(0L, parties - 1), party -> xxhash64(band, pmod(lot, parts), party))"
_TEAMS_OF_GUEST = "transform(sequence(0L, parts - 1), part -> xxhash64(band, part, pmod(lot, parties)))"


def find_similar_edges(
    texts: DataFrame,
    threshold: Fraction,
    materializer: Materializer,
    *,
    screened: bool = False,
) -> DataFrame:
    """Return enough edges (``src``, ``dst``) between roots to connect every pair of similar ``texts``.

    Each row has a ``text``, its ``length`` in code points, and a ``root`` shared by all rows already known to be
    connected to it. Two texts are similar if ``1 - edit distance / longer length`` is at least ``threshold``.
    ``texts`` is scanned several times, so it should be materialized, ideally in files sorted by length.
    Set ``screened`` to skip the prefilter if ``prefilter_candidates`` has already been applied.
    """
    spark = texts.sparkSession
    block_size = block_bytes(texts.sparkSession)
    candidates = store(
        texts if screened else prefilter_candidates(texts, threshold, materializer),
        materializer,
        size=f"sum({_WEIGHT})",
    )
    max_match_length = f"length * {threshold.denominator} DIV {threshold.numerator}"
    first_band, last_band = (
        f"floor(log({BAND_RATIO}, {length}))" for length in ("length", max_match_length)
    )
    banded_texts = candidates.rows.selectExpr(
        "*", f"posexplode(sequence({first_band}, {last_band})) AS (away, band)"
    )
    index_buckets_expr = f"ceil(sum(if(away = 0, {_WEIGHT}, 0)) / {_BLOCKS_PER_PART * block_size}) AS parts"
    probe_buckets_expr = (
        f"ceil(sum({_WEIGHT}) / {_BLOCKS_PER_PARTY * block_size}) AS parties"
    )
    bands = store(
        banded_texts.groupBy("band")
        .agg(
            F.expr(index_buckets_expr),
            F.expr(probe_buckets_expr),
            F.expr(f"sum({_WEIGHT}) AS size"),
        )
        .where("parts > 0"),
        materializer,
        traffic="sum(2 * size * parts)",
    )
    banded_texts = banded_texts.join(bands.for_join(), "band").withColumn(
        "lot", F.xxhash64("text")
    )

    # Process bucket pairs in multiple passes so that no shuffle uses much more disk than the texts themselves.
    shuffle_budget = max(
        candidates.totals["size"] or 0,
        get_parallelism(spark) * _BLOCKS_PER_PARTY * block_size,
    )
    num_passes = (bands.totals["traffic"] or 0) // shuffle_budget + 1

    def replicate_side(pass_index: int, is_index_side: bool) -> DataFrame:
        group_keys_expr = f"filter({_TEAMS_OF_HOST if is_index_side else _TEAMS_OF_GUEST}, team -> pmod(team, {num_passes}) = {pass_index})"
        side_df = banded_texts.where("away = 0") if is_index_side else banded_texts
        return side_df.selectExpr(
            f"explode({group_keys_expr}) AS team",
            "root",
            "text",
            f"{is_index_side} AS hosts",
        )

    def find_edges(pass_index: int) -> DataFrame:
        grouped = (
            replicate_side(pass_index, True)
            .union(replicate_side(pass_index, False))
            .groupBy("team")
        )
        return materializer(
            grouped.applyInArrow(
                lambda rows: _link_candidate_group(rows, threshold),
                "src long, dst long",
            )
        )

    return reduce(DataFrame.union, map(find_edges, range(num_passes)))


def _link_candidate_group(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Verify one group's candidate pairs and return edges, using union-find to skip pairs that are already connected."""
    roots, components = np.unique(rows["root"].to_numpy(), return_inverse=True)
    is_index_side = rows["hosts"].to_numpy()
    texts = [text for chunk in rows["text"].chunks for text in decode_texts(chunk)]
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parent = parents[node]
            parents[node], node = parents.get(parent, parent), parent
        return node

    if is_index_side.any():
        index = SegmentIndex(
            texts, components, np.flatnonzero(is_index_side), threshold
        )
        candidates = index.candidates(np.flatnonzero(~is_index_side))
        component_by_row = components.tolist()
        unconnected_pairs = (
            (probe, indexed)
            for probe, indexed in candidates
            if find_root(component_by_row[probe])
            != find_root(component_by_row[indexed])
        )
        # Long texts are expensive to compare, so keep batches small while each new edge may save the next comparison.
        min_batch_size = batch_size = (
            PAIRS_AT_ONCE if max(map(len, texts)) <= SHORT_LENGTH else 1
        )
        while pairs := list(islice(unconnected_pairs, batch_size)):
            max_edits = index.limits[[indexed for _, indexed in pairs]]
            is_similar = pairs_within_edits(
                [(texts[probe], texts[indexed]) for probe, indexed in pairs], max_edits
            )
            batch_size = (
                min_batch_size
                if is_similar.any()
                else min(2 * batch_size, PAIRS_AT_ONCE)
            )
            for probe, indexed in compress(pairs, is_similar):
                if (probe_root := find_root(component_by_row[probe])) != (
                    indexed_root := find_root(component_by_row[indexed])
                ):
                    parents[probe_root] = indexed_root
    return pa.table({"src": roots[list(parents)], "dst": roots[list(parents.values())]})
