"""Connected components of similar texts, using sketches to generate candidates and an exact test to verify them.

Candidate pairs are never materialized as rows, so the cost of a component is roughly linear in its size:

1. Occurrences are deduplicated by digest into *items*.
2. A sketch is a sequence of keys, and items that match on a key share a *bucket*. Heavily overlapping buckets are
   merged into a *cluster*, so that an item's text is shuffled about once rather than once per key.
3. Each task compares the items of a cluster that share a bucket, skipping pairs that are already connected.
4. A cluster too large for one task is hash-partitioned in two different ways, which connects most of its items. Items
   outside its largest component are then replicated to every partition, so that no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.exchange import (
    Fingerprints,
    block_bytes,
    find_duplicate_hashes,
    assign_blocks,
)
from topicloom.llm.kernels.arrays import (
    changes,
    sliding_uint64_view,
    mix64,
    ranges,
    generate_salts,
    unpack,
)
from topicloom.operators.graph_algorithms import contract_to_stars
from topicloom.runtime import (
    Materializer,
    MaterializedFrame,
    materialize_lookup_table,
    store,
)

# Takes the index of a query text and the indices of candidate texts, and returns the matching candidates.
Matcher = Callable[[int, np.ndarray], np.ndarray]

# Estimated size of an item in bytes. The fixed overhead caps partitions of short texts at a few thousand items.
_ROW_SIZE_EXPR = "(octet_length(text) + 1000L)"
# Up to this group size, testing all pairs in one batch is cheaper than skipping already connected pairs.
_SMALL_GROUP_SIZE = 5


@dataclass(frozen=True)
class SimilaritySpec:
    """Criteria for linking two texts: their sketches share a key of ``key_bytes`` bytes and a matcher accepts them.

    ``pair_test`` is an optional hook for matchers that can test many pairs in one batch.
    """

    key_bytes: int
    matcher: Callable[[pa.Array], Matcher]
    pair_test: Callable[[Matcher, np.ndarray, np.ndarray], np.ndarray] | None = None

    def buckets(self, sketches: pa.ChunkedArray) -> np.ndarray:
        """Return one row of bucket hashes per sketch."""
        padded = np.append(unpack(sketches), np.zeros(7, np.uint8))
        keys = (
            sliding_uint64_view(padded)[:: self.key_bytes] << 64 - 8 * self.key_bytes
        ).reshape(len(sketches), -1)
        return mix64(keys ^ generate_salts(keys.shape[1]))


def find_first_occurrences(
    occurrences: DataFrame,
    spec: SimilaritySpec,
    fetch_texts: Callable[[DataFrame], DataFrame],
    materialize: Materializer,
) -> DataFrame:
    """Return each ``digest`` whose component has multiple ``occurrences``, with the component's ``first`` position.

    An occurrence has a ``place`` (a struct used as its sort key), a ``digest`` and a ``sketch``. ``fetch_texts`` maps
    (``id``, ``place``) rows to (``id``, ``text``) rows; it only receives items that share a bucket.
    """
    items = store(
        occurrences.groupBy("digest")
        .agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            F.any_value("sketch").alias("sketch"),
        )
        .withColumn("id", F.monotonically_increasing_id()),
        materialize,
        size="sum(length(sketch))",
    )
    candidates = materialize(
        items.rows.join(
            materialize_lookup_table(
                _assign_clusters(items, spec, materialize), materialize
            ),
            "id",
        )
    )
    texts = fetch_texts(candidates.select("id", "place")).dropDuplicates(["id"])
    star_edges = _link_candidates(
        materialize(candidates.select("id", "clusters", "sketch").join(texts, "id")),
        spec,
        materialize,
    )
    roots = find_group_roots(star_edges, materialize).for_join()
    members = materialize(
        items.rows.join(roots, "id", "left")
        .where("copies > 1 OR root IS NOT NULL")
        .selectExpr("digest", "place", "coalesce(root, id) AS root")
    )
    first_positions = materialize_lookup_table(
        members.groupBy("root").agg(F.min("place").alias("first")), materialize
    )
    return members.join(first_positions, "root").select("digest", "first")


def link_items(
    items: MaterializedFrame, spec: SimilaritySpec, materialize: Materializer
) -> DataFrame:
    """Return an edge from each linked item (``high``) to the minimum ID in its component (``low``).

    ``items`` must already have ``id``, ``sketch`` and ``text`` columns. Its ``size`` total counts the sketch bytes.
    """
    clusters = materialize_lookup_table(
        _assign_clusters(items, spec, materialize), materialize
    )
    return _link_candidates(
        materialize(items.rows.select("id", "sketch", "text").join(clusters, "id")),
        spec,
        materialize,
    )


def find_group_roots(
    star_edges: DataFrame, materialize: Materializer
) -> MaterializedFrame:
    """Map each ``id`` in ``star_edges`` to its ``root``, the minimum ID in its component."""
    return store(
        star_edges.union(star_edges.select("low", "low").distinct()).toDF("id", "root"),
        materialize,
    )


def _assign_clusters(
    items: MaterializedFrame, spec: SimilaritySpec, materialize: Materializer
) -> DataFrame:
    """Assign ``clusters`` to each ``id`` that shares a bucket, so that all items in a bucket have a common cluster.

    A bucket's leader (``lead``) is its minimum item ID. Its cluster is the minimum leader across that item's buckets.
    """

    def compute_fingerprints(rows: pa.Table) -> Fingerprints:
        buckets = spec.buckets(rows["sketch"])
        ids = np.repeat(rows["id"].to_numpy(), buckets.shape[1])
        hashes = buckets.ravel()
        return Fingerprints(
            hashes,
            lambda selected: pa.table(
                {"id": ids[selected], "bucket": hashes[selected].view(np.int64)}
            ),
        )

    sketch_bytes = items.totals["size"] or 0
    blocks = assign_blocks(items.rows.select("id", "sketch"), sketch_bytes, "id")
    collisions = materialize(
        find_duplicate_hashes(
            blocks,
            sketch_bytes // spec.key_bytes,
            compute_fingerprints,
            "id long, bucket long",
        )
    )
    buckets = (
        collisions.groupBy("bucket")
        .agg(F.min("id").alias("lead"), F.count("*").alias("size"))
        .where("size > 1")
    )
    item_leaders = materialize(
        collisions.join(
            materialize_lookup_table(buckets.drop("size"), materialize), "bucket"
        )
        .select("id", "lead")
        .distinct()
    )
    leader_clusters = materialize_lookup_table(
        item_leaders.groupBy("id").agg(F.min("lead")).toDF("lead", "cluster"),
        materialize,
    )
    return (
        item_leaders.join(leader_clusters, "lead")
        .groupBy("id")
        .agg(F.collect_set("cluster").alias("clusters"))
    )


def _link_candidates(
    candidates: DataFrame, spec: SimilaritySpec, materialize: Materializer
) -> DataFrame:
    """Verify candidates and link each matched item (``high``) to the minimum ID in its component (``low``)."""
    max_bytes = block_bytes(candidates.sparkSession)
    members = candidates.selectExpr(
        "id", "sketch", "text", "explode(clusters) AS cluster"
    )
    cluster_sizes = members.groupBy("cluster").agg(
        F.expr(f"sum({_ROW_SIZE_EXPR}) AS weight")
    )
    clusters = store(
        cluster_sizes.selectExpr("*", f"ceil(weight / {max_bytes}) AS parts"),
        materialize,
        size="sum(weight)",
        most="max(parts)",
    )
    members = members.join(clusters.for_join(), "cluster").withColumn(
        "home", F.expr("pmod(xxhash64(id), parts)")
    )
    partitions_expr = "if(parts = 1, array(home), array(home, parts + pmod(xxhash64(id, parts), parts)))"
    partitioned = members.selectExpr(
        "*", f"explode({partitions_expr}) AS part"
    ).selectExpr(
        "xxhash64(cluster, part) AS team",
        "id",
        "id AS root",
        "sketch",
        "text",
        "true AS asks",
        "true AS hosts",
    )
    star_edges = contract_to_stars(
        _find_links(partitioned, clusters.totals["size"], spec)
    )
    if (clusters.totals["most"] or 0) <= 1:
        return star_edges

    roots = find_group_roots(star_edges, materialize).for_join()
    split_members = materialize(
        members.where("parts > 1")
        .join(roots, "id", "left")
        .withColumn("root", F.coalesce("root", "id"))
    )
    cross_edges = _link_split_clusters(split_members, max_bytes, spec, materialize)
    return (
        star_edges
        if cross_edges is None or cross_edges.isEmpty()
        else contract_to_stars(cross_edges.union(star_edges))
    )


def _link_split_clusters(
    members: DataFrame, max_bytes: int, spec: SimilaritySpec, materialize: Materializer
) -> DataFrame | None:
    """Find edges across the partitions of split clusters, or return None if each cluster is already connected.

    Items outside a cluster's largest component are compared against all of its partitions, in size-bounded batches.
    """
    unresolved_clusters = store(
        members.groupBy("cluster", "parts", "root")
        .agg(F.expr(f"sum({_ROW_SIZE_EXPR}) AS weight"))
        .groupBy("cluster", "parts")
        .agg(
            F.expr("max_by(root, weight) AS bulk"),
            F.expr(f"ceil((sum(weight) - max(weight)) / {max_bytes}) AS parties"),
        )
        .where("parties > 0"),
        materialize,
        teams="sum(parts * parties)",
    )
    if not unresolved_clusters.totals["teams"]:
        return None
    members = members.join(unresolved_clusters.for_join(), ["cluster", "parts"])
    columns = ["cluster", "id", "root", "sketch", "text"]
    targets = members.selectExpr(
        *columns,
        "true AS hosts",
        "home AS part",
        "explode(sequence(0, parties - 1)) AS party",
    )
    queries = members.where("root != bulk").selectExpr(
        *columns,
        "false",
        "explode(sequence(0, parts - 1))",
        "pmod(xxhash64(id), parties)",
    )
    comparison_groups = targets.union(queries).selectExpr(
        "xxhash64(cluster, part, party) AS team",
        "id",
        "root",
        "sketch",
        "text",
        "NOT hosts AS asks",
        "hosts",
    )
    return materialize(
        _find_links(
            comparison_groups, 2 * max_bytes * unresolved_clusters.totals["teams"], spec
        )
    )


def _find_links(
    comparison_groups: DataFrame, total_bytes: int | None, spec: SimilaritySpec
) -> DataFrame:
    """Return enough edges between roots (``src``, ``dst``) to connect each query item to all similar target items.

    Rows are compared within groups keyed by ``team``; ``asks`` flags the queries and ``hosts`` flags the targets.
    """

    def find_block_edges(rows):
        rows = rows.sort_by(
            [("team", "ascending"), ("hosts", "ascending"), ("id", "ascending")]
        )
        group_ids, ids, roots, is_query, is_target = (
            rows[name].to_numpy() for name in ("team", "id", "root", "asks", "hosts")
        )
        _, unique_rows, text_ids = np.unique(
            ids, return_index=True, return_inverse=True
        )
        matcher = spec.matcher(rows["text"].take(unique_rows))
        buckets = spec.buckets(rows["sketch"])
        new_roots = roots.copy()
        bounds = np.append(np.flatnonzero(changes(group_ids)), len(rows))
        is_small = np.diff(bounds) <= (_SMALL_GROUP_SIZE if spec.pair_test else 0)
        for group in map(slice, bounds[:-1][~is_small], bounds[1:][~is_small]):
            _merge_similar_items(
                new_roots[group],
                text_ids[group],
                buckets[group],
                is_query[group],
                is_target[group],
                matcher,
            )
        if is_small.any():
            left, right = _all_pairs(bounds[:-1][is_small], bounds[1:][is_small])
            linked = (
                is_query[left]
                & is_target[right]
                & (roots[left] != roots[right])
                & (buckets[left] == buckets[right]).any(1)
            )
            linked[np.flatnonzero(linked)] = spec.pair_test(
                matcher, text_ids[left[linked]], text_ids[right[linked]]
            )
            roots, new_roots = np.append(roots, roots[right[linked]]), np.append(
                new_roots, roots[left[linked]]
            )
        return pa.table({"src": roots, "dst": new_roots}).filter(roots != new_roots)

    return (
        assign_blocks(comparison_groups, total_bytes, "team")
        .groupBy("block")
        .applyInArrow(find_block_edges, "src long, dst long")
    )


def _all_pairs(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``i < j`` within each range."""
    rows = ranges(starts, stops - starts)
    pair_counts = np.repeat(stops, stops - starts) - rows - 1
    return np.repeat(rows, pair_counts), ranges(rows + 1, pair_counts)


def _merge_similar_items(
    roots: np.ndarray,
    text_ids: np.ndarray,
    buckets: np.ndarray,
    is_query: np.ndarray,
    is_target: np.ndarray,
    matcher: Matcher,
) -> None:
    """Merge the components of similar items, updating ``roots`` in place to each component's minimum root.

    Candidates are tested in batches of increasing size, since one match lets the rest of its component be skipped.
    """
    for query in np.flatnonzero(is_query[:-1]).tolist():
        candidates = (
            query
            + 1
            + np.flatnonzero(
                is_target[query + 1 :] & (roots[query + 1 :] != roots[query])
            )
        )
        candidates = candidates[(buckets[candidates] == buckets[query]).any(axis=1)]
        batch_size = 8
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            matches = matcher(text_ids[query], text_ids[batch])
            if len(matches):
                roots_to_merge = np.append(
                    roots[batch[np.searchsorted(text_ids[batch], matches)]],
                    roots[query],
                )
                roots[np.isin(roots, roots_to_merge, kind="sort")] = (
                    roots_to_merge.min()
                )
                candidates = candidates[roots[candidates] != roots[query]]
