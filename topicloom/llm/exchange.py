"""Sharded request/reply exchange that gives each corpus position an aggregate over all positions with the same key.

One row per word or byte would make the shuffle many times larger than the corpus, so rows are grouped into
*blocks* of bounded size. A block sends each of its distinct keys once, packed into one binary value per *shard* of
the key space. Each shard replies to every record it receives, and the replies are cogrouped with the original block.
Even a hot key reaches its shard at most once per block, and no task holds more than one block or shard in memory.
Every step is a pure function of its group, so Spark can safely recompute any of them after losing an executor.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.kernels.arrays import Grouping, byte_sizes, changes, pack, unpack
from topicloom.runtime import get_parallelism

BLOCK_BYTES_KEY = "spark.topicloom.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 4 << 20

_PACKET_SCHEMA = "shard long, block long, payload binary"


class ShardRequest(NamedTuple):
    """A block's request: ``records`` in ascending ``shards`` order, and a callback that builds output from the replies.

    The records must not depend on the order of the block's rows.
    """

    records: np.ndarray
    shards: np.ndarray
    conclude: Callable[[np.ndarray], pa.Table]


class Fingerprints(NamedTuple):
    """A block's ``hashes``, and a callback that builds output from their duplicate mask.

    Duplicates within the same ``owner`` are ignored.
    """

    hashes: np.ndarray
    conclude: Callable[[np.ndarray], pa.Table]
    owner: np.ndarray | None = None


def block_bytes(spark: SparkSession) -> int:
    """Return the configured number of bytes of text or records that a task processes at once."""
    return int(spark.conf.get(BLOCK_BYTES_KEY, str(DEFAULT_BLOCK_BYTES)))


def get_num_partitions(spark: SparkSession, total_bytes: int | None) -> int:
    """Return the number of blocks or shards to use for ``total_bytes`` of data."""
    return max((total_bytes or 0) // block_bytes(spark) + 1, 2 * get_parallelism(spark))


def assign_blocks(df: DataFrame, total_bytes: int | None, *key_cols: str) -> DataFrame:
    """Add a ``block`` column by hashing ``key_cols``. The block count is derived from ``total_bytes``, the size of ``df``."""
    return df.withColumn(
        "block",
        F.pmod(
            F.xxhash64(*key_cols),
            F.lit(get_num_partitions(df.sparkSession, total_bytes)),
        ),
    )


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each hash to its shard. The mapping is monotonic, so sorted hashes give sorted shards."""
    return (hashes >> 32) * shards >> 32


def shard_column(hash_col: str, shards: int) -> Column:
    """Return the column expression equivalent of ``hash_to_shard``."""
    return F.shiftright(F.shiftrightunsigned(hash_col, 32) * shards, 32)


def query_shards(
    blocks: DataFrame,
    build_request: Callable[[pa.Table], ShardRequest],
    compute_replies: Callable[..., np.ndarray],
    *,
    record: np.dtype | type,
    reply: np.dtype | type,
    schema: str,
    known: DataFrame | None = None,
) -> DataFrame:
    """Send each block's request to the shards and return the rows built from the replies, with the given ``schema``.

    ``compute_replies`` takes all records of one shard and returns one reply per record. If ``known``, a DataFrame
    with a ``shard`` column, is provided, the callback also receives that shard's rows from it.
    """

    def send_requests(rows):
        request = build_request(rows)
        starts = np.flatnonzero(changes(request.shards))
        return pa.table(
            {
                "shard": request.shards[starts].astype(np.int64),
                "block": pa.repeat(rows["block"][0], len(starts)),
                "payload": pack(
                    request.records, np.diff(starts, append=len(request.records))
                ),
            }
        )

    def handle_requests(packets, *known_rows):
        if not len(packets):
            return packets
        replies = compute_replies(
            unpack(packets["payload"], record), *known_rows
        ).astype(reply, copy=False)
        counts = byte_sizes(packets["payload"]) // np.dtype(record).itemsize
        return packets.drop_columns("payload").append_column(
            "payload", pack(replies, counts)
        )

    def handle_replies(rows, packets):
        return build_request(rows).conclude(
            unpack(packets.sort_by("shard")["payload"], reply)
        )

    by_shard = (
        blocks.groupBy("block")
        .applyInArrow(send_requests, _PACKET_SCHEMA)
        .groupBy("shard")
    )
    if known is None:
        replies = by_shard.applyInArrow(
            lambda packets: handle_requests(packets), _PACKET_SCHEMA
        )
    else:
        cogrouped = by_shard.cogroup(known.groupBy("shard"))
        replies = cogrouped.applyInArrow(
            lambda packets, rows: handle_requests(packets, rows), _PACKET_SCHEMA
        )
    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(handle_replies, schema)
    )


def find_duplicate_hashes(
    blocks: DataFrame,
    estimated_hashes: int | None,
    fingerprint: Callable[[pa.Table], Fingerprints],
    schema: str,
) -> DataFrame:
    """Flag duplicate hashes across ``blocks`` and return the rows that each block builds from its duplicate mask.

    ``estimated_hashes`` is the approximate total number of hashes. Only four bytes of each hash are shuffled. There
    are no false negatives, but the false positive rate is about 1 in 2,000 regardless of corpus size, so the results
    are candidates that the caller must verify.
    """
    num_shards = get_num_partitions(blocks.sparkSession, 4 * (estimated_hashes or 0))

    def build_request(rows: pa.Table) -> ShardRequest:
        hashes, build_output, owner = fingerprint(rows)
        groups = Grouping(hashes)
        if owner is None:
            is_local_duplicate = groups.sizes > 1
        else:
            is_local_duplicate = groups.reduce(np.minimum, owner) < groups.reduce(
                np.maximum, owner
            )
        records = groups.keys[0].astype(np.uint32) << 1 | is_local_duplicate
        return ShardRequest(
            records,
            hash_to_shard(groups.keys[0], num_shards),
            lambda is_duplicate: build_output(groups.to_rows(is_duplicate)),
        )

    def flag_duplicates(records: np.ndarray) -> np.ndarray:
        groups = Grouping(records >> 1)
        return groups.to_rows(groups.sizes > 1) | (records & 1 == 1)

    return query_shards(
        blocks,
        build_request,
        flag_duplicates,
        record=np.uint32,
        reply=bool,
        schema=schema,
    )
