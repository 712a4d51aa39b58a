"""Parquet tables written in numbered, idempotent batches, so an interrupted writer can be rerun safely.

Each batch has its own directory and is committed once Spark writes the ``_SUCCESS`` marker there.
Rewriting a committed batch is a no-op, while an incomplete batch is overwritten.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.operators.ranking import top_per_group
from topicloom.sources.filesystem import SUCCESS_MARKER, is_write_complete, glob_paths


class BatchTable:
    """An append-only table with one ``path/label=N`` directory per batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, label: str = "batch"
    ):
        self._spark = spark
        self._prefix = f"{path}/{label}="
        self._schema = StructType.fromDDL(schema)

    def finished(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        markers = glob_paths(self._spark, f"{self._prefix}*/{SUCCESS_MARKER}")
        return sorted(
            int(re.search(rf"=(\d+)/{SUCCESS_MARKER}$", marker)[1])
            for marker in markers
        )

    def has(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is committed."""
        return is_write_complete(self._spark, f"{self._prefix}{batch_id}")

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Write ``rows`` as ``batch_id``, unless that batch is already committed."""
        if not self.has(batch_id):
            self.replace(batch_id, rows)

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Write ``rows`` as ``batch_id``, overwriting the batch if it exists."""
        rows.select(self._schema.names).to(self._schema).write.parquet(
            f"{self._prefix}{batch_id}", mode="overwrite"
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            f"{self._prefix}{batch_id}"
            for batch_id in (self.finished() if batch_ids is None else batch_ids)
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, and a read returns the latest row for each key. A full
    snapshot is written every ``snapshot_every`` batches to keep reads fast; older directories are
    then no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        storage_schema = f"{schema}, _batch long, _deleted boolean"
        self._changes = BatchTable(spark, path, storage_schema)
        self._snapshots = BatchTable(spark, path, storage_schema, "snapshot")
        self._spark = spark
        self._deliveries = BatchTable(spark, path, "input string", "delivery")
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def has(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is committed."""
        return self._changes.has(batch_id)

    def next_batch(self) -> int:
        """Return the id following the last committed batch."""
        snapshot_ids, change_ids = self._current_batches()
        return max([*snapshot_ids, *change_ids], default=-1) + 1

    def batch_for(self, input_id: str, recent: int = 1) -> int:
        """Return the batch id, starting at 1, for the input identified by ``input_id`` (e.g. a checksum).

        If one of the last ``recent`` batches had the same input, return its id so that reapplying the input
        is a no-op. Otherwise record ``input_id`` under the next batch id and return that id.
        """
        next_id = max(self.next_batch(), 1)
        for batch_id in range(max(next_id - recent, 1), next_id):
            if (
                self._deliveries.has(batch_id)
                and self._deliveries.read([batch_id]).first()[0] == input_id
            ):
                return batch_id
        input_record = self._spark.range(1, numPartitions=1).withColumn(
            "input", F.lit(input_id)
        )
        self._deliveries.replace(next_id, input_record)
        return next_id

    def upsert(
        self, batch_id: int, rows: DataFrame, deleted: Column | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Rows matching ``deleted`` delete their key instead."""
        if self.has(batch_id):
            return
        snapshot_ids, change_ids = self._current_batches()
        if batch_id <= max([*snapshot_ids, *change_ids], default=-1):
            raise ValueError(f"batch {batch_id} comes after a later batch was applied")
        metadata = {"_batch": F.lit(batch_id), "_deleted": F.lit(False)}
        self._changes.append(
            batch_id,
            rows.withColumns(
                metadata if deleted is None else {**metadata, "_deleted": deleted}
            ),
        )
        if len(change_ids) + 1 >= self._snapshot_every:
            self._snapshots.append(batch_id, self.read().withColumns(metadata))

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching``, which holds some or all key columns."""
        snapshot_ids, change_ids = self._current_batches()
        if snapshot_ids:
            rows = self._snapshots.read(snapshot_ids)
        else:
            rows = self._changes.read(change_ids[:1])
            change_ids = change_ids[1:]
        rows = _filter_by_keys(rows, matching)
        if change_ids:
            changes = latest = _filter_by_keys(self._changes.read(change_ids), matching)
            if len(change_ids) > 1:
                latest = top_per_group(
                    changes, self._keys, [F.desc("_batch")], 1, "_age"
                ).drop("_age")
            # The base rows are only anti-joined to the changed keys, which avoids a shuffle when few keys changed.
            rows = latest.unionByName(rows.join(changes, self._keys, "left_anti"))
        return rows.where("NOT _deleted").select(self._columns)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by ``batch_id``, with a ``deleted`` flag."""
        return (
            self._changes.read([batch_id])
            .drop("_batch")
            .withColumnRenamed("_deleted", "deleted")
        )

    def _current_batches(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.finished()[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.finished()
            if batch_id > max(snapshot_ids, default=-1)
        ]


def checksum(rows: DataFrame) -> str:
    """Return an order-independent checksum of ``rows``."""
    return rows.selectExpr(
        "concat_ws(':', count(*), sum(CAST(xxhash64(*) AS decimal(38))))"
    ).first()[0]


def _filter_by_keys(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    return rows if keys is None else rows.join(keys, keys.columns, "left_semi")
