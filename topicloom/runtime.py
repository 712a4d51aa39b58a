"""Spark runtime utilities: shared scratch space, reliable checkpoints and size-checked broadcasts."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from topicloom.sources.filesystem import temporary_folder

_log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_KEY = "spark.topicloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_OBSERVATION_TIMEOUT_SECONDS = 2
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 2 << 20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Computes a DataFrame once, writes it to shared storage and returns the stored copy.
Materializer = Callable[[DataFrame], DataFrame]

_scoped_materializer: ContextVar[Materializer | None] = ContextVar(
    "short_lived", default=None
)


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its aggregate metrics and whether it fits the broadcast limit."""

    rows: DataFrame
    is_small: bool
    totals: dict[str, Any]

    def for_join(self) -> DataFrame:
        """Return the rows hinted as the lookup side of a join whose other side may be skewed.

        A small table is broadcast, so hot keys are not shuffled into one task. Otherwise a sort-merge
        join is used, which lets adaptive query execution split skewed partitions.
        """
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    The directory is configured by ``spark.checkpoint.dir``. It may be unset only in local mode,
    which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="topicloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def resolve_output_dir(spark: SparkSession, requested_dir: str | None) -> str:
    """Return the requested output directory, defaulting to a new path under the scratch directory."""
    if requested_dir:
        return requested_dir.rstrip("/")
    output_dir = f"{get_scratch_dir(spark).rstrip('/')}/output-{uuid.uuid4().hex}"
    _log.info("no output folder was given; writing to %s", output_dir)
    return output_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to shared storage and truncate its lineage. The result survives executor loss."""
    if materializer := _scoped_materializer.get():
        return materializer(frame)
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def store(
    frame: DataFrame, hold: Materializer = materialize, /, **totals: str
) -> MaterializedFrame:
    """Materialize ``frame`` with ``hold``, computing its size and the SQL aggregates ``totals`` in the same pass."""
    observation = Observation()
    aggregates = [
        F.expr(f"{expr} AS `{name}`")
        for name, expr in {"_bytes": _total_bytes_sql(frame), **totals}.items()
    ]
    materialized = hold(frame.observe(observation, *aggregates))
    metrics = (
        _get_observed_metrics(observation)
        or materialized.select(aggregates).collect()[0].asDict()
    )
    return MaterializedFrame(
        materialized, _is_within_broadcast_limit(frame, metrics.pop("_bytes")), metrics
    )


def materialize_lookup_table(
    frame: DataFrame, hold: Materializer = materialize
) -> DataFrame:
    """Materialize ``frame`` and add a join hint based on its size; see ``MaterializedFrame.for_join``."""
    return store(frame, hold).for_join()


def fits_broadcast(frame: DataFrame) -> bool:
    """Scan ``frame`` to check whether its size is within ``spark.topicloom.maxBroadcastBytes``."""
    return _is_within_broadcast_limit(
        frame, frame.selectExpr(_total_bytes_sql(frame)).collect()[0][0]
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer that writes Parquet to a new scratch subdirectory, which is deleted on exit.

    Parquet is more compact than a checkpoint and supports predicate pushdown. It also has accurate size
    statistics, whereas a checkpoint inherits its plan's estimate. With iterative self-joins, that
    estimate grows to so many digits that query planning stalls.

    Within this context Spark also cleans up each query's shuffle files as soon as the query ends, so a
    multi-step job only needs enough local disk for its largest step.
    """

    def materialize_to_parquet(frame: DataFrame) -> DataFrame:
        path = f"{temp_dir}/{uuid.uuid4().hex}"
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    with temporary_folder(spark, get_scratch_dir(spark)) as temp_dir, _override_conf(
        spark, _SHUFFLE_CLEANUP_KEY, "true"
    ):
        yield materialize_to_parquet


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything this thread materialized in the context. Write out any results needed later."""
    with scratch_tables(spark) as materializer:
        token = _scoped_materializer.set(materializer)
        try:
            yield
        finally:
            _scoped_materializer.reset(token)


@contextmanager
def lasting_results() -> Iterator[None]:
    """Retain everything this thread materializes in the context, even inside ``short_lived_results``."""
    token = _scoped_materializer.set(None)
    try:
        yield
    finally:
        _scoped_materializer.reset(token)


@contextmanager
def small_batches(
    spark: SparkSession, size: int = _SMALL_BATCH_BYTES
) -> Iterator[None]:
    """Temporarily cap Arrow batches at about ``size`` bytes. The default 10,000 rows is large for full documents."""
    with _override_conf(spark, _BATCH_BYTES_KEY, str(size)):
        yield


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores, accounting for dynamic allocation."""
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return cores


def repartition_if_small(frame: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled.

    Hash partitioning by ``unique_key``, if given, avoids the sort that round-robin partitioning requires.
    """
    parallelism = get_parallelism(frame.sparkSession)
    # Spark splits even one small file into a partition per core, though all its rows may be in one partition.
    has_enough_partitions = (
        frame.rdd.getNumPartitions() > 2 * parallelism
        or len(frame.inputFiles()) >= parallelism
    )
    return (
        frame if has_enough_partitions else frame.repartition(parallelism, *unique_key)
    )


def repartition_and_materialize_if_small(
    frame: DataFrame, *unique_key: str
) -> DataFrame:
    """Apply ``repartition_if_small`` and, if it repartitions, materialize the result for repeated reads."""
    repartitioned = repartition_if_small(frame, *unique_key)
    return frame if repartitioned is frame else materialize(repartitioned)


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def _get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or an empty dict on timeout: Spark may drop their listener events under load."""
    metrics: dict[str, Any] = {}
    thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    thread.start()
    thread.join(_OBSERVATION_TIMEOUT_SECONDS)
    return dict(metrics)


def _is_within_broadcast_limit(frame: DataFrame, size: int) -> bool:
    limit = int(
        frame.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    if size > limit:
        _log.info(
            "a table of %s takes %d bytes and will not be broadcast",
            ", ".join(frame.columns),
            size,
        )
    return size <= limit


def _total_bytes_sql(frame: DataFrame) -> str:
    """Build a SQL aggregate that estimates the size of ``frame`` in bytes."""
    row_bytes = " + ".join(
        _value_bytes_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    return f"coalesce(sum({row_bytes}), 0)"


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_bytes_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StringType
    ):
        return f"16L + coalesce(16L * size({value}) + octet_length(array_join({value}, '')), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"16L + coalesce({4 if data_type.elementType == FloatType() else 8}L * size({value}), 0)"
    if isinstance(data_type, (ArrayType, MapType)):
        raise TypeError(f"cannot measure a column of type {data_type.simpleString()}")
    return "8L"
