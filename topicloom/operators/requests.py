"""Requests to expand manually selected topics: ``request_id``, ``input_topic``, ``first_layer``, ``second_layer``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import parse_count, trim_padding

# Weight for manually selected topics, which have no mention count.
MANUAL_WEIGHT = 0.3


def explode_topic_list(requests: DataFrame) -> DataFrame:
    """Explode the comma-separated ``input_topic`` into rows of ``position``, ``topic`` and ``weight``.

    Only the full string is trimmed. Individual entries are kept as is, including empty ones and duplicates.
    """
    passthrough_cols = requests.drop("input_topic").columns
    entries = F.posexplode(F.split(trim_padding("input_topic"), ",")).alias(
        "place", "topic"
    )
    return requests.select(*passthrough_cols, entries).selectExpr(
        *passthrough_cols,
        "place + 1 AS position",
        "topic",
        f"{MANUAL_WEIGHT}D AS weight",
    )


def validate_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into valid rows with parsed layer sizes and rejected rows with raw values and a ``reason``."""
    layer_sizes = {name: parse_count(name) for name in ("first_layer", "second_layer")}
    reason = F.when(F.isnull("input_topic"), "no_topics")
    for name, size in layer_sizes.items():
        reason = reason.when(F.coalesce(size, F.lit(0)) == 0, f"bad_{name}")
    rejected = requests.withColumn("reason", reason).where("reason IS NOT NULL")
    return requests.where(reason.isNull()).withColumns(layer_sizes), rejected
