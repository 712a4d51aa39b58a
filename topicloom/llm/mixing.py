"""Mix sources to target weights with Poisson resampling, using only Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.llm.frames import unique_column_name
from topicloom.runtime import store

# Counts more than this many times (standard deviation + 1) from the mean have probability below 1e-16.
_POISSON_TAIL_WIDTH = 10
# Maximum number of rows that one input row is exploded into within a single task.
_COPIES_PER_BATCH = 1000
_UNIFORM_BITS = 53


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample ``documents`` so that each ``source`` reaches its target share, and shuffle the result.

    Each document's copy count is Poisson-distributed, with its source's ``rate`` as the mean (see
    ``compute_source_rates``). Counts come from inverse CDF sampling on a hash of ``doc_id`` and ``seed``, so they are
    deterministic across runs and retries. Each output row is a document with its ``rate``, total ``copies``,
    zero-based ``copy`` index and ``shuffle_key``. Rows are sorted by that key across all partitions.

    A null source is treated as a separate source. Documents with a null id are sampled by a hash of their text.
    Duplicate rows get the same copy count. Text is passed through unchanged. Empty input produces empty output.
    """
    rates = compute_source_rates(
        documents, weights, exponent=exponent, epochs=epochs, size=size
    )
    cdfs = store(_build_poisson_cdfs(rates), most="max(fewest + size(cumulative))")
    cdf_col = unique_column_name(documents, "law")
    batch_start_col = unique_column_name(documents, "first")
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
    )
    uniform = F.shiftrightunsigned(doc_hash, 64 - _UNIFORM_BITS) / float(
        1 << _UNIFORM_BITS
    )
    n_copies = F.col(cdf_col)["fewest"] + F.size(
        F.filter(F.col(cdf_col)["cumulative"], lambda p: p <= uniform)
    )
    batches = (
        documents.join(
            cdfs.for_join().select(F.struct("*").alias(cdf_col)),
            F.expr(f"source <=> {cdf_col}.source"),
        )
        .withColumns({"rate": F.col(cdf_col)["rate"], "copies": n_copies})
        .drop(cdf_col)
        .withColumn(
            batch_start_col,
            F.expr(
                f"explode(if(copies > 0, sequence(0, copies - 1, {_COPIES_PER_BATCH}), NULL))"
            ),
        )
    )
    if (cdfs.totals["most"] or 0) > _COPIES_PER_BATCH:
        batches = batches.repartition(
            int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    batch_end_expr = f"least({batch_start_col} + {_COPIES_PER_BATCH}, copies) - 1"
    return (
        batches.withColumn(
            "copy", F.expr(f"explode(sequence({batch_start_col}, {batch_end_expr}))")
        )
        .drop(batch_start_col)
        .withColumn("shuffle_key", F.xxhash64(doc_hash, "copy"))
        .orderBy("shuffle_key")
    )


def compute_source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the current ``amount``, target ``share`` and required sampling ``rate`` of each ``source``.

    ``amount`` is the document count, or the sum of ``size`` if given (nulls count as 0). Shares are proportional to
    ``weights``, normalized over sources with a positive amount; unlisted sources get a share of 0. Without
    ``weights``, shares are proportional to ``amount ** exponent``, which upsamples small sources. The target output
    size is ``epochs`` times the input size.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("weights and epochs must be finite and not negative")
    amount = F.count("*") if size is None else F.coalesce(F.sum(size), F.lit(0))
    weight = (
        F.pow("amount", exponent) if weights is None else _lookup_source_weight(weights)
    )
    amounts = documents.groupBy("source").agg(amount.cast("double").alias("amount"))
    weighted = amounts.withColumn(
        "weight", F.when(F.col("amount") > 0, weight).otherwise(0.0)
    )
    sources = store(weighted, amount="sum(amount)", weight="sum(weight)")
    share = F.col("weight") / (sources.totals["weight"] or 1.0)
    rate = F.coalesce(
        F.try_divide(share * epochs * (sources.totals["amount"] or 0.0), "amount"),
        F.lit(0.0),
    )
    return sources.rows.select(
        "source", "amount", share.alias("share"), rate.alias("rate")
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    names = [name for name in weights if name is not None]
    weight_map = F.map_from_arrays(
        F.lit(names).cast("array<string>"),
        F.lit([float(weights[name]) for name in names]).cast("array<double>"),
    )
    source_weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
    )
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a truncated Poisson CDF (``cumulative``) for each ``source``, starting at the count ``fewest``.

    Uses the recurrence ``p(count) = p(count - 1) * rate / count``, computed in log space and normalized to sum to
    one. This works for any rate, whereas starting from ``exp(-rate)`` underflows for rates above 745.
    """
    half_width = f"{_POISSON_TAIL_WIDTH} * (sqrt(rate) + 1)"
    running_window = Window.partitionBy("source").orderBy("count")
    return (
        rates.where("rate > 0")
        .selectExpr(
            "source", "rate", f"greatest(floor(rate - {half_width}), 0) AS fewest"
        )
        .withColumn(
            "count", F.expr(f"explode(sequence(fewest, ceil(rate + {half_width})))")
        )
        .withColumn(
            "odds",
            F.exp(
                F.sum(F.expr("if(count = fewest, 0, ln(rate / count))")).over(
                    running_window
                )
            ),
        )
        .withColumn(
            "cumulative",
            F.sum("odds").over(running_window)
            / F.sum("odds").over(Window.partitionBy("source")),
        )
        .groupBy("source", "rate", "fewest")
        .agg(F.sort_array(F.collect_list("cumulative")).alias("cumulative"))
    )
