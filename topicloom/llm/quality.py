"""Quality filtering with a short-circuiting cascade of rules, ordered by rejection rate per unit cost."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.llm.frames import apply_text_kernel, slice_batches, with_struct_fields
from topicloom.llm.kernels.arrays import as_struct
from topicloom.llm.quality_rules import STANDARD_RULES, Measure, Rule

SAMPLE_SIZE = 2000
# Per-text cost of evaluating a rule whose counts have already been computed.
_COMPARISON_SECONDS = 1e-8


@dataclass(frozen=True)
class CascadeStep:
    """A cascade rule with its estimated marginal ``seconds`` per text and ``rejection`` rate on texts that reach it."""

    rule: Rule
    seconds: float
    rejection: float


@dataclass(frozen=True)
class Cascade:
    """Rules in evaluation order. The order affects cost but not which texts are kept."""

    steps: tuple[CascadeStep, ...]

    def apply(self, documents: DataFrame, report: Sequence[Measure] = ()) -> DataFrame:
        """Add ``kept``, ``rejected_by`` (the first rejecting rule, or null) and the counts requested in ``report``.

        Measures not in ``report`` are computed lazily, only for texts that reach a rule that needs them.
        Rows are evaluated independently on their full ``text``, so ids and duplicate rows do not affect the result.
        Null text is treated as empty.
        """
        rules = [step.rule for step in self.steps]
        count_fields = "".join(
            f", {name} long" for measure in report for name in measure.names
        )
        schema = f"kept boolean, rejected_by string{count_fields}"
        return with_struct_fields(
            documents,
            apply_text_kernel(
                lambda texts: run_rules(texts, rules, report), schema, "text"
            ),
        )


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_size: int = SAMPLE_SIZE,
) -> Cascade:
    """Profile ``rules`` on about ``sample_size`` random documents and order them by rejection rate per unit cost.

    If ``documents`` is empty, the rules keep their original order.
    """
    measures = list(dict.fromkeys(measure for rule in rules for measure in rule.needs))

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            counts, seconds = {}, []
            for measure in measures:
                start_time = time.thread_time()
                counts.update(measure.take(batch["text"]))
                seconds.append((time.thread_time() - start_time) / len(batch))
            outcomes = np.array([rule.rejects(counts) for rule in rules], bool).reshape(
                len(rules), len(batch)
            )
            yield pa.record_batch(
                {
                    "verdicts": pa.array(outcomes.T.tolist(), pa.list_(pa.bool_())),
                    "seconds": pa.array([seconds] * len(batch), pa.list_(pa.float64())),
                }
            )

    sample = documents.select("text").sample(
        min(1.0, sample_size / max(documents.count(), 1)), seed=0
    )
    profiles = sample.mapInArrow(
        profile_batches, "verdicts array<boolean>, seconds array<double>"
    ).collect()
    seconds = np.mean(
        [row.seconds for row in profiles] or [[0.0] * len(measures)], axis=0
    )
    return order_rules(
        rules,
        dict(zip(measures, seconds.tolist())),
        Counter(tuple(row.verdicts) for row in profiles),
    )


def order_rules(
    rules: Sequence[Rule],
    measure_seconds: Mapping[Measure, float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> Cascade:
    """Order ``rules`` greedily, given each measure's cost and the text count for each combination of rule outcomes.

    Rules overlap and share measures, so each rule is scored only on texts that pass the preceding rules, and its
    cost includes only the measures that have not been computed yet.
    """
    remaining, pending_costs, steps = list(range(len(rules))), dict(measure_seconds), []

    def estimate_step(index: int) -> CascadeStep:
        n_rejected = sum(
            count for outcome, count in outcome_counts.items() if outcome[index]
        )
        cost = _COMPARISON_SECONDS + sum(
            pending_costs.get(measure, 0.0) for measure in rules[index].needs
        )
        return CascadeStep(
            rules[index], cost, n_rejected / max(sum(outcome_counts.values()), 1)
        )

    while remaining:
        best_index, step = max(
            ((index, estimate_step(index)) for index in remaining),
            key=lambda x: x[1].rejection / x[1].seconds,
        )
        steps.append(step)
        remaining.remove(best_index)
        outcome_counts = {
            outcome: count
            for outcome, count in outcome_counts.items()
            if not outcome[best_index]
        }
        pending_costs = {
            measure: cost
            for measure, cost in pending_costs.items()
            if measure not in step.rule.needs
        }
    return Cascade(tuple(steps))


def run_rules(
    texts: pa.Array, rules: Sequence[Rule], report: Sequence[Measure] = ()
) -> pa.StructArray:
    """Apply ``rules`` in order to a batch of ``texts``, skipping texts that an earlier rule rejected."""
    active_rows, counts = np.arange(len(texts)), {}
    rejected_by = np.full(len(texts), None)

    def compute_measures(measures: Sequence[Measure]) -> None:
        for measure in measures:
            if measure.names[0] not in counts:
                for name, values in measure.take(texts.take(active_rows)).items():
                    counts.setdefault(name, np.zeros(len(texts), np.int64))[
                        active_rows
                    ] = values

    compute_measures(report)
    for rule in rules:
        if not len(active_rows):
            break
        compute_measures(rule.needs)
        is_rejected = rule.rejects(
            {name: values[active_rows] for name, values in counts.items()}
        )
        rejected_by[active_rows[is_rejected]] = rule.name
        active_rows = active_rows[~is_rejected]
    reasons = pa.array(rejected_by, pa.string())
    reported_counts = {
        name: counts[name] for measure in report for name in measure.names
    }
    return as_struct(kept=reasons.is_null(), rejected_by=reasons, **reported_counts)
