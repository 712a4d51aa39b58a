"""Licence detection using the Dice coefficient of word bigrams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.batches import sizes_to_offsets
from topicloom.llm.frames import apply_text_kernel
from topicloom.llm.kernels.arrays import find_runs
from topicloom.llm.kernels.words import ALPHANUMERIC, WordBatch, window_hashes
from topicloom.llm.license_templates import STANDARD_TEMPLATES, Template

MIN_DICE = 0.8
# Templates are serialized with every task. The full SPDX list is under a quarter of this limit.
MAX_TEMPLATE_BYTES = 16 << 20

_SLOT_BITS = 20
# Tolerance so that floating-point rounding does not exclude a size that lies exactly on a bound.
_EPSILON = 1e-9
_MATCHES_SCHEMA = (
    "array<struct<license: string, dice: double, first_word: long, words: long>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "first_word": pa.int64(),
        "words": pa.int64(),
    }
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add the licence ``matches`` found in each ``text``, plus the ``license`` and ``dice`` of the best match.

    Matching ignores case (A-Z), ASCII punctuation and layout. A notice is usually a small part of a document, so
    templates are compared with each line, sentence and run of licence-like sentences as well as the full text.
    A passage matches its closest template if their word bigram multisets have a Dice coefficient of at least
    ``min_dice``. Each match includes its zero-based ``first_word`` and its length in ``words``.

    Matches are ranked by shared bigram count times Dice coefficient, so full licence texts rank above short mentions.
    Matches that overlap a higher-ranked one are dropped. Ties are broken by passage position, then licence name.
    If nothing matches, as with null or empty text, ``matches`` is empty and ``license`` and ``dice`` are null. Rows
    are processed independently, so ids and duplicate rows do not affect the result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"templates must not exceed {MAX_TEMPLATE_BYTES} bytes; scan for them in several runs"
        )
    index = TemplateIndex(templates, min_dice)
    best_match = F.get("matches", 0)
    scanned = documents.withColumn(
        "matches", apply_text_kernel(index.scan, _MATCHES_SCHEMA, "text")
    )
    return scanned.withColumns(
        {"license": best_match["license"], "dice": best_match["dice"]}
    )


class TemplateIndex:
    """Index of licence templates, stored as multisets of bigram hashes and sorted by size.

    Two multisets cannot reach ``min_dice`` if their size ratio is below ``min_dice / (2 - min_dice)``.
    The same ratio is the minimum fraction of a passage's bigrams that must occur in some template.
    """

    def __init__(self, templates: Sequence[Template], min_dice: float):
        words = WordBatch(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC,
        )
        bigrams = window_hashes(words.hashes(), words.windows(2)[1], 2)
        sizes = words.window_counts(2)
        template_bigrams = np.split(bigrams, sizes_to_offsets(sizes)[1:-1])
        order = np.argsort(sizes, kind="stable")
        self._sizes = sizes[order]
        self._entries = [
            (templates[i].license, Counter(template_bigrams[i].tolist()), int(sizes[i]))
            for i in order
        ]
        self._slots = np.unique(bigrams >> 64 - _SLOT_BITS).astype(np.int64)
        self._min_dice = min_dice
        self._ratio = min_dice / (2 - min_dice) * (1 - _EPSILON)

    def candidates(self, size: int) -> list[tuple[str, Counter, int]]:
        """Return (licence, bigram counts, size) for each template that a passage of ``size`` bigrams could match."""
        start, end = np.searchsorted(
            self._sizes, [size * self._ratio, size / self._ratio]
        )
        return self._entries[start:end]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of licence matches for each text."""
        words = WordBatch(texts, ALPHANUMERIC)
        bigrams = window_hashes(words.hashes(), slice(None), 2)
        slot_mask = np.zeros(1 << _SLOT_BITS, bool)
        slot_mask[self._slots] = True
        hit_prefix_sums = sizes_to_offsets(
            slot_mask[(bigrams >> 64 - _SLOT_BITS).view(np.int64)]
        )

        candidate_matches = []
        for start, end in self._passages(words, hit_prefix_sums):
            if closest := self._closest(bigrams[start : end - 1]):
                dice, license_name, n_shared = closest
                candidate_matches.append(
                    (-n_shared * dice, start, end, license_name, dice)
                )

        matches = [[] for _ in range(len(texts))]
        is_matched = np.zeros(len(words.starts), bool)
        for _, start, end, license_name, dice in sorted(candidate_matches):
            if not is_matched[start:end].any():
                is_matched[start:end] = True
                row = np.searchsorted(words.offsets, start, "right") - 1
                matches[row].append(
                    (license_name, dice, start - int(words.offsets[row]), end - start)
                )
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _passages(
        self, words: WordBatch, hit_prefix_sums: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return candidate word ranges with enough template bigram hits, given the hit count before each word."""

        def has_enough_hits(
            starts: np.ndarray, ends: np.ndarray, min_fraction: float
        ) -> np.ndarray:
            return hit_prefix_sums[ends - 1] - hit_prefix_sums[
                starts
            ] >= min_fraction * (ends - starts - 1)

        text_bounds = np.unique(words.offsets)
        line_bounds = np.union1d(
            text_bounds,
            np.searchsorted(words.starts, np.flatnonzero(words.raw == ord("\n"))),
        )
        period_offsets = np.flatnonzero(
            (words.raw[:-1] == ord(".")) & (words.raw[1:] <= ord(" "))
        )
        sentence_bounds = np.union1d(
            line_bounds, np.searchsorted(words.starts, period_offsets)
        )
        is_license_like = has_enough_hits(
            sentence_bounds[:-1], sentence_bounds[1:], self._ratio / 2
        )
        run_starts, run_ends = find_runs(
            is_license_like, np.isin(sentence_bounds[:-1], text_bounds)
        )
        starts = np.concatenate(
            [
                text_bounds[:-1],
                line_bounds[:-1],
                sentence_bounds[:-1],
                sentence_bounds[run_starts],
            ]
        )
        ends = np.concatenate(
            [
                text_bounds[1:],
                line_bounds[1:],
                sentence_bounds[1:],
                sentence_bounds[run_ends],
            ]
        )
        is_candidate = (ends - starts > 1) & has_enough_hits(starts, ends, self._ratio)
        return set(zip(starts[is_candidate].tolist(), ends[is_candidate].tolist()))

    def _closest(self, bigrams: np.ndarray) -> tuple[float, str, int] | None:
        """Return (dice, licence, shared bigram count) for the closest template, or None if below ``min_dice``."""
        counts, matches = Counter(bigrams.tolist()), []
        for license_name, template, size in self.candidates(len(bigrams)):
            n_shared = sum(
                min(counts[bigram], template[bigram])
                for bigram in counts.keys() & template.keys()
            )
            dice = 2 * n_shared / (len(bigrams) + size)
            if dice >= self._min_dice:
                matches.append((dice, license_name, n_shared))
        return min(matches, key=lambda match: (-match[0], match[1]), default=None)
