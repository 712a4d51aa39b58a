"""Standard quality rules, based on the filters published for the C4 and MassiveText corpora."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from topicloom.llm.kernels import measures

Counts = Mapping[str, np.ndarray]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Blocklist of English personal insults.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jackass loser losers moron morons "
    "pathetic scum scumbag stupid trash vermin worthless"
).split()


@dataclass(frozen=True)
class Measure:
    """A single pass over texts that computes the counts in ``names``. Its cost is shared by all rules that use it."""

    names: tuple[str, ...]
    take: Callable[[pa.Array], Counts]


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate, evaluated on the counts produced by the measures in ``needs``."""

    name: str
    needs: tuple[Measure, ...]
    rejects: Callable[[Counts], np.ndarray]


WORDS = Measure(("n_words",), measures.count_words)
CHARACTERS = Measure(
    ("word_chars", "n_symbols", "n_letters", "n_capitals"), measures.count_characters
)
LINES = Measure(("n_lines", "n_dup_lines"), measures.count_lines)
REPEATS = Measure(("n_repeat_words",), measures.count_repeats)
ABUSE = Measure(
    ("n_insults",),
    lambda texts: {"n_insults": measures.count_listed_words(texts, INSULTS)},
)

STANDARD_RULES = (
    Rule("too_short", (WORDS,), lambda c: c["n_words"] < MIN_WORDS),
    Rule(
        "repeated_phrases",
        (WORDS, REPEATS),
        lambda c: 100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"],
    ),
    Rule("repeated_lines", (LINES,), lambda c: 2 * c["n_dup_lines"] > c["n_lines"]),
    Rule(
        "short_words", (WORDS, CHARACTERS), lambda c: c["word_chars"] < 2 * c["n_words"]
    ),
    Rule(
        "long_words", (WORDS, CHARACTERS), lambda c: c["word_chars"] > 15 * c["n_words"]
    ),
    Rule("symbols", (WORDS, CHARACTERS), lambda c: 4 * c["n_symbols"] > c["n_words"]),
    Rule(
        "few_letters", (CHARACTERS,), lambda c: 5 * c["n_letters"] < 3 * c["word_chars"]
    ),
    Rule("shouting", (CHARACTERS,), lambda c: 2 * c["n_capitals"] > c["n_letters"]),
    Rule(
        "insults",
        (WORDS, ABUSE),
        lambda c: (c["n_insults"] >= 2) & (200 * c["n_insults"] >= c["n_words"]),
    ),
)
