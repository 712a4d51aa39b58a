"""Small test corpora. All texts are synthetic, including the deliberately corrupted ones."""

from __future__ import annotations

import random

_SYLLABLES = "ka lo mi ne su ta ri vo ze bu dá qué 山 ßo".split()

# Column names a caller might use that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "version start block _version _found _result _law _first place first kept spans n_words copy score".split()


def generate_text(seed, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(text: str, n_edits: int, seed) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng.random(), 1)
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering exact and near duplicates, nulls, empty texts, repeated rows and ids, and long text."""
    story = generate_text("story", 150)
    passage = generate_text("passage", 60)
    return [
        (10, story),
        (3, story),
        (3, story),
        (11, story.upper()),
        (12, edited(story, 1, 12)),
        (13, edited(story, 9, 13)),
        (-5, f"{generate_text(1, 30)}\n{passage}\r\n\t{generate_text(2, 5)} "),
        (
            1 << 40,
            f"  {passage.replace(' ', '  ', 3)}\n\n{generate_text(3, 70)}\n{generate_text(3, 70)}",
        ),
        (20, generate_text(4, 40)),
        (20, f"{generate_text(5, 30)} {generate_text(4, 40)}"),
        (None, story),
        (None, None),
        (21, None),
        (22, ""),
        (23, " \n\t\x0b\x0c\r"),
        (24, "two words"),
        (25, "Two\nWORDS"),
        (26, "echo " * 300),
        (27, "x" * 5000),
        (28, "x" * 4999 + "\0\N{NO-BREAK SPACE}\U0001f600 # <b>"),
        (29, f"{generate_text(6, 40_000)} {passage}"),
    ]


def create_documents_df(spark, documents, add_conflicting_columns: bool = True):
    """Create a documents DataFrame, by default with extra columns that have conflicting or dotted names."""
    df = spark.createDataFrame(documents, "doc_id long, text string")
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS {name}"
            for name in [*CONFLICTING_COLUMNS, "`a.b`"]
            if add_conflicting_columns
        ),
    )
