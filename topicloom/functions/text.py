"""Column expressions on raw text. A character is a Unicode code point throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive range of Han characters.
FIRST_HAN, LAST_HAN = chr(0x4E00), chr(0x9FCC)
# Whitespace is ASCII whitespace plus the ideographic space; padding is U+0000 through U+0020.
WHITE_SPACE = "\t\n\v\f\r \N{IDEOGRAPHIC SPACE}"
PADDING = "".join(map(chr, range(0x21)))
# Texts of up to this many characters are treated as words rather than sentences.
SHORT_TEXT_LENGTH = 5


def strip_white_space(text: Column | str) -> Column:
    """Remove all whitespace from ``text``, including internal whitespace."""
    return F.regexp_replace(text, f"[{WHITE_SPACE}]", "")


def trim_padding(text: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters from ``text``."""
    return F.btrim(text, F.lit(PADDING))


def starts_with_han(text: Column | str) -> Column:
    """Check whether the first character is Han; false for an empty string."""
    return F.substring(text, 1, 1).between(FIRST_HAN, LAST_HAN)


def is_short(text: Column | str) -> Column:
    """Check whether ``text`` is too short to count as a sentence."""
    return F.length(text) <= SHORT_TEXT_LENGTH


def is_trainable(text: Column | str) -> Column:
    """Check whether raw ``text`` is suitable for training: it starts with a Han character and is not short."""
    return starts_with_han(text) & ~is_short(text)


def parse_count(text: Column | str) -> Column:
    """Parse trimmed ``text`` as an integer, returning null unless it consists of one to nine ASCII digits."""
    digits = F.regexp_extract(text, r"\A[\x00-\x20]*([0-9]{1,9})[\x00-\x20]*\z", 1)
    return F.nullif(digits, F.lit("")).cast("int")


def topic_head(name: Column | str) -> Column:
    """Extract the part before the first ``#`` from a topic name of the form ``head#detail#...``."""
    return F.substring_index(name, "#", 1)


def topic_detail(name: Column | str) -> Column:
    """Extract the part after the first ``#`` from a topic name, or an empty string if there is none."""
    return F.substr(name, F.length(topic_head(name)) + 2)


def character_class(character: Column) -> Column:
    """Classify ``character`` as 'han', 'latin', 'digit' or 'other'."""
    return (
        F.when(starts_with_han(character), "han")
        .when(character.rlike(r"\p{IsLatin}"), "latin")
        .when(character.rlike(r"\p{Nd}"), "digit")
        .otherwise("other")
    )
