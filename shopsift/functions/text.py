"""Unicode-aware text cleaning. Spark's built-in ``trim`` and ``\\s`` only handle ASCII whitespace."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    length,
    like,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    when,
)

from shopsift.functions.arrays import find_first

# Code points with the Unicode White_Space property.
WHITESPACE_CHARS = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def collapse_spaces(text: Column | str) -> Column:
    """Strip the text and collapse consecutive whitespace into a single space."""
    return regexp_replace(strip(text), f"{WHITESPACE_PATTERN}+", " ")


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def keep_if_longer_than(text: Column, num_chars: int) -> Column:
    """Return the text if it is longer than ``num_chars``, otherwise null."""
    return when(length(text) > num_chars, text)


def first_longer_than(texts: Column, num_chars: int) -> Column:
    """Return the first string in the array that is longer than ``num_chars``, or null."""
    return find_first(texts, lambda text: length(text) > num_chars)


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def match_key(text: Column | str) -> Column:
    """Strip and lowercase free text for comparison. Return null if the result is empty."""
    return null_if_empty(lower(strip(text)))


def words(text: Column | str) -> Column:
    """Extract the distinct lowercase alphanumeric tokens."""
    return array_distinct(
        regexp_extract_all(lower(or_empty(text)), lit(r"[\p{L}\p{Nd}]+"), 0)
    )


def build_alternation_regex(literals: Sequence[str]) -> str:
    """Build a regex that matches any of the literals. A lookahead on the first character speeds up matching."""
    first_chars = re.escape("".join(sorted({literal[0] for literal in literals})))
    return f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, literals))})"


def contains_like(text: Column | str, pattern: str) -> Column:
    """Check whether the text contains the pattern, ignoring case. ``%`` and ``_`` are SQL LIKE wildcards."""
    return like(lower(text), lower(lit("%" + pattern.replace("\\", "\\\\") + "%")))
