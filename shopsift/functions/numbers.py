"""Column expressions for parsing numbers from shop page text and formatting numbers as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    nullif,
    nullifzero,
    overlay,
    printf,
    regexp_extract,
    regexp_replace,
    repeat,
    rint,
    sequence,
    substring_index,
    transform,
    translate,
    when,
)

from shopsift.functions.arrays import find_first, let
from shopsift.functions.text import (
    WHITESPACE_PATTERN,
    build_alternation_regex,
    null_if_empty,
)

# Keywords that follow a review count on shop pages.
REVIEW_KEYWORDS = ("đánh giá", "review", "bình luận")

_INTEGER_PATTERN = r"(?<![0-9])([0-9]+)"
_DECIMAL_PATTERN = r"(?<![0-9])([0-9]+(?:\.[0-9]+)?)"
_SCIENTIFIC_NOTATION_THRESHOLD = 1e16
_MAX_SIGNIFICANT_DIGITS = 17


def _to_number(digits: Column, data_type: str) -> Column:
    """Cast to ``data_type``; '' and overflow yield null. '' is nulled first, as each failed cast costs an exception."""
    number = null_if_empty(digits).try_cast(data_type)
    return nullif(number, lit(float("inf"))) if data_type == "double" else number


def parse_price(text: Column) -> Column:
    """Parse all digits as a single number, e.g. '1.990.000₫' becomes 1990000. Return null for zero."""
    return let(
        regexp_replace(text, "^[^1-9]+|[^0-9]+", ""),
        lambda digits: _to_number(digits, "double"),
    )


def parse_percentage(text: Column) -> Column:
    """Parse the first number, ignoring its sign, e.g. '-12.5%' becomes 12.5. Return null for zero."""
    return let(
        regexp_extract(text, _DECIMAL_PATTERN, 1),
        lambda digits: nullifzero(_to_number(digits, "double")),
    )


def parse_rating(text: Column) -> Column:
    """Parse the first number followed by a star symbol or '/5'."""
    return _to_number(
        regexp_extract(
            text,
            f"{_DECIMAL_PATTERN}{WHITESPACE_PATTERN}*(?:★|/{WHITESPACE_PATTERN}*5)",
            1,
        ),
        "double",
    )


def parse_review_count(text: Column) -> Column:
    """Parse the first integer followed by a review keyword."""
    return _to_number(
        regexp_extract(
            text,
            f"{_INTEGER_PATTERN}{WHITESPACE_PATTERN}*{build_alternation_regex(REVIEW_KEYWORDS)}",
            1,
        ),
        "int",
    )


def first_integer(text: Column) -> Column:
    """Parse the first sequence of digits as a bigint."""
    return _to_number(regexp_extract(text, _INTEGER_PATTERN, 1), "bigint")


def decimal_text(number: Column) -> Column:
    """Format a double as its shortest round-trip string, e.g. 19900000.0, 12.5, or 1.5e+16 for magnitudes >= 10^16.

    A string cast is unsuitable for hashing: it produces 1.99E7, and its digits vary between JVMs.
    """
    magnitude = F.abs(number)
    unsigned = (
        when(magnitude == float("inf"), "inf")
        .when(
            magnitude >= _SCIENTIFIC_NOTATION_THRESHOLD,
            _to_shortest_scientific(magnitude),
        )
        .when(
            magnitude == rint(magnitude),
            concat(magnitude.cast("bigint").cast("string"), lit(".0")),
        )
        .when(
            magnitude > 0,
            let(_to_shortest_scientific(magnitude), _scientific_to_decimal),
        )
    )
    return concat(when(number < 0, "-").otherwise(""), unsigned)


def _to_shortest_scientific(magnitude: Column) -> Column:
    precisions = sequence(lit(0), lit(_MAX_SIGNIFICANT_DIGITS - 1))
    candidates = transform(
        precisions,
        lambda precision: printf(format_string("%%.%de", precision), magnitude),
    )
    return find_first(candidates, lambda text: text.cast("double") == magnitude)


def _scientific_to_decimal(exponent_form: Column) -> Column:
    """Convert scientific to decimal notation, e.g. '1.25e+01' to '12.5'. Only valid for non-integer values."""
    digits = translate(substring_index(exponent_form, "e", 1), ".", "")
    point_position = substring_index(exponent_form, "e", -1).try_cast("int") + 1
    return when(
        point_position > 0, overlay(digits, lit("."), point_position + 1, lit(0))
    ).otherwise(concat(lit("0."), repeat(lit("0"), -point_position), digits))
