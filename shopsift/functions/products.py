"""Derived product columns and product code extraction from scripts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    from_json,
    isnull,
    json_array_length,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    substr,
    transform,
    when,
)

from shopsift.functions.arrays import first_non_null_result, let
from shopsift.functions.numbers import decimal_text
from shopsift.functions.text import (
    WHITESPACE_PATTERN,
    build_alternation_regex,
    null_if_empty,
)

PRICE_COLUMNS = ("price_regular", "price_promo", "discount_percent")
# Separator between names in a category path.
PATH_SEPARATOR = " > "

# Structured data keys that hold a product code, in priority order.
JSON_CODE_KEYS = ("sku", "productID", "mpn")
# Script variables that hold a product code.
CODE_VARIABLES = ("productId", "product_id", "sku", "itemId")

_STRING_MARKER = "_"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def selling_price() -> Column:
    """Return the promotional price, falling back to the regular price."""
    return coalesce("price_promo", "price_regular")


def content_hash() -> Column:
    """Return the MD5 hash of the name, prices and short description, used for change detection."""
    prices = transform(array("price_regular", "price_promo"), decimal_text)
    return md5(concat_ws("", "name", prices, "short_desc"))


def code_in_json(text: Column) -> Column:
    """Extract the top-level product code from a strictly valid JSON object, or return null."""
    # Prefix every string with a marker so JSON strings and numbers stay distinguishable when parsed as strings.
    marked_json = regexp_replace(
        text, r'"((?:[^"\\]++|\\.)*+"?)', f'"{_STRING_MARKER}$1'
    )
    keys = [f"{_STRING_MARKER}{key}" for key in JSON_CODE_KEYS]
    schema = f"data struct<{', '.join(f'{key} string' for key in keys)}>, whole boolean, broken string"
    # Spark ignores input after the first value. Only a single complete value parses inside both an object and an array.
    wrapped_json = concat(lit('{"data":'), marked_json, lit(',"whole":true}'))
    is_single_element = json_array_length(concat(lit("["), text, lit("]"))) == 1

    def extract_code(parsed: Column) -> Column:
        is_valid = parsed["whole"] & isnull(parsed["broken"]) & is_single_element
        return when(
            is_valid,
            first_non_null_result(
                array(*[parsed["data"][key] for key in keys]), _parse_product_code
            ),
        )

    return let(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), extract_code)


def code_in_assignment(html: Column) -> Column:
    """Extract the first value assigned to any of ``CODE_VARIABLES`` anywhere in the HTML, or '' if there is none."""
    assignment_pattern = rf"""(?i:{build_alternation_regex(CODE_VARIABLES)})["']?{WHITESPACE_PATTERN}*+[:=]{WHITESPACE_PATTERN}*+["']?([\p{{L}}\p{{N}}_]+)"""
    return regexp_extract(html, assignment_pattern, 1)


def _parse_product_code(value: Column) -> Column:
    """Return a non-empty JSON string or non-zero JSON integer as a string, or null for any other value."""
    is_integer = value.rlike(r"\A-?[1-9][0-9]*\z")
    return when(
        value.startswith(_STRING_MARKER), null_if_empty(substr(value, lit(2)))
    ).when(is_integer, value)
