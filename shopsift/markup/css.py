"""The supported CSS selectors: tag names, ``.class``, ``[a]``, ``[a=v]``, ``[a*=v]``, descendants and comma lists.

The regexes behave the same in Python and on the JVM, so Spark validates rule tables with this parser's grammar.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from shopsift.functions.text import WHITESPACE_CHARS

_WHITESPACE_PATTERN = f"[{WHITESPACE_CHARS}]"
_TAG_PATTERN = r"[A-Za-z][-A-Za-z0-9_]*+"
_NAME_PATTERN = rf"(?:[-A-Za-z0-9_]|[^\x00-\x7f{WHITESPACE_CHARS}])++"
_VALUE_PATTERN = rf"""'[^']*+'|"[^"]*+"|[^\[\]'"{WHITESPACE_CHARS}]++"""
_PREDICATE_PATTERN = (
    rf"\.{_NAME_PATTERN}|\[{_NAME_PATTERN}(?:\*?=(?:{_VALUE_PATTERN}))?\]"
)
_PREDICATE_PARTS_PATTERN = (
    rf"\.({_NAME_PATTERN})|\[({_NAME_PATTERN})(?:(\*?=)({_VALUE_PATTERN}))?\]"
)
_COMPOUND_PATTERN = (
    rf"(?:{_TAG_PATTERN}|{_PREDICATE_PATTERN})(?:{_PREDICATE_PATTERN})*+"
)
_SELECTOR_PATTERN = rf"{_WHITESPACE_PATTERN}*+{_COMPOUND_PATTERN}(?:(?:{_WHITESPACE_PATTERN}*+,{_WHITESPACE_PATTERN}*+|{_WHITESPACE_PATTERN}++){_COMPOUND_PATTERN})*+{_WHITESPACE_PATTERN}*+"


class CompoundSelector(NamedTuple):
    """Conditions on a single element. Each attribute test is a name, an operator ('', '=' or '*=') and a value."""

    tag: str = ""
    classes: tuple[str, ...] = ()
    attribute_tests: tuple[tuple[str, str, str], ...] = ()


# One chain per comma-separated alternative, ordered from the outermost ancestor to the selected element.
SelectorChains = list[list[CompoundSelector]]

UNIVERSAL_SELECTOR: SelectorChains = [[CompoundSelector()]]


def is_supported(selector: Column) -> Column:
    """Check whether :func:`chains` accepts the selector. Returns false for null."""
    return coalesce(selector.rlike(rf"\A{_SELECTOR_PATTERN}\z"), lit(False))


def chains(selector: str) -> SelectorChains:
    """Parse a selector into descendant chains, or raise ``ValueError`` if it is not supported."""
    if not re.fullmatch(_SELECTOR_PATTERN, selector):
        raise ValueError(f"unsupported selector: {selector!r}")
    parsed_chains: SelectorChains = [[]]
    for token in re.finditer(f"{_COMPOUND_PATTERN}|,", selector):
        if token[0] == ",":
            parsed_chains.append([])
        else:
            parsed_chains[-1].append(_parse_compound(token[0]))
    return parsed_chains


def _parse_compound(source: str) -> CompoundSelector:
    tag_match = re.match(_TAG_PATTERN, source)
    predicates = re.findall(_PREDICATE_PARTS_PATTERN, source)
    return CompoundSelector(
        tag=tag_match[0].lower() if tag_match else "",
        classes=tuple(class_name for class_name, *_ in predicates if class_name),
        attribute_tests=tuple(
            (
                name.lower(),
                operator,
                value[1:-1] if value.startswith(("'", '"')) else value,
            )
            for _, name, operator, value in predicates
            if name
        ),
    )
