"""Helpers for processing array columns without exploding them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    equal_null,
    get,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it.

    Spark does not apply common subexpression elimination inside lambdas or conditional branches.
    """
    return get(transform(array(value), body), 0)


def drop_nulls(values: Column) -> Column:
    """Remove null elements from an array."""
    return array_compact(values)


def find_first(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies ``predicate``, or null."""
    return get(F.filter(values, predicate), 0)


def first_non_null_result(
    values: Column, transform_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``transform_fn`` to each element and return the first non-null result, or null."""
    return get(drop_nulls(transform(values, transform_fn)), 0)


def first_non_empty_array(arrays: Column) -> Column:
    """Return the first non-empty inner array, or an empty array if there is none."""
    return coalesce(find_first(arrays, lambda values: size(values) > 0), array())


def deduplicate_by_field(structs: Column, field: str) -> Column:
    """Deduplicate structs by ``field``, keeping first occurrences in order. The field must not be null."""

    def get_first_indices(sorted_keys: Column) -> Column:
        return F.filter(
            sorted_keys,
            lambda item, i: ~equal_null(item["key"], get(sorted_keys, i - 1)["key"]),
        )["index"]

    def deduplicate(values: Column) -> Column:
        keys = transform(
            values,
            lambda entry, index: struct(
                entry[field].alias("key"), index.alias("index")
            ),
        )
        return transform(
            sort_array(let(sort_array(keys), get_first_indices)),
            lambda index: get(values, index),
        )

    return let(structs, deduplicate)


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the names of the conditions that evaluate to true, in input order."""
    return drop_nulls(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
