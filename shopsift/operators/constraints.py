"""Constraint validation for stored catalogue tables and incoming data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count_if,
    exists,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)

from shopsift.functions.arrays import true_condition_names, drop_nulls
from shopsift.functions.text import WHITESPACE_PATTERN
from shopsift.operators.groups import union_all
from shopsift.sources.schemas import (
    FOREIGN_KEYS,
    MAX_LENGTHS,
    UNIQUE_KEYS,
    get_required_columns,
)


def page_validation_status() -> Column:
    """Return the reason a fetched page is invalid (empty, not_html, long_url), or 'ok'."""
    html = col("html")
    return (
        when(isnull(html), "empty")
        .when(
            ~html.contains("<"),
            when(html.rlike(rf"\A{WHITESPACE_PATTERN}*+\z"), "empty").otherwise(
                "not_html"
            ),
        )
        .when(length("url") > MAX_LENGTHS["products"]["url"], "long_url")
        .otherwise("ok")
    )


def with_violations(records: DataFrame) -> DataFrame:
    """Add ``problems``: the sorted names of the constraints that a scraped record would violate."""
    limits = {
        name: limit
        for name, limit in MAX_LENGTHS["products"].items()
        if name in records.columns
    }
    spec_keys = transform("specifications", lambda spec: spec["spec_key"])
    checks = {
        **{f"long_{name}": length(name) > limit for name, limit in limits.items()},
        "null_spec_key": exists(spec_keys, isnull),
        "repeated_spec_key": size(array_distinct(drop_nulls(spec_keys)))
        < size(drop_nulls(spec_keys)),
        "null_image_url": exists("images", lambda image: isnull(image["image_url"])),
    }
    return records.withColumn(
        "problems",
        true_condition_names({name: checks[name] for name in sorted(checks)}),
    )


def build_constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each length limit, foreign key and unique key of the catalogue.

    Required columns are also checked, but only reported if they contain nulls.
    """
    checks = [_check_row_constraints(table, df) for table, df in tables.items()]
    checks += [
        _check_foreign_key(table, tables[table], column, tables[parent])
        for table, (column, parent) in FOREIGN_KEYS.items()
    ]
    checks += [
        _check_unique_key(table, tables[table], key)
        for table, key in UNIQUE_KEYS.items()
    ]
    return union_all(checks).filter(
        (col("check_kind") != "required") | (col("violations") > 0)
    )


def _build_check_result(
    table: str, column: str, kind: str, violations: Column
) -> Column:
    return struct(
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        lit(kind).alias("check_kind"),
        coalesce(violations, lit(0)).alias("violations"),
    )


def _aggregate_check_results(df: DataFrame, *check_results: Column) -> DataFrame:
    return df.agg(array(*check_results).alias("findings")).select(inline("findings"))


def _check_row_constraints(table: str, df: DataFrame) -> DataFrame:
    """Check lengths and required columns in one scan. Only invalid rows are shuffled, to count duplicates once."""
    checks = {
        (column, "length"): length(column) > limit
        for column, limit in MAX_LENGTHS[table].items()
    }
    checks |= {
        (column, "required"): isnull(column) for column in get_required_columns(table)
    }
    flagged_df = df.select(
        coalesce("id", monotonically_increasing_id()),
        array(*checks.values()).alias("fails"),
    )
    invalid_df = flagged_df.filter(array_contains("fails", True)).distinct()
    counts = [
        _build_check_result(table, *check, count_if(col("fails")[i]))
        for i, check in enumerate(checks)
    ]
    return _aggregate_check_results(invalid_df, *counts)


def _check_foreign_key(
    table: str, df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    key_counts = df.filter(isnotnull(column)).groupBy(col(column).alias("id")).count()
    return _aggregate_check_results(
        key_counts.join(parent_df, "id", "left_anti"),
        _build_check_result(table, column, "reference", F.sum("count")),
    )


def _check_unique_key(table: str, df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    duplicate_keys = (
        df.dropna(subset=key).groupBy(*key).count().filter(col("count") > 1)
    )
    return _aggregate_check_results(
        duplicate_keys, _build_check_result(table, key[-1], "unique", F.sum("count"))
    )
