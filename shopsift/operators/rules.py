"""Validate user-defined extraction rules, apply them to pages and measure their coverage."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    row_number,
    when,
)

from shopsift.markup import css
from shopsift.operators.page import (
    Extractor,
    Page,
    extract_by_type,
    deduplicate_fetches,
    text_from_pool,
)
from shopsift.sources.selector_config import Selectors

# Rules are configuration and are embedded in the query plan, so their number must be bounded.
MAX_RULES = 10_000

_FIELD_KEY = ("rule_set", "page_type", "field_name")


def validate_rules(rules: DataFrame) -> DataFrame:
    """Assign each rule a ``verdict`` (ok, repeat or unsupported) and, if valid, a ``rank_no`` within its field."""
    order_by = (asc_nulls_last("priority"), "rule_id")
    is_duplicate = (
        row_number().over(
            Window.partitionBy(*_FIELD_KEY, "selector").orderBy(*order_by)
        )
        > 1
    )
    verdict = (
        when(~css.is_supported(col("selector")), "unsupported")
        .when(is_duplicate, "repeat")
        .otherwise("ok")
    )
    validated_rules = rules.repartition("page_type").withColumn("verdict", verdict)
    rank_no = (
        row_number().over(Window.partitionBy(*_FIELD_KEY, "verdict").orderBy(*order_by))
        - 1
    )
    return validated_rules.select(
        "rule_id",
        *_FIELD_KEY,
        "selector",
        "verdict",
        when(_is_valid_rule(), rank_no).alias("rank_no"),
    )


def collect_valid_rules(validated_rules: DataFrame) -> pa.Table:
    """Collect the valid rules from :func:`validate_rules` in evaluation order, with a per-page-type ``selector_no``."""
    page_type_window = Window.partitionBy("page_type").orderBy(
        "rule_set", "field_name", "rank_no"
    )
    numbered = validated_rules.filter(_is_valid_rule()).withColumn(
        "selector_no", row_number().over(page_type_window) - 1
    )
    valid_rules = (
        numbered.orderBy("page_type", "selector_no").limit(MAX_RULES + 1).toArrow()
    )
    if len(valid_rules) > MAX_RULES:
        raise ValueError(
            f"more than {MAX_RULES} rules; apply them a set at a time with the parameter rule_set"
        )
    return valid_rules


def filter_by_rule_sets(rules: DataFrame, *names: str | None) -> DataFrame:
    """Filter to the named rule sets, or return all rules if any name is None."""
    return (
        rules if None in names else rules.filter(col("rule_set").isin(*map(str, names)))
    )


def rule_sets(validated_rules: DataFrame) -> Iterator[tuple[str, Selectors]]:
    """Yield each rule set's name and its valid rules as a selector config, building one set at a time."""
    sorted_rules = (
        validated_rules.filter(_is_valid_rule())
        .orderBy(*_FIELD_KEY, "rank_no")
        .toLocalIterator()
    )
    for rule_set, rules_in_set in groupby(sorted_rules, lambda rule: rule.rule_set):
        selectors: Selectors = {}
        for rule in rules_in_set:
            selectors.setdefault(rule.page_type, {}).setdefault(
                rule.field_name, []
            ).append(rule.selector)
        yield rule_set, selectors


def match_selectors(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per fetch, valid rule for its page type, and matched element."""
    matches = _find_rule_matches(pages, rules, "match_no", "tag", every_match=True)
    return matches.select("fetch_id", "rule_id", "match_no", "tag", "text")


def extract_first_match_fields(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Extract field values per fetch. Each field uses the top-ranked rule whose first match has non-empty text."""
    return _find_first_matches(pages, rules).selectExpr(
        "fetch_id", "rule_set", "field_name", "rule_id", "text AS field_value"
    )


def compare_rule_sets(
    pages: DataFrame, rules: DataFrame, old: str, new: str
) -> DataFrame:
    """Count fetches per site and field whose value is the same, changed, gained or lost from ``old`` to ``new``.

    ``example_fetch_id`` is the first fetch with a changed or lost value, for review before adopting the new rule set.
    """
    rules = filter_by_rule_sets(rules, old, new)
    group_keys = ["site_id", "page_type", "field_name"]
    versions = {"before": old, "after": new}.items()
    value_aggs = [
        F.max(when(col("rule_set") == str(name), col("text"))).alias(label)
        for label, name in versions
    ]
    before, after = col("before"), col("after")
    change_types = {
        "same": before == after,
        "changed": before != after,
        "gained": isnull(before),
        "lost": isnull(after),
    }
    example_id = F.min(
        when(change_types["changed"] | change_types["lost"], col("fetch_id"))
    ).alias("example_fetch_id")
    pivoted = (
        _find_first_matches(pages, rules)
        .groupBy("fetch_id", *group_keys)
        .agg(*value_aggs)
    )
    counts = pivoted.groupBy(*group_keys).agg(
        *(
            count_if(condition).alias(label)
            for label, condition in change_types.items()
        ),
        example_id,
    )

    page_counts = pages.groupBy("site_id", "page_type").agg(
        count_distinct("fetch_id").alias("pages")
    )
    # Safe to broadcast: at most MAX_RULES rows.
    fields = broadcast(
        validate_rules(rules)
        .filter(_is_valid_rule())
        .select("page_type", "field_name")
        .distinct()
    )
    comparison = (
        page_counts.join(fields, "page_type")
        .join(counts, group_keys, "left")
        .fillna(0, list(change_types))
    )
    neither_count = col("pages") - sum(map(col, change_types))
    return comparison.select(
        *group_keys,
        "pages",
        *change_types,
        neither_count.alias("neither"),
        "example_fetch_id",
    )


def compute_selector_coverage(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the pages and sites each valid rule matches, and the pages where it supplies the field value.

    A rule that never matches is unused; one that matches but is never selected is shadowed by a higher-ranked rule.
    """
    matches = _find_rule_matches(pages, rules, "matches").withColumn(
        "wins", _is_first_match()
    )
    rule_stats = matches.groupBy("rule_id").agg(
        count("*").alias("pages_matched"),
        count_distinct("site_id").alias("sites_matched"),
        F.sum("matches").alias("elements"),
        count_if("wins").alias("pages_won"),
    )
    page_counts = pages.groupBy("page_type").agg(
        count_distinct("fetch_id").alias("pages")
    )
    coverage = (
        validate_rules(rules)
        .filter(_is_valid_rule())
        .join(page_counts, "page_type", "left")
        .join(rule_stats, "rule_id", "left")
    )
    return coverage.select(
        "rule_id", "pages", "pages_matched", "sites_matched", "elements", "pages_won"
    ).fillna(0)


def _is_valid_rule() -> Column:
    return col("verdict") == "ok"


def _find_rule_matches(
    pages: DataFrame, rules: DataFrame, *properties: str, every_match: bool = False
) -> DataFrame:
    """Return each rule's first match (or every match) per fetch of its page type, with ``text`` and the rule columns."""
    valid_rules = collect_valid_rules(validate_rules(rules))
    selectors: dict[str, list[str]] = {} if valid_rules else {"product": []}
    for rule in valid_rules.to_pylist():
        selectors.setdefault(rule["page_type"], []).append(rule["selector"])

    def build_extractors(page_type: str) -> list[Extractor]:
        def extract_matches(page: Page) -> dict[str, Column]:
            query_fn = page.all if every_match else page.firsts
            return {
                "hits": query_fn(
                    selectors[page_type], "selector_no", "span", *properties
                ),
                "pool": page.pool,
            }

        return [extract_matches]

    parsed = deduplicate_fetches(
        extract_by_type(
            pages, {page_type: build_extractors(page_type) for page_type in selectors}
        )
    )
    matches = parsed.select("fetch_id", "site_id", "page_type", "pool", inline("hits"))
    matches = matches.withColumn("text", text_from_pool("span"))
    # Safe to broadcast: at most MAX_RULES rows.
    return matches.join(
        broadcast(pages.sparkSession.createDataFrame(valid_rules)),
        ["page_type", "selector_no"],
    )


def _find_first_matches(pages: DataFrame, rules: DataFrame) -> DataFrame:
    return (
        _find_rule_matches(pages, rules)
        .withColumn("wins", _is_first_match())
        .filter("wins")
    )


def _is_first_match() -> Column:
    """Flag the top-ranked non-empty match per fetch and field. The window needs no shuffle after deduplication."""
    field_window = Window.partitionBy("fetch_id", "rule_set", "field_name")
    return col("rank_no") == F.min(when(col("span.size") > 0, col("rank_no"))).over(
        field_window
    )
