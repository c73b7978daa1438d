"""Parse robots.txt files, select the rules that apply to the crawler and check URLs against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    exists,
    expr,
    format_string,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from shopsift.functions import urls
from shopsift.functions.arrays import find_first, let
from shopsift.functions.text import null_if_empty, or_empty, strip
from shopsift.operators.groups import get_latest_per_key, lookup

_ENTRY_PATTERN = r"\A\x{FEFF}?([^:#]*):([^#]*)"
_DIRECTIVES = ("user-agent", "allow", "disallow", "crawl-delay")
# Matches a group in normalized text: User-agent lines, then directives up to a blank line or the next User-agent.
_GROUP_PATTERN = r"(?md)^(?:user-agent:.*+\n)++(?:(?!user-agent:).++\n)*+"


def with_robots(sites: DataFrame, robots_files: DataFrame) -> DataFrame:
    """Add the ``loaded`` flag, ``crawl_delay`` and ``rules`` from each site's latest robots.txt.

    Uses the first group that matches the site's user agent, falling back to the first '*' group.
    """

    def parse_rule(line: Column) -> Column:
        allow = line.startswith("allow:") | (line == "disallow:")
        return struct(
            allow.alias("allow"),
            urls.percent_decode(split(line, ":", 2)[1]).alias("prefix"),
        )

    responses = robots_files.withColumn(
        "body", when(col("status_code") == 200, col("body"))
    )
    latest_robots = get_latest_per_key(
        responses, ["site_id"], ["fetched_at", "robots_id"]
    ).select("site_id", "body")
    parsed = sites.join(latest_robots, "site_id", "left").withColumn(
        "groups", _parse_groups(col("body"))
    )
    crawl_delay = try_element_at(
        _extract_directives("group", "crawl-delay:([0-9]++)$"), lit(-1)
    )
    return parsed.withColumn(
        "group", or_empty(_select_agent_group(col("groups"), col("user_agent")))
    ).select(
        *sites.columns,
        isnotnull("body").alias("loaded"),
        crawl_delay.try_cast("int").alias("crawl_delay"),
        transform(_extract_directives("group", "((?:dis)?allow:.*)"), parse_rule).alias(
            "rules"
        ),
    )


def _parse_groups(body: Column) -> Column:
    """Split a robots.txt body into groups of 'field:value' lines, lowercasing fields and stripping comments."""

    def normalize_line(line: Column) -> Column:
        field = lower(strip(regexp_extract(line, _ENTRY_PATTERN, 1)))
        value = strip(regexp_extract(line, _ENTRY_PATTERN, 2))
        return when(line == "", "\n").when(
            field.isin(*_DIRECTIVES), format_string("%s:%s\n", field, value)
        )

    return regexp_extract_all(
        array_join(transform(split(body, r"\r?\n"), normalize_line), ""),
        lit(_GROUP_PATTERN),
        0,
    )


def _select_agent_group(groups: Column, user_agent: Column) -> Column:
    crawler_name = lower(substring_index(user_agent, "/", 1))

    def is_wildcard(group: Column) -> Column:
        return group.rlike(r"(?md)^user-agent:\*$")

    def matches_crawler(group: Column) -> Column:
        return ~is_wildcard(group) & exists(
            _extract_directives(lower(group), "user-agent:(.*)"), crawler_name.contains
        )

    return coalesce(
        find_first(groups, matches_crawler), find_first(groups, is_wildcard)
    )


def _extract_directives(group: Column | str, pattern: str) -> Column:
    return regexp_extract_all(group, lit(f"(?md)^{pattern}"), 1)


def first_matching_rule(url: Column) -> Column:
    """Return the index of the first rule whose prefix matches the part of the URL after the host.

    The row must include its site's columns. Returns null if no rule matches or the site has ``robots_check`` disabled.
    """

    def find_match_position(path: Column) -> Column:
        matches = transform(
            "rules",
            lambda rule: path.startswith(rule["prefix"]) | (rule["prefix"] == "*"),
        )
        return array_position(matches, True)

    position = let(
        coalesce(null_if_empty(urls.percent_decode(urls.strip_origin(url))), lit("/")),
        find_match_position,
    )
    return let(
        position,
        lambda pos: when((pos > 0) & expr("robots_check IS NOT FALSE"), pos - 1).cast(
            "int"
        ),
    )


def is_allowed(rule_no: Column) -> Column:
    """Return whether the matching rule allows the URL, defaulting to true if no rule matched."""
    return coalesce(get("rules", rule_no)["allow"], lit(True))


def apply_robots_rules(
    requests: DataFrame, sites: DataFrame, robots_files: DataFrame
) -> DataFrame:
    """Return the ``allowed`` flag and the matching ``rule_no`` for each distinct ``site_id`` and ``url``."""
    urls_with_rules = lookup(
        requests.select("site_id", "url").distinct(),
        with_robots(sites, robots_files),
        "site_id",
        "left",
    )
    evaluated = urls_with_rules.withColumn("rule_no", first_matching_rule(col("url")))
    return evaluated.select(
        "site_id", "url", is_allowed(col("rule_no")).alias("allowed"), "rule_no"
    )
