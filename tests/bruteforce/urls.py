"""Brute-force reference implementations of URL handling and robots.txt rules."""

from __future__ import annotations

import re
from collections import Counter, namedtuple
from functools import cache
from urllib.parse import unquote

from shopsift.functions.urls import (
    FEATURED_MARKERS,
    NON_CATEGORY_MARKERS,
    NON_CATALOG_MARKERS,
    NON_PRODUCT_MARKERS,
    TRACKING_KEYS,
)
from tests.bruteforce import first, latest_by_key
from tests.helpers import load

Pieces = namedtuple("Pieces", "scheme host path query")


def split(url):
    return Pieces(
        *re.match(
            r"(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?", url
        ).groups("")
    )


def path_without_params(url):
    parent, slash, last_segment = split(url).path.rpartition("/")
    return parent + slash + last_segment.partition(";")[0]


def path_segments(url):
    return re.findall("[^/]+", path_without_params(url))


def slug(url):
    return ["", *path_segments(url)][-1]


def clean_path(url):
    path = unquote(split(url).path)
    return "/" * path.startswith("/") + "/".join(re.findall("[^/]+", path))


def resolve(base_url, href):
    if not href.startswith("/"):
        return href
    path, segments = split(href).path, []
    for segment in path.split("/")[1:]:
        segments = (
            segments[:-1]
            if segment == ".."
            else segments if segment == "." else [*segments, segment]
        )
    segments += [""] * path.endswith(("/.", "/.."))
    host = split(href if href.startswith("//") else base_url).host
    return "/".join([f"{split(base_url).scheme}://{host}", *segments]) + re.sub(
        r"^[^?#]*", "", href
    )


def target(base_url, href):
    if (
        href
        and href.startswith("/")
        and base_url
        and split(base_url).scheme
        and split(base_url).host
    ):
        return resolve(base_url, href)
    return href if href and href.startswith("http") else None


def normalize(url):
    result = resolved_url = resolve("https://shop.example", url).partition("#")[0]
    scheme, host, _, query = split(resolved_url)
    if query:
        pairs = [param.partition("=") for param in query.split("&")]
        filtered_query = "&".join(
            "".join(pair)
            for pair in pairs
            if pair[1] and pair[0].lower() not in TRACKING_KEYS
        )
        result = (
            scheme.lower()
            + "://"
            + host
            + path_without_params(resolved_url)
            + (filtered_query and "?" + filtered_query)
        )
    return (
        re.sub(r"/+\Z", "", result) if path_without_params(resolved_url)[1:] else result
    )


def _contains_any(text, markers):
    return any(marker in text for marker in markers)


def is_category(url):
    segments = path_segments(url.lower())
    has_category_path = len(segments) == 2 or (
        len(segments) == 1 and len(segments[0]) > 2
    )
    return has_category_path and not _contains_any(
        url.lower(), NON_CATALOG_MARKERS + NON_CATEGORY_MARKERS
    )


def is_product(url):
    path = path_without_params(url.lower())
    has_product_path = (
        len(path_segments(url)) > 1 or path.endswith(".html") or "sp" in path
    )
    return has_product_path and not _contains_any(
        url.lower(), NON_CATALOG_MARKERS + NON_PRODUCT_MARKERS
    )


def is_featured(url):
    return path_without_params(url).count("/") > 1 or _contains_any(
        path_without_params(url.lower()), FEATURED_MARKERS
    )


def _count_requests_by_url(data):
    return Counter(row["url"] for row in load(data, "crawl_logs"))


def normalize_urls(data):
    return [
        {"url": url, "normalized_url": normalize(url), "requests": n}
        for url, n in _count_requests_by_url(data).items()
    ]


def clean_url_paths(data):
    return [
        {"url": u, "host": split(u).host, "slug": slug(u), "clean_path": clean_path(u)}
        for u in _count_requests_by_url(data)
    ]


def classify_urls(data):
    predicates = (is_category, is_product, is_featured)
    return [
        {"url": url, **{predicate.__name__: predicate(url) for predicate in predicates}}
        for url in _count_requests_by_url(data)
    ]


def start_urls(data):
    for site in load(data, "sites"):
        candidate_urls = [
            site["base_url"],
            *(target(site["base_url"], path) for path in site["start_paths"] or []),
        ]
        for position, url in enumerate(dict.fromkeys(filter(None, candidate_urls))):
            yield {"site_id": site["site_id"], "url": url, "position": position}


def _parse_robots_groups(body):
    groups, in_group = [], False
    for line in re.split("\r?\n", body):
        field, colon, value = map(str.strip, line.partition("#")[0].partition(":"))
        if not line:
            in_group = False
        elif colon and field.lower() == "user-agent":
            if not in_group or groups[-1][1]:
                groups.append(([], []))
            groups[-1][0].append(value.lower())
            in_group = True
        elif (
            colon and in_group and field.lower() in ("allow", "disallow", "crawl-delay")
        ):
            groups[-1][1].append((field.lower(), value))
    return groups


def robots_rules(data):
    latest_files = latest_by_key(
        load(data, "robots_files"), "site_id", row_id="robots_id"
    )
    for site in load(data, "sites"):
        robots_file = latest_files.get(site["site_id"], {})
        loaded = (
            robots_file.get("status_code") == 200 and robots_file["body"] is not None
        )
        groups = _parse_robots_groups(robots_file["body"]) if loaded else []
        agent_names = (
            []
            if site["user_agent"] is None
            else [site["user_agent"].partition("/")[0].lower()]
        )
        matches = [
            lines
            for agents, lines in groups
            if "*" not in agents
            and any(_contains_any(name, agents) for name in agent_names)
        ]
        directives = first(
            matches + [lines for agents, lines in groups if "*" in agents], []
        )
        delays = [
            int(value)
            for field, value in directives
            if field == "crawl-delay" and re.fullmatch("[0-9]+", value)
        ]
        rules = [
            {"allow": field == "allow" or not value, "prefix": unquote(value)}
            for field, value in directives
            if "allow" in field
        ]
        yield {
            "site_id": site["site_id"],
            "loaded": loaded,
            "crawl_delay": first(delays[::-1]),
            "rules": rules,
        }


@cache
def _get_enforced_rules(data):
    site_rules = zip(load(data, "sites"), robots_rules(data))
    return {
        site["site_id"]: parsed["rules"]
        for site, parsed in site_rules
        if site["robots_check"] is not False
    }


def robots_verdict(data, site_id, url):
    relative_url = unquote(re.sub(r"^([^:/?#]+:)?(//[^/?#]*)?", "", url)) or "/"
    for rule_no, rule in enumerate(_get_enforced_rules(data).get(site_id, [])):
        if rule["prefix"] == "*" or relative_url.startswith(rule["prefix"]):
            return {"allowed": rule["allow"], "rule_no": rule_no}
    return {"allowed": True, "rule_no": None}


def robots_filter(data):
    requests = {(page["site_id"], page["url"]) for page in load(data, "fetched_pages")}
    return [
        {"site_id": site_id, "url": url, **robots_verdict(data, site_id, url)}
        for site_id, url in requests
    ]
