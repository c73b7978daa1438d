"""Column expressions for parsing, resolving, normalising and classifying URLs.

URLs are parsed according to RFC 3986 appendix B, which accepts any string. Spark's ``parse_url`` rejects
spaces and malformed escapes, both of which are common in crawled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    rtrim,
    split,
    substring_index,
    transform,
    url_decode,
    when,
)

from shopsift.functions.arrays import let
from shopsift.functions.text import build_alternation_regex, null_if_empty

DEFAULT_BASE_URL = "https://shop.example"

# Query parameters that identify the traffic source rather than the page.
TRACKING_KEYS = (
    "utm_source utm_medium utm_campaign utm_content utm_term fbclid gclid ref referrer source campaign "
    "mc_cid mc_eid _ga _gid affiliate_id"
).split()

# Substrings that identify non-catalogue links: non-HTTP schemes, promotions, news, guides, contact, campaigns.
NON_CATALOG_MARKERS = (
    "javascript:",
    "mailto:",
    "tel:",
    "/khuyen-mai",
    "/tin-tuc",
    "/huong-dan",
    "/lien-he",
    "/chuong-trinh",
)
# Additional substrings that identify non-category links: anchors, cart, checkout, accounts, sales, articles, filters.
NON_CATEGORY_MARKERS = (
    "#",
    "/gio-hang",
    "/thanh-toan",
    "/dang-nhap",
    "/dang-ky",
    "/flashsale",
    ".html",
    "utm_",
    "?g=",
)
# Additional substrings that identify non-product links: price lists.
NON_PRODUCT_MARKERS = ("/bang-gia",)
# Path substrings that identify featured products on a home page.
FEATURED_MARKERS = (".html", "sp", "product", "item")
# Regexes for URLs excluded from crawling: downloads, searches and API endpoints.
EXCLUDE_PATTERNS = (r"\.(pdf|doc|docx|xls|xlsx|zip|rar)\z", "/search", "/ajax", "/api/")

_SCHEME, _HOST, _PATH = r"^(?:([^:/?#]++):)?+", r"(?://([^/?#]*+))?+", r"([^?#]*+)"


def scheme(url: Column | str) -> Column:
    """Extract the raw scheme, or '' if absent."""
    return regexp_extract(url, _SCHEME, 1)


def host(url: Column | str) -> Column:
    """Extract the raw authority, including the port, or '' if absent."""
    return regexp_extract(url, _SCHEME + _HOST, 2)


def path(url: Column | str) -> Column:
    """Extract the raw path."""
    return regexp_extract(url, _SCHEME + _HOST + _PATH, 3)


def extract_query(url: Column | str) -> Column:
    """Extract the query string without the leading '?', or '' if absent."""
    return regexp_extract(url, r"^[^?#]*+\?([^#]*+)", 1)


def origin(url: Column | str) -> Column:
    """Like 'https://shop.example', or null if the url lacks a scheme or a host."""
    return null_if_empty(regexp_extract(url, "^[^:/?#]+://[^/?#]+", 0))


def strip_origin(url: Column | str) -> Column:
    """Remove the scheme and authority, leaving the path, query string and fragment."""
    return regexp_replace(url, _SCHEME + _HOST, "")


def same_host(url: Column | str, other_url: Column | str) -> Column:
    """Check whether two URLs have identical authorities, including port, case and 'www.' prefix."""
    return host(url) == host(other_url)


def extract_slug(url: Column | str) -> Column:
    """Extract the last path segment, or '' if there is none."""
    return substring_index(rtrim(_path_without_params(url), lit("/")), "/", -1)


def percent_decode(text: Column) -> Column:
    """Percent-decode once as UTF-8. '+' and unescaped '%' are preserved; invalid bytes become U+FFFD."""
    escaped = replace(
        regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25"), lit("+"), lit("%2B")
    )
    # Unicode treats each byte of an encoded surrogate as invalid; the JVM would treat all three as a single error.
    escaped = regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%EF%BF%BD")
    return when(text.contains("%"), url_decode(escaped)).otherwise(text)


def clean_path(url: Column | str) -> Column:
    """Decode the path, collapse repeated slashes and strip the trailing slash, unless the path is just '/'."""
    collapsed_path = regexp_replace(percent_decode(path(url)), "//+", "/")
    return regexp_replace(collapsed_path, r"(?!\A)/\z", "")


def resolve_url(base_origin: Column, url: Column) -> Column:
    """Resolve a URL starting with '/' against the base :func:`origin` per RFC 3986. Other URLs are unchanged."""
    prefix = when(url.startswith("//"), substring_index(base_origin, "/", 1)).otherwise(
        base_origin
    )
    absolute_url = concat(prefix, url)
    return (
        when(~url.startswith("/"), url)
        .when(url.contains("/."), _remove_dot_segments(absolute_url))
        .otherwise(absolute_url)
    )


def is_followed(href: Column) -> Column:
    """Check whether the crawler follows the href. Path-relative links, fragments and non-HTTP schemes are skipped."""
    return href.startswith("/") | href.startswith("http")


def resolve_link(page_origin: Column, href: Column) -> Column:
    """Resolve an href against the page's :func:`origin`, or return null if the crawler does not follow it."""
    return when(is_followed(href), resolve_url(page_origin, href))


def non_tracking_params(url: Column | str) -> Column:
    """Return the query string with only its non-tracking 'key=value' pairs, preserving their order."""
    params = F.filter(
        split(extract_query(url), "&"),
        lambda piece: piece.contains("=") & ~_param_key(piece).isin(TRACKING_KEYS),
    )
    return array_join(params, "&")


def tracking_keys(url: Column | str) -> Column:
    """Return the distinct tracking keys in the query string, lowercased."""
    return array_intersect(
        transform(split(extract_query(url), "&"), _param_key), lit(TRACKING_KEYS)
    )


def normalize(url: Column, base: str = DEFAULT_BASE_URL) -> Column:
    """Return the canonical absolute URL, without the fragment, tracking parameters or trailing slashes."""

    def canonicalize(absolute_url: Column) -> Column:
        new_query = let(
            non_tracking_params(absolute_url),
            lambda params: when(params == "", "").otherwise(concat(lit("?"), params)),
        )
        rebuilt_url = concat(
            lower(scheme(absolute_url)),
            lit("://"),
            host(absolute_url),
            _path_without_params(absolute_url),
            new_query,
        )
        trim_chars = when(
            length(_path_without_params(absolute_url)) > 1, "/"
        ).otherwise("")
        return rtrim(
            when(extract_query(absolute_url) == "", absolute_url).otherwise(
                rebuilt_url
            ),
            trim_chars,
        )

    return let(
        substring_index(resolve_url(origin(lit(base)), url), "#", 1), canonicalize
    )


def is_category(url: Column | str) -> Column:
    """Check whether the URL looks like a category: two path segments, or one longer than two characters."""
    lowercase_url = lower(url)
    has_category_path = _path_without_params(lowercase_url).rlike(
        r"^/*+(?:[^/]{3,}+|[^/]++/++[^/]++)/*+\z"
    )
    return has_category_path & ~lowercase_url.rlike(
        build_alternation_regex(NON_CATALOG_MARKERS + NON_CATEGORY_MARKERS)
    )


def is_product(url: Column | str) -> Column:
    """Check whether the URL looks like a listed product: its path has multiple segments, an '.html' suffix, or 'sp'."""
    lowercase_url = lower(url)
    has_product_path = _path_without_params(lowercase_url).rlike(
        r"[^/]/++[^/]|\.html\z|sp"
    )
    return has_product_path & ~lowercase_url.rlike(
        build_alternation_regex(NON_CATALOG_MARKERS + NON_PRODUCT_MARKERS)
    )


def is_featured(url: Column | str) -> Column:
    """Check whether a featured home page link looks like a product. Less strict than :func:`is_product`."""
    return _path_without_params(lower(url)).rlike(
        f"/[^/]*+/|{build_alternation_regex(FEATURED_MARKERS)}"
    )


def to_full_match_regex(pattern: Column | str) -> Column:
    """Anchor a regex so it must match the entire URL, with DOTALL enabled."""
    return concat(lit(r"(?s)\A(?:"), pattern, lit(r")\z"))


def full_match_flags(url: Column, patterns: Column | str) -> Column:
    """Return a boolean array indicating which of the regexes match the entire URL."""
    return transform(patterns, lambda pattern: rlike(url, to_full_match_regex(pattern)))


def matches_any(url: Column, patterns: Sequence[str]) -> Column:
    """Check whether any of the regexes matches anywhere in the URL."""
    return (
        url.rlike("|".join(f"(?:{pattern})" for pattern in patterns))
        if patterns
        else lit(False)
    )


def _param_key(piece: Column) -> Column:
    return lower(substring_index(piece, "=", 1))


def _path_without_params(url: Column | str) -> Column:
    """Extract the path, stripping any ';parameters' from its last segment."""
    return regexp_replace(path(url), r";[^/]*+\z", "")


def _remove_dot_segments(url: Column) -> Column:
    """Resolve the '.' and '..' path segments of an absolute URL."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = regexp_replace(acc, r"/[^/]*+\z", "")
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", parent_path)
            .otherwise(concat(acc, segment))
        )

    # A final dot segment refers to a directory, so the result must end with a slash.
    input_path = regexp_replace(path(url), r"(/\.\.?)\z", "$1/")
    resolved_path = aggregate(
        regexp_extract_all(input_path, lit("/[^/]*"), 0), lit(""), apply_segment
    )
    return concat(
        regexp_extract(url, _SCHEME + _HOST, 0),
        resolved_path,
        regexp_extract(url, r"(?s)[?#].*", 0),
    )
