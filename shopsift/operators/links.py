"""Extract page links, category links and featured product links, and check URLs against the crawl scope."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    struct,
    transform,
    when,
)

from shopsift.functions import urls
from shopsift.functions.arrays import deduplicate_by_field, let, drop_nulls
from shopsift.functions.text import (
    collapse_spaces,
    first_longer_than,
    keep_if_longer_than,
    null_if_empty,
    strip,
)
from shopsift.markup.picks import cut
from shopsift.operators.groups import get_latest_per_key, lookup
from shopsift.operators.logs import find_gone_urls
from shopsift.operators.page import (
    Page,
    extract,
    extract_for_page_type,
    inside,
    deduplicate_fetches,
    text_from_pool,
    explode_per_fetch,
)
from shopsift.sources.selector_config import Selectors, load_standard_selectors

# Generic menu labels that are not category names.
MENU_LABELS = ("danh mục", "tất cả", "xem thêm", "more", "menu", "home", "trang chủ")
UNNAMED_FEATURED_PRODUCT = "Featured Product"


def filter_links(
    page: Page, anchors: Column, predicate: Callable[[Column], Column] = isnotnull
) -> Column:
    """Resolve each anchor's required ``@href`` into a ``url`` field and keep those whose URL satisfies ``predicate``."""
    links = transform(
        anchors,
        lambda anchor: anchor.withField(
            "url", urls.resolve_link(page.origin, anchor["@href"])
        ),
    )
    return F.filter(links, lambda link: predicate(link["url"]))


def select_link_urls(page: Page, selectors: Sequence[str]) -> Column:
    """Return the resolved URLs of matching anchors in selector order, then document order, including duplicates."""
    return drop_nulls(
        transform(
            page.all(selectors, "@href")["@href"],
            lambda href: urls.resolve_link(page.origin, href),
        )
    )


def targets(page: Page) -> dict[str, Column]:
    """Extract ``targets``, the resolved URLs of the page's anchors, including duplicates."""
    return {"targets": select_link_urls(page, ["a"])}


def named_categories(page: Page) -> dict[str, Column]:
    """Extract ``categories``, the page's category links deduplicated by URL and by name, and their text ``pool``.

    Each link has ``url``, ``selector`` and the fields that :func:`category_name` needs. Only the first anchor
    for each URL is used, so a URL is dropped if that anchor has no usable name.
    """

    def build_link_struct(link: Column) -> Column:
        selector = get(lit(list(selectors)).cast("array<string>"), link["selector_no"])
        label = strip(
            first_longer_than(array_prepend(link["inner"]["@alt"], link["@title"]), 2)
        )
        fields = {
            "url": link["url"],
            "selector": selector,
            "span": link["span"],
            "label": label,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def add_dedup_key(link: Column) -> Column:
        key = let(
            category_name(link, page.pool),
            lambda name: sha2(keep_if_longer_than(name, 2), 256),
        )
        return link.withField("key", key)

    selectors = page.fields["category_links"]
    anchors = page.all(
        selectors,
        "selector_no",
        "@href",
        "span",
        "@title",
        inner=inside("img", "@alt", first=1),
    )
    links = transform(
        transform(
            deduplicate_by_field(filter_links(page, anchors, urls.is_category), "url"),
            build_link_struct,
        ),
        add_dedup_key,
    )
    unique_links = deduplicate_by_field(
        F.filter(links, lambda link: isnotnull(link["key"])), "key"
    )
    return {
        "categories": transform(unique_links, lambda link: link.dropFields("key")),
        "pool": page.pool,
    }


def category_name(link: Column, pool: Column | str = "pool") -> Column:
    """Return the text of a :func:`named_categories` link, or its ``label`` if the text is too short or a menu label."""

    def choose_name(text: Column) -> Column:
        link_text = collapse_spaces(keep_if_longer_than(text, 2))
        return when(~lower(link_text).isin(*MENU_LABELS), link_text).otherwise(
            link["label"]
        )

    return let(cut(pool, link["span"]), choose_name)


def explode_category_links(menus: DataFrame) -> DataFrame:
    """Explode :func:`named_categories` output to one row per page and ``link``, with its ``position`` and ``name``."""
    links = menus.select(
        "*", posexplode_outer("categories").alias("position", "link")
    ).dropna(subset="position")
    return links.withColumn("name", category_name(col("link"))).drop(
        "categories", "pool"
    )


def extract_links(pages: DataFrame) -> DataFrame:
    """Build the link table: one row per crawlable anchor of each fetch, with its absolute URL and text."""

    def anchor_columns(page: Page) -> dict[str, Column]:
        crawlable_anchors = F.filter(
            page.all(["a"], "@href", "span"),
            lambda anchor: urls.is_followed(anchor["@href"]),
        )
        return {"anchors": crawlable_anchors, "pool": page.pool}

    # Resolve hrefs after the deduplication shuffle, because they are shorter than the absolute URLs.
    fetches = deduplicate_fetches(extract(pages, anchor_columns))
    with_origin = fetches.withColumns(
        {"page_origin": urls.origin("url"), "page_host": urls.host("url")}
    )
    exploded = with_origin.select(
        "*", posexplode("anchors").alias("position", "anchor")
    )
    return exploded.withColumn(
        "url", urls.resolve_url(col("page_origin"), col("anchor.@href"))
    ).select(
        "fetch_id",
        "position",
        "url",
        text_from_pool("anchor.span").alias("anchor_text"),
        (urls.host("url") == col("page_host")).alias("same_host"),
    )


def category_links(pages: DataFrame, selectors: Selectors | None = None) -> DataFrame:
    """Return one row per home page fetch and linked category."""
    menus = deduplicate_fetches(
        extract_for_page_type(pages, "home", named_categories, selectors=selectors)
    )
    return explode_category_links(menus).select(
        "fetch_id", "link.url", "name", "position", "link.selector"
    )


def extract_category_menus(
    pages: DataFrame, with_listings: bool, selectors: Selectors | None = None
) -> DataFrame:
    """Extract the linked ``categories`` from successfully fetched home pages and, optionally, listing pages."""
    menu_pages = pages.filter(
        col("page_type").isin(["home", "listing"] if with_listings else ["home"])
    )
    return extract(
        menu_pages,
        named_categories,
        fields=(selectors or load_standard_selectors())["home"],
    )


def extract_category_links_by_key(
    pages: DataFrame, key: str, selectors: Selectors
) -> DataFrame:
    """Like :func:`category_links`, for any table with ``url``, ``html`` and the unique column ``key``."""
    links = explode_category_links(
        extract(pages, named_categories, fields=selectors["home"])
    )
    return links.select(key, "link.url", "name", "position", "link.selector")


def featured_products(
    pages: DataFrame, selectors: Selectors | None = None
) -> DataFrame:
    """Return one row per featured product link of each home page fetch, including duplicates."""

    def featured_columns(page: Page) -> dict[str, Column]:
        anchors = page.all(page.fields["featured_products"], "@href", "span")
        return {
            "featured": filter_links(page, anchors, urls.is_featured),
            "pool": page.pool,
        }

    featured_links = explode_per_fetch(
        extract_for_page_type(pages, "home", featured_columns, selectors=selectors),
        "featured",
    )
    name = coalesce(
        null_if_empty(text_from_pool("span")), lit(UNNAMED_FEATURED_PRODUCT)
    )
    return featured_links.select("fetch_id", "position", "url", name.alias("name"))


def get_start_urls(sites: DataFrame) -> DataFrame:
    """Return each shop's distinct start URLs: its base URL, followed by its start paths as absolute URLs."""
    base_url = col("base_url")
    path_urls = transform(
        coalesce("start_paths", array()),
        lambda path: urls.resolve_link(urls.origin(base_url), path),
    )
    start_urls = posexplode(
        array_distinct(concat(array(base_url), drop_nulls(path_urls)))
    ).alias("position", "url")
    return sites.select("site_id", start_urls).select("site_id", "url", "position")


def extract_site_links(pages: DataFrame) -> DataFrame:
    """Return the ``site_id``, ``source`` and ``url`` of every link, once per successful fetch that contains it."""
    fetches = extract(pages, targets)
    links = fetches.selectExpr(
        "site_id", "url AS source", "explode_outer(array_distinct(targets)) AS url"
    )
    return links.dropna(subset="url")


def check_url_scope(
    pages: DataFrame,
    sites: DataFrame,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = urls.EXCLUDE_PATTERNS,
    scopes: DataFrame | None = None,
) -> DataFrame:
    """Check whether each URL that a shop links to is within that shop's crawl scope.

    A shop with a row in ``scopes`` (see ``sources.scope_config``) uses its own patterns. Other shops use ``include``
    and ``exclude`` as unanchored regular expressions. Without ``include``, URLs must contain the shop's domain.
    """
    linked_urls = extract_site_links(pages).select("site_id", "url").distinct()
    url = col("url")
    included = (
        url.contains(col("site_domain"))
        if include is None
        else urls.matches_any(url, include)
    )
    excluded = urls.matches_any(url, exclude)
    if scopes is not None:
        sites = sites.join(scopes, "site_id", "left")
        included = coalesce(
            array_contains(urls.full_match_flags(url, "include_patterns"), True),
            included,
        )
        excluded = coalesce(
            array_contains(urls.full_match_flags(url, "exclude_patterns"), True),
            excluded,
        )
    flags = {
        "same_domain": urls.same_host(url, "base_url"),
        "included": included,
        "excluded": excluded,
    }
    flagged = (
        lookup(linked_urls, sites, "site_id")
        .withColumns(flags)
        .select("site_id", "url", *flags)
    )
    return flagged.withColumn("admitted", col("included") & ~col("excluded"))


def compute_scope_pattern_coverage(pages: DataFrame, scopes: DataFrame) -> DataFrame:
    """Count the linked URLs and fetches matched by each of a shop's scope patterns.

    ``urls_decided`` counts the URLs that would move in or out of scope without the pattern. If it is zero,
    the pattern can be removed.
    """
    linked_urls = (
        extract_site_links(pages)
        .select("site_id", "url")
        .distinct()
        .withColumn("is_link", lit(True))
    )
    fetches = deduplicate_fetches(
        pages.select("fetch_id", "site_id", "url")
    ).withColumn("is_link", lit(False))
    match_flags = {
        f"{kind}s": urls.full_match_flags(col("url"), f"{kind}_patterns")
        for kind in ("include", "exclude")
    }
    flagged = lookup(
        linked_urls.unionByName(fetches.drop("fetch_id")), scopes, "site_id"
    ).withColumns(match_flags)
    include_count, exclude_count = (
        size(array_remove(name, False)) for name in match_flags
    )
    is_include = col("kind") == "include"
    is_link = col("is_link")
    pattern_keys = ["site_id", "kind", "pattern_no"]
    is_decisive = when(
        is_include, (include_count == 1) & (exclude_count == 0)
    ).otherwise((include_count > 0) & (exclude_count == 1))
    matches = flagged.select(
        "site_id", is_link, *match_flags, _explode_patterns(*match_flags)
    ).filter("value")
    counts = matches.groupBy(*pattern_keys).agg(
        count_if(is_link).alias("urls_matched"),
        count_if(is_link & is_decisive).alias("urls_decided"),
        count_if(~is_link).alias("fetches_matched"),
    )
    all_patterns = scopes.select(
        "site_id", _explode_patterns("include_patterns", "exclude_patterns")
    ).select(*pattern_keys)
    return all_patterns.join(counts, pattern_keys, "left").fillna(0)


def _explode_patterns(include_column: str, exclude_column: str) -> Column:
    """Explode both array columns to one row per entry, with its ``kind``, ``pattern_no`` and ``value``."""
    sql_template = "transform({}, (value, number) -> named_struct('kind', '{}', 'pattern_no', number, 'value', value))"
    return inline(
        concat(
            expr(sql_template.format(include_column, "include")),
            expr(sql_template.format(exclude_column, "exclude")),
        )
    )


def find_broken_links(pages: DataFrame, logs: DataFrame) -> DataFrame:
    """For each shop, find URLs last logged as gone that are still linked from the latest fetches of its pages."""
    fetches = extract(pages, targets).select(
        "site_id", col("url").alias("page"), "fetched_at", "fetch_id", "targets"
    )
    latest_fetches = get_latest_per_key(
        fetches, ["site_id", "page"], ["fetched_at", "fetch_id"]
    )
    links = latest_fetches.select("site_id", "page", explode("targets").alias("url"))
    per_page = links.groupBy("site_id", "page", "url").count()
    per_target = per_page.groupBy("site_id", "url").agg(
        count("*").alias("pages"),
        F.sum("count").alias("links"),
        F.min("page").alias("first_page"),
    )
    broken = lookup(per_target, find_gone_urls(logs), "url")
    return broken.select(
        "site_id", "url", "status_code", "checked_at", "pages", "links", "first_page"
    )
