"""Crawl traversal over fetched pages: paginate each category's listing and follow its product links.

A run consists of the fetches for one site and session. Joins process all runs and categories at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    isnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    size,
    struct,
    when,
)

from shopsift.operators import links, listings, products, robots
from shopsift.operators.groups import get_latest_per_key, lookup
from shopsift.operators.page import extract_by_type, deduplicate_fetches
from shopsift.operators.sequences import SkewAwareWindow, total_before
from shopsift.sources.scratch import materialize
from shopsift.sources.selector_config import Selectors, load_standard_selectors

DEFAULT_MAX_PRODUCTS = 1000
DEFAULT_MAX_PAGES = 50
PAGE_PARAMETER = "?page="

RUN_KEY = ("site_id", "session_id")
PAGINATION_KEY = (*RUN_KEY, "category_id")
FETCH_ORDER = ("fetched_at", "fetch_id")
FAILED_OUTCOMES = ("missing", "unparsed")
_CRAWL_ORDER = ("is_new", "category_id", "page_no", "position")


@dataclass(frozen=True)
class CrawlOptions:
    """Crawl settings. Limits set here override the per-site limits; 0 or less means unlimited."""

    max_products: int | None = None
    max_pages: int | None = None
    ignore_robots: bool = False
    selectors: Selectors | None = None


class CrawlPolicy:
    """Per-site crawl limits and robots.txt rules. Unknown sites use the defaults."""

    def __init__(
        self,
        sites: DataFrame,
        robots_files: DataFrame,
        options: CrawlOptions = CrawlOptions(),
    ) -> None:
        self.options = options
        site_policies = (
            sites
            if options.ignore_robots
            else materialize(robots.with_robots(sites, robots_files))
        )
        self._shops = site_policies.withColumnRenamed(
            "max_pages_per_category", "max_pages"
        )

    def assess(self, requests: DataFrame) -> DataFrame:
        """Add ``allowed``, ``max_products`` and ``max_pages`` to rows with a ``site_id`` and a ``url``."""
        options = self.options
        policy_cols = {
            "allowed": (
                lit(True)
                if options.ignore_robots
                else robots.is_allowed(robots.first_matching_rule(col("url")))
            ),
            "max_products": coalesce(
                lit(options.max_products), "max_products", lit(DEFAULT_MAX_PRODUCTS)
            ),
            "max_pages": coalesce(
                lit(options.max_pages), "max_pages", lit(DEFAULT_MAX_PAGES)
            ),
        }
        assessed = lookup(requests, self._shops, "site_id", "left").withColumns(
            policy_cols
        )
        return assessed.selectExpr(*requests.columns, *policy_cols)


def _is_within_limit(value: Column, limit_col: str) -> Column:
    return (col(limit_col) <= 0) | (value <= col(limit_col))


def parse_crawl_pages(
    pages: DataFrame,
    page_types: Sequence[str],
    selectors: Selectors | None = None,
    whole_records: bool = True,
    all_menus: bool = False,
) -> DataFrame:
    """Extract the fields a crawl needs from fetched pages of the given types, in a single scan.

    Without ``whole_records``, product pages yield only ``name``, which is enough to tell whether they parse.
    With ``all_menus``, category links are extracted from listing pages as well as home pages.
    """
    extractors = {
        "home": [links.named_categories],
        "listing": [
            listings.listed_products,
            listings.pagination,
            listings.advertised_count,
        ],
        "product": products.RECORD_EXTRACTORS if whole_records else [products.name],
    }
    if all_menus:
        selectors = selectors or load_standard_selectors()
        selectors = {**selectors, "listing": selectors["home"] | selectors["listing"]}
        extractors["listing"].append(links.named_categories)
    return extract_by_type(
        pages, {page_type: extractors[page_type] for page_type in page_types}, selectors
    )


def filter_active_categories(categories: DataFrame) -> DataFrame:
    """Return the active categories, which are the ones a full crawl visits."""
    return categories.filter("is_active")


def paginate_listings(
    parsed_pages: DataFrame, categories: DataFrame, policy: CrawlPolicy
) -> DataFrame:
    """Return the listing pages from :func:`parse_crawl_pages` that are reachable from page 1, per run and category.

    Pagination stops before a page that is missing, disallowed or has no products, and after one that has no
    next page or reaches the page limit. Rows include the page's ``links``, ``has_next`` and ``product_count``.
    Categories are crawled in ID order, with those flagged ``is_new`` last.
    """
    page_cols = (*FETCH_ORDER, "links", "has_next", "product_count")
    fetches = parsed_pages.filter(col("page_type") == "listing").select(
        *RUN_KEY, "url", *page_cols
    )
    latest_fetches = get_latest_per_key(fetches, [*RUN_KEY, "url"], FETCH_ORDER).filter(
        size("links") > 0
    )
    candidates = (
        policy.assess(latest_fetches)
        .filter("allowed")
        .select("*", inline(_listing_page_candidates(col("url"))))
    )
    is_new = "is_new" if "is_new" in categories.columns else "false AS is_new"
    category_lookup = categories.selectExpr(
        "id AS category_id", "url AS category_url", is_new
    )
    valid_pages = lookup(
        candidates.filter(_is_within_limit(col("page_no"), "max_pages")),
        category_lookup,
        "category_url",
    )
    # Page n is reachable if n - 1 earlier valid pages have a next page, since then none is missing or the last.
    window = SkewAwareWindow.of(
        materialize(
            valid_pages.select(*PAGINATION_KEY, "is_new", "page_no", *page_cols)
        ),
        PAGINATION_KEY,
        ["page_no"],
    )
    running_counts = window.scan(
        leading_on=total_before(col("has_next").cast("int"))
    ).rows
    return running_counts.filter("leading_on = page_no - 1").drop("leading_on")


def _listing_page_candidates(url: Column) -> Column:
    """Return (category URL, page number) candidates: page 1 of the URL itself, and possibly a later page of its base."""
    digits = regexp_extract(url, rf"\Q{PAGE_PARAMETER}\E([1-9][0-9]{{0,8}})\z", 1)
    base_url = left(url, length(url) - length(digits) - len(PAGE_PARAMETER))
    first_page = struct(url.alias("category_url"), lit(1).alias("page_no"))
    later_page = struct(
        base_url.alias("category_url"), digits.try_cast("int").alias("page_no")
    )
    return when(digits.isin("", "1"), array(first_page)).otherwise(
        array(first_page, later_page)
    )


def get_listed_product_urls(
    listing_pages: DataFrame, key_cols: tuple[str, ...]
) -> DataFrame:
    """Deduplicate product URLs per ``key_cols``, keeping the first ``place`` (category, page, position) of each."""
    product_urls = listing_pages.select(
        *PAGINATION_KEY,
        "is_new",
        "page_no",
        posexplode("links").alias("position", "url"),
    )
    return product_urls.groupBy(*key_cols, "url").agg(
        F.min(struct(*_CRAWL_ORDER)).alias("place")
    )


def build_product_queue(
    listing_pages: DataFrame,
    parsed_pages: DataFrame,
    policy: CrawlPolicy,
    per_category: bool = False,
) -> DataFrame:
    """Build each run's queue of distinct product URLs in crawl order, up to its product limit.

    ``parsed_pages`` comes from :func:`parse_crawl_pages`. ``outcome`` is blocked, missing, unparsed or parsed, and only
    parsed entries count towards the limit. With ``per_category``, deduplication and the limit apply per category.
    """
    key_cols = PAGINATION_KEY if per_category else RUN_KEY
    product_urls = policy.assess(get_listed_product_urls(listing_pages, key_cols))
    url_fetches = lookup(
        product_urls,
        get_latest_per_key(
            get_product_fetches(parsed_pages), [*RUN_KEY, "url"], FETCH_ORDER
        ),
        [*RUN_KEY, "url"],
        "left",
    )
    outcome = (
        when(~col("allowed"), "blocked")
        .when(isnull("fetch_id"), "missing")
        .when(col("shows_product"), "parsed")
        .otherwise("unparsed")
    )
    entries = materialize(
        url_fetches.select(
            *RUN_KEY,
            "url",
            "place.*",
            outcome.alias("outcome"),
            "fetch_id",
            "max_products",
        )
    )
    running_counts = SkewAwareWindow.of(entries, key_cols, _CRAWL_ORDER).scan(
        entries_before=total_before(lit(1)),
        parsed_before=total_before((col("outcome") == "parsed").cast("int")),
    )
    return running_counts.rows.filter(
        _is_within_limit(col("parsed_before") + 1, "max_products")
    ).select(
        *RUN_KEY,
        "url",
        (col("entries_before") + 1).alias("queue_no"),
        "category_id",
        "outcome",
        when(col("outcome") != "blocked", col("fetch_id")).alias("fetch_id"),
    )


def build_url_queue(
    requested_urls: DataFrame, parsed_pages: DataFrame, policy: CrawlPolicy
) -> DataFrame:
    """Build a queue entry for each requested ``url`` from its latest product fetch in any run. No limit applies."""
    url_fetches = requested_urls.join(
        policy.assess(
            get_latest_per_key(get_product_fetches(parsed_pages), ["url"], FETCH_ORDER)
        ),
        "url",
        "left",
    )
    outcome = (
        when(isnull("fetch_id"), "missing")
        .when(~col("allowed"), "blocked")
        .when(col("shows_product"), "parsed")
        .otherwise("unparsed")
    )
    null_category_id = lit(None).cast("bigint").alias("category_id")
    return url_fetches.select(
        *RUN_KEY, "url", null_category_id, outcome.alias("outcome"), "fetch_id"
    )


def get_product_fetches(parsed_pages: DataFrame) -> DataFrame:
    """Return the product fetches from :func:`parse_crawl_pages` with a ``shows_product`` flag."""
    fetches = parsed_pages.filter(col("page_type") == "product")
    return fetches.select(
        *RUN_KEY,
        "url",
        *FETCH_ORDER,
        products.is_product_record().alias("shows_product"),
    )


def get_queued_records(queue: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records of parsed entries with their ``category_id`` (the highest, if several queued the page)."""
    fetch_categories = (
        queue.filter("outcome = 'parsed'")
        .groupBy("fetch_id")
        .agg(F.max("category_id").alias("category_id"))
    )
    return deduplicate_fetches(records).join(fetch_categories, "fetch_id")


def get_failed_entries(queue: DataFrame) -> DataFrame:
    """Return the missing and unparsed queue entries, with the outcome as ``reason``."""
    failed_entries = queue.filter(col("outcome").isin(*FAILED_OUTCOMES))
    return failed_entries.select(
        *RUN_KEY, "url", "fetch_id", col("outcome").alias("reason")
    )


def get_pending_requests(
    parsed_pages: DataFrame, categories: DataFrame, policy: CrawlPolicy
) -> DataFrame:
    """Return each run's crawl frontier: the first or next listing pages and queued products not yet fetched.

    Pagination starts in each of the ``categories`` linked from a menu on one of the run's allowed pages.
    URLs that are disallowed, exceed a limit, or were already fetched but unusable are excluded.
    """
    listing_pages = paginate_listings(parsed_pages, categories, policy)
    pages_with_next = lookup(
        listing_pages.filter("has_next"),
        categories.selectExpr("id AS category_id", "url"),
        "category_id",
    )
    next_page_no = col("page_no") + 1
    next_pages = policy.assess(
        pages_with_next.withColumn(
            "url", concat("url", lit(PAGE_PARAMETER), next_page_no)
        )
    )
    listing_urls = next_pages.filter(
        col("allowed") & _is_within_limit(next_page_no, "max_pages")
    ).select(*RUN_KEY, "url")
    menus = policy.assess(
        parsed_pages.filter("size(categories) > 0").select(
            *RUN_KEY, "url", "categories"
        )
    ).filter("allowed")
    linked_urls = menus.select(
        *RUN_KEY, explode("categories.url").alias("url")
    ).distinct()
    first_pages = policy.assess(
        lookup(linked_urls, categories.select("url"), "url", "left_semi")
    ).filter("allowed")
    listing_urls = listing_urls.union(first_pages.select(*RUN_KEY, "url")).distinct()
    fetched_urls = (
        parsed_pages.filter("page_type = 'listing'").select(*RUN_KEY, "url").distinct()
    )
    pending_listings = listing_urls.join(
        fetched_urls, [*RUN_KEY, "url"], "left_anti"
    ).withColumn("page_type", lit("listing"))
    pending_products = build_product_queue(listing_pages, parsed_pages, policy).filter(
        "outcome = 'missing'"
    )
    return pending_listings.unionByName(
        pending_products.select(*RUN_KEY, "url", lit("product").alias("page_type"))
    )


def outcome_counts() -> list[Column]:
    """Return aggregate expressions over queue entries: ``products_crawled``, ``blocked`` and ``errors``."""
    outcome = col("outcome")
    return [
        count_if(outcome == "parsed").alias("products_crawled"),
        count_if(outcome == "blocked").alias("blocked"),
        count_if(outcome.isin(*FAILED_OUTCOMES)).alias("errors"),
    ]
