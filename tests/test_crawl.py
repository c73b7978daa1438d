"""End-to-end crawl tests on a small shop: options, errors, idempotency, checkpointing and resuming."""

from __future__ import annotations

import pytest

from shopsift.operators import groups
from shopsift.operators.crawl import CrawlOptions
from shopsift.plans import crawl
from shopsift.plans.crawl import Crawler, NothingToCrawl, Pacing
from shopsift.queries.crawl import next_requests
from shopsift.sources import files
from shopsift.sources.store import Store
from shopsift.sources.text_files import read_url_list
from tests.helpers import (
    SHOP_URL,
    make_catalog,
    collect_catalog_tables,
    collect_tuples,
    write_tables,
)
from tests.shop import PAGES, write_shop

CATEGORIES = [
    {"url": f"{SHOP_URL}/fans", "is_active": True},
    {"url": f"{SHOP_URL}/lamps", "is_active": True},
]


@pytest.fixture
def shop(tmp_path):
    return write_shop(tmp_path / "shop")


def category_ids_by_slug(catalog):
    return dict(collect_tuples(catalog.read("products"), "slug", "category_id"))


def test_full_crawl_populates_catalog_and_is_idempotent(spark, tmp_path, shop):
    catalog = make_catalog(spark, tmp_path)
    progress = Crawler.over(catalog, shop).crawl_all()
    assert (
        progress.categories_found,
        progress.products_crawled,
        progress.blocked,
        progress.errors,
    ) == (2, 5, 1, 2)
    assert category_ids_by_slug(catalog) == {"a": 1, "b": 1, "c": 2, "d": 2, "e": 2}
    errors = collect_tuples(catalog.read(crawl.ERRORS), "url", "reason")
    assert errors == [
        (f"{SHOP_URL}/goods/blank", "unparsed"),
        (f"{SHOP_URL}/goods/lost", "missing"),
    ]
    assert collect_tuples(catalog.read(crawl.HOME_ERRORS), "site_id", "reason") == [
        (2, "missing")
    ]

    tables_before = collect_catalog_tables(catalog)
    assert Crawler.over(catalog, shop).crawl_all().categories_found == 0
    assert collect_catalog_tables(catalog) == tables_before


def test_crawl_options_override_shop_settings(spark, tmp_path, shop):
    catalog = make_catalog(spark, tmp_path, categories=CATEGORIES)
    Crawler.over(
        catalog, shop, CrawlOptions(max_products=3, max_pages=1, ignore_robots=True)
    ).crawl_products()
    assert category_ids_by_slug(catalog) == {"secret": 1, "a": 1, "b": 2}


def test_single_category_is_crawled_even_if_inactive(spark, tmp_path, shop):
    catalog = make_catalog(
        spark,
        tmp_path,
        categories=[CATEGORIES[0], {**CATEGORIES[1], "is_active": False}],
    )
    Crawler.over(catalog, shop).crawl_category(f"{SHOP_URL}/lamps")
    assert category_ids_by_slug(catalog) == dict.fromkeys("bcde", 2)


def test_unknown_category_is_crawled_without_assigning_category_ids(
    spark, tmp_path, shop
):
    catalog = make_catalog(
        spark, tmp_path, products=[{"url": f"{SHOP_URL}/goods/b", "category_id": 5}]
    )
    assert (
        Crawler.over(catalog, shop).crawl_category(f"{SHOP_URL}/lamps").products_crawled
        == 4
    )
    assert (
        category_ids_by_slug(catalog) == {**dict.fromkeys("cde"), "b": 5}
        and catalog.read("categories").isEmpty()
    )


def test_new_categories_are_crawled_last_even_with_lower_ids(spark, tmp_path, shop):
    catalog = make_catalog(
        spark, tmp_path, categories=[{**CATEGORIES[1], "id": 2**63 - 1}]
    )
    Crawler.over(catalog, shop, CrawlOptions(max_products=1)).crawl_all()
    assert category_ids_by_slug(catalog) == {"b": 2**63 - 1}


def test_pending_requests_reach_every_listed_product_from_home_page(spark, tmp_path):
    pages_by_url, fetched_pages = {page["url"]: page for page in PAGES}, PAGES[:1]
    while True:
        tables = dict(
            fetched_pages=fetched_pages,
            categories=CATEGORIES,
            sites=[{}],
            robots_files=[],
        )
        pending = collect_tuples(
            next_requests(
                spark, write_tables(tmp_path / str(len(fetched_pages)), **tables)
            ),
            "url",
            "page_type",
        )
        if not pending:
            break
        fetched_pages += [
            pages_by_url.get(url, {"url": url, "page_type": page_type})
            for url, page_type in pending
        ]
    fetched_slugs = {
        page["url"].removeprefix(f"{SHOP_URL}/goods/")
        for page in fetched_pages
        if "/goods/" in page["url"]
    }
    assert fetched_slugs == {*"abcde", "secret", "lost", "blank"}


def test_crawl_with_multiple_checkpoints_reads_catalog_once(
    spark, tmp_path, shop, monkeypatch
):
    catalog = make_catalog(spark, tmp_path, categories=CATEGORIES)
    original_read = Store.read
    tables_read = []
    Crawler.over(catalog, shop).crawl_products(Pacing(max_commits=0))
    version_before = catalog.version
    monkeypatch.setattr(
        Store,
        "read",
        lambda store, table: tables_read.append(table) or original_read(store, table),
    )
    crawl.resume(catalog, Pacing(checkpoint_interval=1))
    assert (
        catalog.version == version_before + 5
        and tables_read.count("products") == tables_read.count("product_specs") == 1
    )
    assert [len(rows) for rows in collect_catalog_tables(catalog).values()] == [
        2,
        5,
        5,
        5,
    ]


def test_subcategories_are_linked_to_existing_and_new_parents(spark, tmp_path, shop):
    catalog = make_catalog(
        spark,
        tmp_path,
        categories=[{**CATEGORIES[0], "name": "Air"}],
        products=[{"category_id": 7}],
    )
    Crawler.over(catalog, shop).crawl_categories(max_level=5)
    assert collect_tuples(
        catalog.read("categories"),
        "id",
        "slug",
        "parent_id",
        "level",
        "breadcrumb_path",
    )[1:] == [
        (8, "lamps", None, 1, "Lamps"),
        (9, "quiet", 1, 2, "Air > Quiet"),
    ]


def test_crawls_url_list_too_large_to_broadcast(spark, tmp_path, shop, monkeypatch):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 1)
    (tmp_path / "urls.txt").write_text(
        f" {SHOP_URL}/goods/a\r\n\n{SHOP_URL}/goods/a\n{SHOP_URL}/goods/secret\n/unknown"
    )
    catalog = make_catalog(
        spark, tmp_path, products=[{"url": f"{SHOP_URL}/goods/a", "category_id": 5}]
    )
    crawler = Crawler.over(catalog, shop)
    crawler.crawl_urls(read_url_list(spark, str(tmp_path / "urls.txt")))
    outcomes = collect_tuples(crawler.queue_summary(), "outcome", "name")
    assert outcomes == [("blocked", None), ("missing", None), ("parsed", "The a")]
    assert category_ids_by_slug(catalog) == {"a": 5}


def test_raises_when_nothing_to_crawl(spark, tmp_path, shop):
    catalog = make_catalog(spark, tmp_path, categories=[{"is_active": None}])
    with pytest.raises(NothingToCrawl, match="no category is active"):
        Crawler.over(catalog, shop).crawl_products()
    with pytest.raises(NothingToCrawl, match="no product crawl"):
        crawl.resume(catalog)


def test_crawl_resumes_after_failed_commit_without_source_pages(
    spark, tmp_path, shop, monkeypatch
):
    def fail_publish(*_):
        raise OSError("made to fail")

    catalog = make_catalog(spark, tmp_path, categories=CATEGORIES)
    crawler = Crawler.over(catalog, shop, CrawlOptions(max_products=4))
    assert crawler.crawl_products(
        Pacing(checkpoint_interval=2, max_commits=1)
    ).has_work_left
    checkpoint_tables = collect_catalog_tables(catalog)
    assert (
        0
        < len(checkpoint_tables["products"])
        == len(checkpoint_tables["product_specs"])
        < 4
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(files, "publish_text", fail_publish)
        crawl.resume(catalog)

    reopened = Store(spark, catalog.location)
    assert collect_catalog_tables(reopened) == checkpoint_tables
    assert not crawl.resume(reopened).has_work_left
    assert category_ids_by_slug(reopened) == {"a": 1, "b": 1, "c": 2, "d": 2}
    assert reopened.read(crawl.APPLIED).count() == 4

    final_version = reopened.version
    Crawler.over(reopened, shop).crawl_products(Pacing(resume=True))
    assert reopened.version == final_version
