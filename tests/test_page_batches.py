"""Tests that Arrow batches stay within a few megabytes regardless of a task's page count. All pages are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopsift.operators import audits, link_graph, page
from shopsift.queries import crawl
from shopsift.sources.tables import read_table
from tests.helpers import SHOP_URL, settings, collect_tuples, write_tables
from tests.shop import listing, menu_html, product

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BYTES = 8 << 20
NAMES = [f"fan{i}" for i in range(10, 70)]


@pytest.fixture(autouse=True)
def refuse_large_batches(spark, monkeypatch):
    """Keep all pages in one task, unset the Arrow batch size, and fail if a batch exceeds ``MAX_BYTES``."""
    original_arrow_udf = arrow_udf

    def make_guarded_udf(func, return_type):
        def wrapper(batch):
            if batch.nbytes > MAX_BYTES:
                raise ValueError(f"{batch.nbytes} bytes of pages came at once")
            return func(batch)

        return original_arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", make_guarded_udf)
    monkeypatch.setattr(page, "spread", lambda df: df)
    with settings(spark, {BATCH_SETTING: "64m"}):
        spark.conf.unset(BATCH_SETTING)
        yield


def write_shop_with_large_pages(output_dir, pages, categories=()):
    padded_pages = [
        {**row, "html": f"{row['html']}<!--{'x' * 250_000}-->"} for row in pages
    ]
    return write_tables(
        output_dir,
        fetched_pages=padded_pages,
        sites=[{}],
        robots_files=[],
        categories=categories,
    )


def test_link_rank_processes_large_pages_in_small_batches(spark, tmp_path):
    cycle_pages = [
        product(name, html=f"<a href=/goods/{NAMES[i - 1]}>back</a>")
        for i, name in enumerate(NAMES)
    ]
    ranked_df = link_graph.compute_link_rank(
        read_table(
            spark, write_shop_with_large_pages(tmp_path, cycle_pages), "fetched_pages"
        ),
        iterations=1,
    )
    assert collect_tuples(ranked_df) == [
        (row["url"], pytest.approx(1 / len(cycle_pages)), 1, 1) for row in cycle_pages
    ]


def test_product_queue_processes_large_pages_in_small_batches(spark, tmp_path):
    pages = [listing("/fans", *NAMES), *map(product, NAMES)]
    queue_df = crawl.product_queue(
        spark,
        write_shop_with_large_pages(
            tmp_path, pages, [{"url": f"{SHOP_URL}/fans", "is_active": True}]
        ),
    )
    expected = [
        (f"{SHOP_URL}/goods/{name}", i, "parsed") for i, name in enumerate(NAMES, 1)
    ]
    assert collect_tuples(queue_df, "url", "queue_no", "outcome") == expected


def test_discount_audit_processes_large_pages_in_small_batches(spark, tmp_path):
    price_html = (
        "<b class=price>80</b><s class=price-old>100</s><i class=percent>30%</i>"
    )
    data_dir = write_shop_with_large_pages(
        tmp_path,
        [product(name, html=f"<h1>The {name}</h1>{price_html}") for name in NAMES],
    )
    audit_df = audits.audit_discounts(read_table(spark, data_dir, "fetched_pages"))
    assert collect_tuples(audit_df) == [
        (f"{SHOP_URL}/goods/{name}", 30, 100, 80, 20, "overstated") for name in NAMES
    ]


def test_category_crawl_processes_large_pages_in_small_batches(spark, tmp_path):
    home_page = {"page_type": "home", "url": SHOP_URL, "html": menu_html(*NAMES)}
    data_dir = write_shop_with_large_pages(
        tmp_path,
        [
            home_page,
            *(listing(f"/{name}", menu=menu_html(f"quiet-{name}")) for name in NAMES),
        ],
    )
    expected = [(name, 1) for name in NAMES] + [(f"quiet-{name}", 2) for name in NAMES]
    assert (
        collect_tuples(
            crawl.crawl_category_tree(spark, data_dir, max_level=2), "slug", "level"
        )
        == expected
    )
