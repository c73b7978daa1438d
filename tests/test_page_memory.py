"""Tests that the parser never copies a whole batch when large Arrow batches are configured. All pages are synthetic."""

from __future__ import annotations

import tracemalloc
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopsift.operators import page
from shopsift.queries import crawl, products
from tests.helpers import SHOP_URL, settings, collect_tuples, write_tables
from tests.shop import listing, menu_html, product

MAX_BYTES = 24 << 20
NAMES = [f"fan{i}" for i in range(100, 260)]


@contextmanager
def large_batches_left_uncopied(spark):
    """Send all pages in one batch larger than ``MAX_BYTES``, and fail if peak parser allocation exceeds that limit."""
    original_arrow_udf = arrow_udf
    large_batch_count = spark.sparkContext.accumulator(0)
    copied_batch_count = spark.sparkContext.accumulator(0)

    def make_traced_udf(func, return_type):
        def wrapper(batch):
            tracemalloc.start()
            try:
                return func(batch)
            finally:
                large_batch_count.add(batch.nbytes > MAX_BYTES)
                copied_batch_count.add(tracemalloc.get_traced_memory()[1] > MAX_BYTES)
                tracemalloc.stop()

        return original_arrow_udf(wrapper, return_type)

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "256m"}
    ):
        patch.setattr(F, "arrow_udf", make_traced_udf)
        patch.setattr(page, "spread", lambda df: df.coalesce(1))
        yield
    assert large_batch_count.value > 0
    assert copied_batch_count.value == 0


def write_shop_with_large_pages(output_dir, pages, categories=()):
    padded_pages = [
        {**row, "html": row["html"] and f"{row['html']}<!--{'x' * 250_000}-->"}
        for row in pages
    ]
    return write_tables(
        output_dir,
        fetched_pages=padded_pages,
        sites=[{}],
        robots_files=[],
        categories=categories,
    )


def test_product_queue_does_not_copy_large_batch_of_mixed_page_types(spark, tmp_path):
    pages = [
        *map(product, NAMES[:80]),
        listing("/fans", *NAMES),
        *map(product, NAMES[80:]),
    ]
    data_dir = write_shop_with_large_pages(
        tmp_path, pages, [{"url": f"{SHOP_URL}/fans", "is_active": True}]
    )
    expected = [
        (f"{SHOP_URL}/goods/{name}", i, "parsed") for i, name in enumerate(NAMES, 1)
    ]
    with large_batches_left_uncopied(spark):
        assert (
            collect_tuples(
                crawl.product_queue(spark, data_dir), "url", "queue_no", "outcome"
            )
            == expected
        )


def test_discount_audit_does_not_copy_large_batch_with_duplicate_and_missing_html(
    spark, tmp_path
):
    def make_product_html(price):
        return f"<h1>The fan</h1><b class=price>{price}</b><s class=price-old>{2 * price}</s><i class=percent>50%</i>"

    prices = {name: 100 + i if i % 4 else 50 for i, name in enumerate(NAMES)}
    pages = [
        product(name, html=make_product_html(price)) for name, price in prices.items()
    ]
    data_dir = write_shop_with_large_pages(
        tmp_path, [product("lost", html=None), *pages, product("blank", html="")]
    )
    expected = [
        (f"{SHOP_URL}/goods/{name}", 50, 2 * price, price, 50, "fair")
        for name, price in prices.items()
    ]
    with large_batches_left_uncopied(spark):
        assert collect_tuples(products.discount_audit(spark, data_dir)) == expected


def test_category_crawl_does_not_copy_large_batch(spark, tmp_path):
    home_page = {"page_type": "home", "url": SHOP_URL, "html": menu_html(*NAMES)}
    data_dir = write_shop_with_large_pages(
        tmp_path,
        [
            home_page,
            *(listing(f"/{name}", menu=menu_html(f"quiet-{name}")) for name in NAMES),
        ],
    )
    expected = [(name.title(), 1) for name in NAMES] + [
        (f"Quiet-{name.title()}", 2) for name in NAMES
    ]
    with large_batches_left_uncopied(spark):
        assert (
            collect_tuples(
                crawl.crawl_category_tree(spark, data_dir, max_level=2), "name", "level"
            )
            == expected
        )
