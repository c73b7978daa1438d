"""Tests for catalog initialization, batch ingestion, upserts and purging."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shopsift.operators import constraints, groups, ids
from shopsift.plans import catalog as jobs
from shopsift.plans import intake
from shopsift.plans.crawl import QUEUE
from shopsift.sources.schemas import CATALOG_TABLES
from shopsift.sources.store import Append, Replace, Store
from shopsift.sources.tables import SchemaMismatch
from shopsift.streaming.catalog import FIELD_TIMESTAMPS
from tests.helpers import (
    arrow_table,
    at,
    make_catalog,
    collect_catalog_tables,
    table,
    collect_tuples,
    write_tables,
)


def make_spec(key, value):
    return {"spec_key": key, "spec_value": value}


def test_reset_clears_only_catalog_tables_and_progress_state(spark, tmp_path):
    catalog = make_catalog(spark, tmp_path, products=[{}])
    replace_op = Replace(table(spark, "fetched_pages", {}))
    catalog.commit(
        {intake.PAGES: replace_op, QUEUE: replace_op, FIELD_TIMESTAMPS: replace_op},
        {"crawl": {}, "stream_host_alerts": {}},
    )
    assert jobs.init_catalog(spark, catalog.location).version == catalog.version

    reset_catalog = jobs.init_catalog(spark, catalog.location, reset=True)
    assert (
        reset_catalog.read("products").isEmpty()
        and reset_catalog.read(intake.PAGES).count() == 1
    )
    assert (
        "crawl_logs" in reset_catalog
        and QUEUE not in reset_catalog
        and FIELD_TIMESTAMPS not in reset_catalog
    )
    assert list(reset_catalog.notes) == ["stream_host_alerts"]


def test_merge_keeps_existing_values_for_null_fields_and_is_idempotent(spark, tmp_path):
    catalog = make_catalog(
        spark,
        tmp_path,
        products=[
            {
                "url": "/old",
                "brand": "Acme",
                "price_promo": 8.0,
                "first_seen_at": at(days=-9),
            },
            {"url": "/kept"},
        ],
        product_specs=[
            make_spec("Size", "S"),
            {"product_id": 2, **make_spec("Size", "M")},
        ],
        product_images=[{"image_url": "old.png"}],
    )
    specs = [
        None,
        make_spec(None, "x"),
        make_spec("Size", "L"),
        make_spec("size", None),
        make_spec("Size", "XL"),
    ]
    records_df = table(
        spark,
        "scraped_products",
        {"url": "/old", "brand": "", "crawled_at": at(2), "images": []},
        {
            "url": "/old",
            "brand": "Earlier",
            "crawled_at": at(1),
            "specifications": specs,
        },
        {"url": "/new", "crawled_at": at(3), "images": [{"image_url": "new.png"}]},
    )
    assert jobs.merge_records(catalog, records_df.union(records_df)).counts == {
        "inserted": 1,
        "updated": 1,
    }
    assert collect_tuples(
        catalog.read("products"),
        "url",
        "brand",
        "price_promo",
        "review_count",
        "first_seen_at",
    ) == [
        ("/kept", None, None, None, None),
        ("/new", None, None, 0, at(3)),
        ("/old", "", 8, None, at(days=-9)),
    ]
    assert collect_tuples(
        catalog.read("product_specs"),
        "product_id",
        "spec_key",
        "spec_value",
        "position",
    ) == [
        (1, "Size", "L", 2),
        (1, "size", None, 3),
        (2, "Size", "M", None),
    ]
    assert collect_tuples(catalog.read("product_images"), "image_url") == [("new.png",)]

    snapshot = collect_catalog_tables(catalog)
    jobs.merge_records(catalog, records_df)
    assert collect_catalog_tables(catalog) == snapshot


@pytest.mark.parametrize("greatest_id", [3000, 2**63 - 1])
def test_new_ids_are_unique_and_skip_orphaned_foreign_keys(
    spark, tmp_path, greatest_id
):
    orphans = [
        {"product_id": product_id} for product_id in [*range(2, 3000), greatest_id]
    ]
    catalog = make_catalog(
        spark,
        tmp_path,
        products=[{}],
        price_history=orphans,
        product_specs=[make_spec("Size", "S")],
    )
    records = [
        {"specifications": [make_spec(f"key {key}", "") for key in range(i % 5)]}
        for i in range(3, 400)
    ]
    jobs.merge_records(catalog, table(spark, "scraped_products", *records))
    for table_name, expected_count in {"products": 397, "product_specs": 797}.items():
        assert (
            len(set(collect_tuples(catalog.read(table_name), "id")))
            == catalog.read(table_name).count()
            == expected_count
        )
    assert catalog.read("products").filter("id BETWEEN 2 AND 2999").isEmpty()


def test_rescans_for_free_ids_only_after_another_job_modifies_tables(
    spark, tmp_path, monkeypatch
):
    def insert_product(url):
        jobs.merge_records(catalog, table(spark, "scraped_products", {"url": url}))
        return dict(collect_tuples(catalog.read("products"), "url", "id"))[url]

    catalog = make_catalog(spark, tmp_path, products=[{}])
    first_id = insert_product("/a")
    with monkeypatch.context() as patch:
        patch.setattr(ids, "_landmarks", None)
        assert 1 < first_id < insert_product("/b") < 10**6
    catalog.commit(
        {"price_history": Append(table(spark, "price_history", {"product_id": 10**6}))}
    )
    assert insert_product("/c") > 10**6


def test_page_bodies_are_written_in_one_pass(spark, tmp_path, monkeypatch):
    original_write, physical_plans = Store._write, []

    def write_spy(store, table_name, df, *args):
        physical_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(store, table_name, df, *args)

    monkeypatch.setattr(Store, "_write", write_spy)
    input_dir = write_tables(
        tmp_path / "delivery", fetched_pages=[{"html": "<p>"}, {"html": ""}]
    )
    intake.ingest_pages(Store(spark, str(tmp_path / "store")), input_dir)
    assert (
        sum(
            "FileScan" in line and "html#" in line
            for line in "".join(physical_plans).splitlines()
        )
        == 1
    )


def test_maintenance_jobs_are_idempotent(spark, tmp_path):
    catalog = make_catalog(
        spark,
        tmp_path,
        categories=[{"name": "Air"}, {"name": "Fans", "parent_id": 1}],
        products=[{"url": "/gone"}, {"url": "/back", "category_id": 2}],
        product_specs=[
            make_spec("Size", "S"),
            {"product_id": 7, **make_spec("Orphan", "")},
        ],
    )
    statuses = [("/gone", 200), ("/gone", 410), ("/back", 404), ("/back", None)]
    logs_df = table(
        spark,
        "crawl_logs",
        *({"url": url, "status_code": status} for url, status in statuses),
    )
    records_df = table(
        spark,
        "scraped_products",
        {"url": "/back", "price_regular": 5.0},
        {"url": "/back"},
    )
    for expected_count in (1, 0):
        assert jobs.purge_gone_products(catalog, logs_df) == expected_count
        assert jobs.record_prices(catalog, records_df) == expected_count
        assert jobs.fill_category_paths(catalog) == expected_count
    assert collect_tuples(catalog.read("products"), "url", "category_path") == [
        ("/back", "Air > Fans")
    ]
    assert collect_tuples(catalog.read("product_specs"), "spec_key") == [("Orphan",)]
    assert collect_tuples(
        catalog.read("price_history"), "product_id", "price_regular", "recorded_at"
    ) == [(2, 5, at())]


@pytest.mark.parametrize("broadcast_rows", [groups.MAX_BROADCAST_ROWS, 0])
def test_ingest_deduplicates_pages_within_and_across_batches(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", broadcast_rows)
    valid_page = {"fetch_id": 1, "html": "<p>\r\n"}
    first_batch = [
        valid_page,
        {"html": "\xa0"},
        {"html": "{}"},
        {"html": "<p>", "url": "x" * 501},
        valid_page,
    ]
    store = Store(spark, str(tmp_path / "store"))
    for i, batch in enumerate(
        [first_batch, [*first_batch, {"html": "<b>"}], first_batch]
    ):
        intake.ingest_pages(
            store, write_tables(tmp_path / f"delivery{i}", fetched_pages=batch)
        )
    assert collect_tuples(store.read(intake.PAGES), "fetch_id", "html", "copies") == [
        (1, "<p>\r\n", 2),
        (6, "<b>", 1),
    ]
    rejected_rows = collect_tuples(
        store.read(intake.REFUSED_PAGES), "fetch_id", "verdict"
    )
    assert rejected_rows == [(2, "empty"), (3, "not_html"), (4, "long_url")]


def test_validation_preserves_valid_records_and_rejects_invalid_ones(spark, tmp_path):
    valid_record = {"name": "🙂" * 500, "specifications": [make_spec("a", None)]}
    invalid_record = {"brand": "x" * 101, "images": [None]}
    store = Store(spark, str(tmp_path / "store"))
    intake.validate_records(
        store,
        write_tables(
            tmp_path / "delivery", scraped_products=[valid_record, invalid_record]
        ),
    )
    assert collect_tuples(store.read(intake.RECORDS)) == collect_tuples(
        table(spark, "scraped_products", valid_record)
    )
    assert collect_tuples(store.read(intake.REFUSED_RECORDS), "problems") == [
        (["long_brand", "null_image_url"],)
    ]


def test_rejects_batches_that_violate_schema(spark, tmp_path):
    pages = arrow_table("fetched_pages", {"html": "<p>"})
    store = Store(spark, str(tmp_path / "store"))
    invalid_batches = {
        "html is missing": pages.drop_columns("html"),
        "site_id is string": pages.set_column(1, "site_id", [["1"]]),
        "extra is bigint": pages.append_column("extra", [[1]]),
        "site_id is null": pages.set_column(1, "site_id", pa.nulls(1, pa.int64())),
    }
    for i, (expected_error, batch) in enumerate(invalid_batches.items()):
        pq.write_table(batch, tmp_path / f"{i}.parquet")
        with pytest.raises((SchemaMismatch, PySparkException), match=expected_error):
            intake.ingest_pages(store, str(tmp_path / f"{i}.parquet"))
    assert Store(spark, store.location).version == 0


def test_quarantines_pages_without_a_product(spark, tmp_path):
    pages_df = table(
        spark, "fetched_pages", {"html": "<h1>Desk fan</h1>"}, {"url": "/blank"}
    )
    assert collect_tuples(
        intake.parse_products(pages_df.union(pages_df), str(tmp_path / "aside")), "name"
    ) == [("Desk fan",)]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "aside")), "url", "reason"
    ) == [("/blank", "unparsed")]


def test_reports_foreign_key_not_null_and_unique_violations(spark):
    tables = {table_name: table(spark, table_name) for table_name in CATALOG_TABLES}
    tables["products"] = table(
        spark, "products", {"url": "/a", "name": None}, {"url": "/a", "category_id": 3}
    )
    assert collect_tuples(
        constraints.build_constraint_report(tables).filter("violations > 0")
    ) == [
        ("products", "category_id", "reference", 1),
        ("products", "name", "required", 1),
        ("products", "url", "unique", 2),
    ]
