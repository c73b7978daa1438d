"""Test streaming queries restarted between batches, with late and duplicate rows."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from shopsift.sources.store import Store
from shopsift.sources.tables import stream_table
from shopsift.streaming import bodies, catalog, logs, prices
from tests.helpers import (
    SHOP_URL,
    at,
    make_catalog,
    table,
    collect_tuples,
    write_tables,
)
from tests.shop import product


class FileStreamHarness:
    def __init__(self, spark, folder, name):
        self.spark = spark
        self.folder = folder / name
        self.name = name
        self.folder.mkdir()

    def after(self, *rows):
        """Write the rows to a new input file and return a streaming DataFrame over the source folder."""
        write_tables(
            self.folder / str(len(list(self.folder.iterdir()))), **{self.name: rows}
        )
        return stream_table(self.spark, str(self.folder), self.name)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def log(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path, "crawl_logs")


def make_log_row(log_id, offset_seconds=0.0, status=200, **columns):
    return {
        "id": log_id,
        "url": SHOP_URL,
        "crawled_at": at(offset_seconds),
        "status_code": status,
        **columns,
    }


def test_deduplicates_urls_per_session(spark, log, location):
    for batch in (
        [make_log_row(1), make_log_row(1)],
        [make_log_row(2, 10**7), make_log_row(3, session_id="s2", crawled_at=None)],
    ):
        logs.pass_on_new_urls(log.after(*batch), location).awaitTermination()
    assert collect_tuples(spark.read.parquet(location)) == [
        ("s1", SHOP_URL, 1),
        ("s2", SHOP_URL, 3),
    ]


@pytest.mark.parametrize(
    "start",
    [
        logs.pass_on_new_urls,
        logs.keep_hourly_figures,
        logs.keep_error_alerts,
        logs.keep_crawl_bursts,
    ],
)
def test_uses_rocksdb_state_store_even_with_default_session(
    spark, tmp_path, location, start
):
    default_session = spark.newSession()
    default_session.conf.set(logs.HOT_IDS_SETTING, "true")
    query = start(
        FileStreamHarness(default_session, tmp_path, "crawl_logs").after(
            make_log_row(1), make_log_row(1)
        ),
        location,
    )
    query.awaitTermination()
    assert {
        "rocksdb" in str(operator.customMetrics)
        for operator in query.lastProgress.stateOperators
    } == {True}


@pytest.mark.parametrize(
    "lateness, first_hour", [(None, (2, 1, 2.0)), (timedelta(hours=1), (1, 0, 1.0))]
)
def test_hourly_metrics_include_late_rows_unless_lateness_is_set(
    spark, log, location, lateness, first_hour
):
    early_row = make_log_row(1, response_time=1.0)
    next_day_row = make_log_row(2, 86400)
    for batch in (
        [early_row, next_day_row],
        [early_row, next_day_row, make_log_row(3, 3599.9, None, response_time=3.0)],
    ):
        logs.keep_hourly_figures(
            log.after(*batch), location, lateness=lateness
        ).awaitTermination()
    metrics_df = Store(spark, location).read(logs.HOURLY_METRICS)
    assert collect_tuples(
        metrics_df, "window_start", "requests", "failures", "mean_response"
    ) == [
        (at(), *first_hour),
        (at(days=1), 1, 0, None),
    ]


def test_late_successful_requests_retract_alert(spark, log, location):
    def ingest_and_get_alerts(*rows):
        logs.keep_error_alerts(log.after(*rows), location).awaitTermination()
        return collect_tuples(
            Store(spark, location).read(logs.ALERTS),
            "window_start",
            "requests",
            "failures",
        )

    failures = [
        make_log_row(log_id, status=status)
        for log_id, status in enumerate([None, 429, 500, 503, 600, 404])
    ]
    assert ingest_and_get_alerts(*failures) == [(at(-300), 6, 5), (at(), 6, 5)]
    assert ingest_and_get_alerts(
        *(make_log_row(log_id, 300) for log_id in range(10, 30))
    ) == [(at(-300), 6, 5)]


def test_late_row_merges_two_bursts(spark, log, location):
    def ingest_and_get_bursts(*rows):
        logs.keep_crawl_bursts(log.after(*rows), location).awaitTermination()
        return collect_tuples(
            Store(spark, location).read(logs.BURSTS),
            "started_at",
            "ended_at",
            "requests",
        )

    assert (
        len(
            ingest_and_get_bursts(
                make_log_row(1, 10), make_log_row(2, 3610), make_log_row(3, 5410.5)
            )
        )
        == 3
    )
    assert ingest_and_get_bursts(make_log_row(4, 1810)) == [
        (at(10), at(3610), 3),
        (at(5410.5), at(5410.5), 1),
    ]


def test_late_record_corrects_price_changes(spark, tmp_path, location):
    source = FileStreamHarness(spark, tmp_path, "scraped_products")
    products_df = table(spark, "products", {"url": SHOP_URL, "price_regular": 10.0})

    def ingest_and_get_changes(observations):
        rows = [
            {
                "record_id": record_id,
                "url": SHOP_URL,
                "crawled_at": at(record_id),
                "price_regular": price,
            }
            for record_id, price in observations
        ]
        prices.start_price_changes_stream(
            source.after(*rows), products_df, location
        ).awaitTermination()
        return collect_tuples(
            Store(spark, location).read(prices.PRICE_CHANGES),
            "record_id",
            "old_regular",
            "price_regular",
        )

    assert ingest_and_get_changes([(1, 10.0), (3, 8.0), (5, 8.0)]) == [(3, 10, 8)]
    products_df = table(spark, "products", {"url": SHOP_URL, "price_regular": 8.0})
    assert ingest_and_get_changes([(2, 8.0), (3, 8.0), (4, None)]) == [
        (2, 10, 8),
        (4, 8, None),
        (5, None, 8),
    ]


def test_late_body_removes_request_from_missing_bodies(spark, tmp_path, log, location):
    page_source = FileStreamHarness(spark, tmp_path, "fetched_pages")

    def ingest_and_get_missing_bodies(requests, fetches):
        pages_df = page_source.after(
            *(
                {"url": SHOP_URL, "fetched_at": at(seconds), "html": html}
                for seconds, html in fetches
            )
        )
        bodies.start_missing_bodies_stream(
            log.after(*requests), pages_df, location
        ).awaitTermination()
        return collect_tuples(
            Store(spark, location).read(bodies.MISSING_BODIES), "id", "reason"
        )

    requests = [
        make_log_row(1),
        make_log_row(2, 1000),
        make_log_row(3, 2000),
        make_log_row(4, 3000, status=404),
    ]
    fetches = [(60, ""), (939.9, "<p>"), (4000, "<p>")]
    assert ingest_and_get_missing_bodies(requests, fetches) == [
        (1, "empty"),
        (2, "lost"),
        (3, "lost"),
    ]
    assert ingest_and_get_missing_bodies(
        [*requests, make_log_row(5, 4060)], [(-60, "<p>"), (1000, None)]
    ) == [(2, "empty"), (3, "lost")]


def test_late_pages_fill_nulls_without_overwriting_even_after_crash(
    spark, tmp_path, monkeypatch
):
    def commit_then_fail(*args, original_commit=Store.commit, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("made to fail")

    location = make_catalog(spark, tmp_path).location
    source = FileStreamHarness(spark, tmp_path, "fetched_pages")
    newer_page = product("a", 20, fetch_id=1, fetched_at=at(9))
    empty_page = product("b", html=None, fetch_id=2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(Store, "commit", commit_then_fail)
        catalog.start_catalog_stream(
            source.after(newer_page, empty_page), location
        ).awaitTermination()
    version_at_crash = Store(spark, location).version

    older_page = product("a", 10, fetch_id=3, fetched_at=at(1))
    older_page["html"] += "<b class=brand>Acme</b><b class=price-sale>7</b>"
    catalog.start_catalog_stream(
        source.after(older_page, empty_page), location
    ).awaitTermination()
    store = Store(spark, location)
    assert store.version == version_at_crash + 1
    merged_rows = collect_tuples(
        store.read("products"),
        "price_regular",
        "brand",
        "price_promo",
        "first_seen_at",
        "last_seen_at",
    )
    assert merged_rows == [(20, "", 7, at(1), at(9))]
    assert collect_tuples(store.read("product_specs"), "spec_value") == [("20",)]
    assert collect_tuples(store.read(catalog.PAGE_ERRORS), "url") == [
        (empty_page["url"],)
    ]
