"""Tests for sketch error bounds and model accuracy on held-out rows."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import pytest

from shopsift.models import examples
from shopsift.operators import sketches
from shopsift.plans.training import ACCURACY_TABLE, train_classifier, train_price_model
from shopsift.queries import logs, models, urls
from shopsift.sources.scratch import write_and_read_back
from shopsift.sources.store import Store
from tests.bruteforce import group_by
from tests.bruteforce.urls import split
from tests.helpers import collect_dicts, load, table, collect_tuples


def test_approx_distinct_url_counts_are_within_five_percent(spark, data_dir):
    urls_by_period = defaultdict(set)
    for row in load(data_dir, "crawl_logs"):
        for period in ("%Y-%m-%d", "%Y-%m", "all") if row["crawled_at"] else ():
            urls_by_period[row["crawled_at"].strftime(period)].add(row["url"])
    expected = {
        period: pytest.approx(len(seen), rel=0.05, abs=2)
        for period, seen in urls_by_period.items()
    }
    assert dict(collect_tuples(logs.approx_distinct_urls(spark, data_dir))) == expected


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    log_rows = [
        dict(row, host=split(row["url"]).host) for row in load(data_dir, "crawl_logs")
    ]
    rows_by_host = group_by(
        (row for row in log_rows if row["response_time"] is not None), "host"
    )
    estimates = collect_dicts(logs.approx_latency_quantiles(spark, data_dir))
    assert {row["host"]: row["samples"] for row in estimates} == {
        host: len(rows) for host, rows in rows_by_host.items()
    }
    for row in estimates:
        latencies = sorted(
            sample["response_time"] for sample in rows_by_host[row["host"]]
        )
        for percentile in (50, 95, 99):
            min_rank = max((percentile - 1) * len(latencies) // 100, 1)
            max_rank = math.ceil((percentile + 1) * len(latencies) / 100)
            assert (
                latencies[min_rank - 1]
                <= row[f"p{percentile}"]
                <= latencies[max_rank - 1]
            )


def test_url_bloom_filter_has_no_false_negatives(spark, data_dir):
    known_urls, requested_urls = (
        {row["url"] for row in load(data_dir, name)}
        for name in ("products", "crawl_logs")
    )
    results = collect_tuples(urls.approx_visited_filter(spark, data_dir))
    positives = {url for url, maybe_known in results if maybe_known}
    assert [url for url, _ in results] == sorted(
        requested_urls
    ) and known_urls & requested_urls <= positives
    assert len(positives - known_urls) <= 0.02 * len(requested_urls - known_urls)


def test_large_bloom_filter_has_bounded_size_and_false_positive_rate(spark, tmp_path):
    url_count = 3_000_000
    known_df = spark.range(url_count).selectExpr(
        "concat('https://shop.example/', id) AS url"
    )
    bloom_filter = write_and_read_back(
        sketches.build_url_bloom_filter(known_df), str(tmp_path / "filter")
    )
    assert (
        sum(part.stat().st_size for part in (tmp_path / "filter").iterdir())
        <= 4 * url_count + 10**6
    )
    unknown_df = spark.range(50_000).selectExpr(
        "concat('https://other.example/', id) AS url"
    )
    assert (
        sketches.probe_url_bloom_filter(unknown_df, bloom_filter)
        .filter("maybe_known")
        .count()
        <= 0.02 * 50_000
    )


def accuracy(rows):
    return statistics.mean(row["label"] == row["predicted"] for row in rows)


def test_department_accuracy_on_held_out_products(spark, large_tables):
    folds = group_by(
        collect_dicts(models.predict_department(spark, large_tables)), "fold"
    )
    assert accuracy(folds["test"]) >= 0.8 and all(
        row["id"] % 5 == 0 for row in folds["test"]
    )
    assert {row["predicted"] for row in folds["unlabelled"]} <= {
        row["label"] for row in folds["train"]
    }


def test_page_type_accuracy_on_held_out_shops(spark, large_tables):
    test_rows = collect_dicts(
        models.predict_page_type(spark, large_tables).filter("fold = 'test'")
    )
    assert (
        accuracy(test_rows) >= 0.9
        and min(map(accuracy, group_by(test_rows, "label").values())) >= 0.7
    )


def test_price_model_halves_median_baseline_error(spark, large_tables):
    folds = group_by(collect_dicts(models.estimate_price(spark, large_tables)), "fold")
    median_price = statistics.median(row["price_regular"] for row in folds["train"])
    model_error = statistics.median(
        abs(math.log(row["estimate"] / row["price_regular"])) for row in folds["test"]
    )
    baseline_error = statistics.median(
        abs(math.log(median_price / row["price_regular"])) for row in folds["test"]
    )
    assert model_error <= baseline_error / 2


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path):
    products_df = table(
        spark,
        "products",
        {"id": 1, "name": "Fan", "category_path": "Air > Fans", "price_regular": 10.0},
        {"id": -5, "name": "Lamp", "category_path": "Light", "price_regular": 1e300},
        {"id": 7, "name": "", "category_path": "", "price_regular": -1.0},
    )
    predictions_df = train_classifier(
        examples.build_department_examples(products_df), str(tmp_path / "departments")
    )
    assert collect_tuples(predictions_df, "fold", "predicted") == [
        ("test", "Air"),
        ("train", "Air"),
        ("unlabelled", "Air"),
    ]
    price_examples_df = examples.build_price_examples(
        products_df, table(spark, "product_specs")
    )
    estimates_df = train_price_model(price_examples_df, str(tmp_path / "prices"))
    assert [row["estimate"] for row in collect_dicts(estimates_df)] == pytest.approx(
        [10, 10, 10]
    )


def test_per_label_accuracy_is_saved_with_model(spark, tmp_path):
    label_expr = "string(id % 60)"
    columns = [
        f"{label_expr} AS label",
        "if(id < 300, 'train', 'test') AS fold",
        f"array({label_expr}) AS features",
    ]
    train_classifier(spark.range(360).selectExpr("id", *columns), str(tmp_path))
    assert (
        Store(spark, str(tmp_path))
        .read(ACCURACY_TABLE)
        .filter("label IS NOT NULL")
        .count()
        == 60
    )
