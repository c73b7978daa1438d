"""Tests for physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest

from shopsift.operators import merge
from shopsift.operators.groups import lookup
from shopsift.plans.catalog import init_catalog, merge_records, prepare_merge
from shopsift.queries import get_named_queries
from shopsift.sources.schemas import CATALOG_TABLES
from shopsift.sources.tables import read_table
from tests.helpers import SHOP_URL, settings, table, collect_tuples, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan, operator):
    return re.findall(rf"^\(\d+\) {operator}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


@pytest.mark.parametrize(
    "name",
    "product_spec_rows product_codes category_links product_links match_selectors change_detect".split(),
)
def test_page_queries_push_down_filters_parse_once_and_never_shuffle_html(
    spark, large_tables, plan_of, name
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        plan = plan_of(get_named_queries()[name](spark, large_tables))
    (scan,) = (node for node in steps(plan, "Scan") if "html:string" in node)
    assert re.search(r"PushedFilters: .*page_type", scan) and "session_id" not in scan
    assert len(steps(plan, "ArrowEvalPython")) == 1
    assert not any(re.search(r"\bhtml#", node) for node in steps(plan, "Exchange"))


def test_lookup_uses_skew_join_between_aggregations(spark, plan_of):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    small_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, small_data_conf):
        joined_df = (
            lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
            .groupBy("key")
            .max("value", "count")
        )
        assert len(joined_df.collect()) == 1000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("chosen, expected", [(None, "true"), ("false", "false")])
def test_skew_join_optimization_is_forced_unless_explicitly_configured(
    spark, small_tables, chosen, expected
):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    if chosen:
        session.conf.set(conf_key, chosen)
    read_table(session, small_tables, "sites")
    assert session.conf.get(conf_key) == expected


@pytest.mark.parametrize(
    "ids, passing",
    [
        ([], []),
        ([-(2**63), 2**63 - 1], [-(2**63), 2**63 - 1]),
        ([9, 1, 3], [1, 2, 3, 9]),
        ([1, 2, 3, 4], [-(2**63), *range(10), 2**63 - 1]),
    ],
)
def test_id_ranges_cover_all_products_and_exclude_largest_gaps(
    spark, monkeypatch, ids, passing
):
    monkeypatch.setattr(merge, "ID_RANGES", 2)
    monkeypatch.setattr(merge, "MAX_FILTERED_IDS", 3)
    child_df = table(
        spark,
        "price_history",
        *({"product_id": i} for i in (-(2**63), *range(10), 2**63 - 1)),
    )
    id_filter = merge.build_product_id_filter(
        table(spark, "products", *({"id": i} for i in ids))
    )
    assert [
        i for (i,) in collect_tuples(child_df.filter(id_filter), "product_id")
    ] == passing


def test_small_merge_batch_prunes_child_table_scan(spark, tmp_path):
    def make_scraped_df(*product_numbers):
        specifications = [{"spec_key": "Weight", "spec_value": "1 kg"}]
        rows = (
            {"url": f"{SHOP_URL}/goods/{i}", "specifications": specifications}
            for i in product_numbers
        )
        return table(spark, "scraped_products", *rows)

    def collect_with_scanned_row_count(prepared_merge):
        replaced_df = prepared_merge.replaced["specifications"]
        rows = sorted(replaced_df.collect())
        scans = replaced_df._jdf.queryExecution().executedPlan().collectLeaves()
        return rows, sum(
            scans.apply(i).metrics().apply("numOutputRows").value()
            for i in range(scans.size())
        )

    specs = [{"product_id": i % 2000 + 1, "spec_key": str(i)} for i in range(20_000)]
    tables = {
        **dict.fromkeys(CATALOG_TABLES, ()),
        "products": [{}] * 2000,
        "product_specs": specs,
    }
    with settings(
        spark,
        {"parquet.page.row.count.limit": "100", "spark.sql.adaptive.enabled": "false"},
    ):
        catalog = init_catalog(
            spark, str(tmp_path / "catalog"), write_tables(tmp_path / "given", **tables)
        )
        merge_records(catalog, make_scraped_df(5))
        prepared_merge = prepare_merge(
            catalog, merge.reduce_to_updates(make_scraped_df(5, 700, 1999, 5000))
        )
        (expected, full_scan_rows), (actual, pruned_scan_rows) = map(
            collect_with_scanned_row_count, (prepared_merge, prepared_merge.pruned())
        )
    assert actual == expected and len(actual) == 21
    assert full_scan_rows > 20_000 and pruned_scan_rows < 1000
