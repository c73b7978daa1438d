"""Tests for reading and writing selector configurations. The saved pages are synthetic."""

from __future__ import annotations

import statistics

import pytest
import yaml

from shopsift.operators import discovery, products
from shopsift.operators import rules as rule_operators
from shopsift.plans import selectors
from shopsift.queries import pages as queries
from shopsift.sources.selector_config import (
    BUILT_IN_SELECTORS,
    load_selectors,
    parse_selectors,
    load_standard_selectors,
)
from shopsift.sources.tables import read_tables
from shopsift.sources.text_files import read_saved_pages
from tests.bruteforce import first, latest_by_key
from tests.bruteforce.dom import document
from tests.bruteforce.pages import load_fetched_pages
from tests.helpers import load, table, collect_tuples, write_tables


def test_config_file_overrides_only_specified_fields(spark, tmp_path):
    assert load_selectors(spark, str(tmp_path / "selectors.yaml")) == BUILT_IN_SELECTORS
    (tmp_path / "selectors.yaml").write_text("product_detail:\n  name: [h2, h1]")
    config = load_selectors(spark, str(tmp_path / "selectors.yaml"))
    defaults = load_standard_selectors()
    assert config == {
        **defaults,
        "product": {**defaults["product"], "name": ["h2", "h1"]},
    }


@pytest.mark.parametrize(
    "text",
    ["[", "- a", "product: h1", "product: {name: h1}", "product: {name: ['#id']}"],
)
def test_invalid_configs_are_rejected(text):
    with pytest.raises(ValueError):
        parse_selectors(text)


def test_rule_sets_are_published_in_priority_order(spark, tmp_path, caplog):
    selector_priorities = [("h3", None), ("h2", 2), ("h1", 1), ("h2", 3), ("a > b", 0)]
    rules = [
        {"selector": selector, "priority": priority}
        for selector, priority in selector_priorities
    ]
    output_dir = tmp_path / "rules"
    unsafe_name_rule = {
        "rule_set": "../up",
        "field_name": "next\x85line",
        "selector": "b",
    }
    selectors.publish_rules(
        table(spark, "selector_rules", *rules, unsafe_name_rule), str(output_dir)
    )
    assert yaml.safe_load((output_dir / "current.yaml").read_text()) == {
        "product": {"heading": ["h1", "h2", "h3"]}
    }
    assert len(list(output_dir.glob("*.yaml"))) == 2 and "'a > b'" in caplog.text


def test_generates_config_from_saved_pages(spark, tmp_path):
    saved_files = {
        "index.html": "<!-- <p class=list-cates> -->",
        "đèn 100%.html": "<p class=breadcrumb>\r\n",
        "a/b/index.html": "<h1>No price</h1>",
        "notes.txt": "<p class=listproduct>",
    }
    (tmp_path / "my pages/a/b").mkdir(parents=True)
    for name, html in saved_files.items():
        (tmp_path / "my pages" / name).write_bytes(html.encode())
    pages_df = read_saved_pages(spark, str(tmp_path / "my pages"), site_id=7)
    assert collect_tuples(pages_df, "page_type", "file_name", "html") == [
        (page_type, *file)
        for page_type, file in zip(["home", "listing", "product"], saved_files.items())
    ]
    selectors.analyze_saved_pages(pages_df, str(tmp_path / "out"))
    assert parse_selectors((tmp_path / "out/7/selectors.yaml").read_text()) == {
        "home": {
            "navigation_menu": load_standard_selectors()["home"]["navigation_menu"]
        },
        "listing": {"breadcrumb": load_standard_selectors()["listing"]["breadcrumb"]},
    }


def test_reads_saved_pages_that_spark_treats_as_hidden_files(spark, tmp_path):
    names = [".hidden.html", "_next/p.html", "_sale.html", "index.html"]
    for directory in ("3/_next", "3/empty.html"):
        (tmp_path / directory).mkdir(parents=True)
    for name in names:
        (tmp_path / "3" / name).write_text(name)
    assert collect_tuples(
        read_saved_pages(spark, str(tmp_path)), "site_id", "file_name", "html"
    ) == [(3, n, n) for n in names]


def test_rules_over_limit_can_be_loaded_and_applied_per_rule_set(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(rule_operators, "MAX_RULES", 1)
    rules = [
        {"rule_set": "one", "selector": "h1"},
        {"rule_set": "two", "selector": "h2"},
    ]
    data_dir = write_tables(
        tmp_path, selector_rules=rules, fetched_pages=[{"html": "<h1>A</h1><h2>B</h2>"}]
    )
    with pytest.raises(ValueError, match="rule_set"):
        queries.match_selectors(spark, data_dir)
    assert collect_tuples(
        queries.match_selectors(spark, data_dir, rule_set="two"), "text"
    ) == [("B",)]
    assert queries.load_selector_rules(spark, data_dir).count() == 2


def test_induces_one_selector_per_layout_despite_many_child_elements(spark):
    bodies = [
        f"<div class=design{i % 5}>{'<i></i>' * 50}Fan {i}</div>" for i in range(10)
    ]
    pages_df = table(
        spark,
        "fetched_pages",
        *({"html": f"<div>Welcome</div>{body}"} for body in bodies),
    )
    induced_df = discovery.induce_selectors(
        pages_df, table(spark, "products", *({"name": f"Fan {i}"} for i in range(10)))
    )
    assert collect_tuples(induced_df, "place", "selector") == [
        (i + 1, f"div.design{i}") for i in range(5)
    ]


def test_induced_selectors_extract_unseen_product(spark, tmp_path):
    product_rows = [
        {"name": f"Desk fan {i}", "brand": f"Maker{i}", "price_regular": 1000.0 * i}
        for i in range(1, 7)
    ]
    html_template = """<h1>Welcome</h1><p class=row>Free delivery over 500</p><i>New</i><b>Hot</b><div>
        <p class='row md:wide label'>{name}</p><i class=by>{brand}</i><b itemprop=price>{price_regular:,.0f} đ</b>"""
    pages_df = table(
        spark,
        "fetched_pages",
        *({"html": html_template.format(**row)} for row in product_rows),
    )
    known_products_df = table(
        spark,
        "products",
        *product_rows[:4],
        {**product_rows[4], "price_regular": 500.0},
    )
    selectors.induce_selectors(pages_df, known_products_df, str(tmp_path / "out"))

    parsed_df = products.parse_product_pages(
        pages_df, load_selectors(spark, str(tmp_path / "out/1/selectors.yaml"))
    )
    assert collect_tuples(parsed_df, *product_rows[0]) == [
        tuple(row.values()) for row in product_rows
    ]


def test_induced_selectors_extract_held_out_product_names(spark, given_tables):
    pages_df, products_df = read_tables(
        spark, given_tables, "fetched_pages", "products"
    )
    induced_df = discovery.induce_selectors(pages_df, products_df.filter("id % 2 = 0"))
    selectors_by_site = dict(
        collect_tuples(
            discovery.collect_induced_selectors(induced_df).filter(
                "field_name = 'name'"
            ),
            "site_id",
            "selectors",
        )
    )

    held_out = {
        row["url"]: row["name"]
        for row in load(given_tables, "products")
        if row["id"] % 2
    }
    is_correct = [
        first(
            node.text()
            for node in document(page["html"]).firsts(
                selectors_by_site[page["site_id"]]
            )
        )
        == held_out[url]
        for url, page in latest_by_key(
            load_fetched_pages(given_tables, "product"), "url"
        ).items()
        if url in held_out
    ]
    assert statistics.mean(is_correct) >= 0.9


def test_induces_one_selector_for_each_of_two_layouts(spark):
    layouts = ["<div class='head wide'><h2 class=label>Fan {}</h2></div>"] * 5 + [
        "<b class=x>New</b><i>Fan {}</i>"
    ] * 2
    pages_df = table(
        spark,
        "fetched_pages",
        *({"html": layout.format(i)} for i, layout in enumerate(layouts)),
    )
    known_products_df = table(
        spark, "products", *({"name": f"Fan {i}"} for i in range(len(layouts)))
    )
    induced_df = discovery.induce_selectors(pages_df, known_products_df)
    assert collect_tuples(induced_df, "place", "selector", "wins") == [
        (1, "div.head", 5),
        (2, "i", 2),
    ]
