"""Tests for extraction rules, using small synthetic pages."""

from __future__ import annotations

import hashlib

from shopsift.operators import links, listings, products, robots, rules
from shopsift.operators.page import parse
from shopsift.sources.selector_config import load_standard_selectors
from tests.helpers import SHOP_URL, at, collect_dicts, table, collect_tuples


def make_fetched_pages_df(spark, page_type, *bodies):
    return table(
        spark,
        "fetched_pages",
        *({"page_type": page_type, "html": body} for body in bodies),
    )


def records(spark, *bodies, selectors=None):
    parsed_records = collect_dicts(
        products.parse_product_pages(
            make_fetched_pages_df(spark, "product", *bodies), selectors
        )
    )
    return sorted(parsed_records, key=lambda record: record["fetch_id"])


def test_parses_full_product_page(spark):
    (record,) = records(
        spark,
        """<title> Fan | Shop </title><meta name=description><link rel=canonical href=/fan>
        <h1>Desk <b>fan</b></h1><p data-brand=' Acme '>Maker</p><meta name=sku content=' F-1 '>
        <b class=box-price-present>19.900.000₫</b><i class=percent>-12,5%</i><p class=short-desc>Quiet and cheap</p>
        <div class=description><p>Three speeds</div><p class=x-warranty>24 months</p>
        <p class=rating>4.5/5 (12 đánh giá)</p>""",
    )
    expected = {
        "name": "Deskfan",
        "brand": "Acme",
        "product_code": "F-1",
        "canonical_url": "/fan",
        "price_regular": 19900000,
        "price_promo": 19900000,
        "price_old": None,
        "discount_percent": 12,
        "full_desc_html": "<div class=description><p>Three speeds</div>",
        "availability": "",
        "warranty_info": "24 months",
        "rating_avg": 4.5,
        "review_count": 12,
        "meta_title": "Fan | Shop",
        "meta_desc": "",
        "hash_content": hashlib.md5(
            b"Deskfan19900000.019900000.0Quiet and cheap"
        ).hexdigest(),
    }
    assert {name: record[name] for name in expected} == expected


def test_failed_selector_falls_back_to_next_selector_not_next_element(spark):
    first, second = records(
        spark,
        "<h1>TV</h1><h1>Second heading</h1><p class=product-name>Real name</p>",
        "<b class=price>0</b><b class=price>5</b><b class=price-current>7</b><b class=vote-txt>4★</b><b class=rating>",
    )
    assert first["name"] == "Real name"
    assert (second["name"], second["price_regular"], second["rating_avg"]) == (
        "",
        7,
        None,
    )


def test_specs_come_from_first_container_with_key_value_pairs(spark):
    (record,) = records(
        spark,
        """<p class=spec-item>Outside: no</p><div class=parameter><p class=spec-item>No pair</div>
        <table class=specs><tr><th>Size<td>1: 2<td>extra<tr><td>Time: 10:30<td><tr><td>Size<td>3<tr><td>: x
        <tr><td class=spec-item>Later selector</table>""",
    )
    pairs = [
        (spec["spec_key"], spec["spec_value"]) for spec in record["specifications"]
    ]
    assert pairs == [("Size", "1: 2"), ("Time", "10:30"), ("Size", "3")]


def test_images_without_source_still_count_toward_position(spark):
    (record,) = records(
        spark,
        """<p class=gallery><img alt=sourceless></p><p class=item-img><img src=later.png></p>
        <p class=product-images><img><img src='' data-src=/a.png alt=' A '><img src=b.png></p>""",
    )
    assert [tuple(image.values()) for image in record["images"]] == [
        (f"{SHOP_URL}/a.png", " A ", 1, False),
        ("b.png", "", 2, False),
    ]


def test_empty_selector_lists_disable_fields(spark):
    selectors = load_standard_selectors()
    selectors["product"] = dict.fromkeys(selectors["product"], [])
    (record,) = records(
        spark, "<h1>Desk fan</h1><b class=price>5</b>", selectors=selectors
    )
    assert (
        record["name"],
        record["price_regular"],
        record["specifications"],
        record["images"],
    ) == ("", None, [], [])


def test_category_links_are_deduplicated_by_url_then_name(spark):
    home_html = """<p class=cate-item><a href=/late>Found last</a></p><p class=list-cates>
        <a href=/fans></a><a href=/fans>Fans</a><a href=/lamps>Desk \n lamps</a><a href=/lights>Desk lamps</a>
        <a href=/ovens title=' Ovens '>MENU</a><a href=/irons title=ab><img alt=Irons></a><a href=/tin-tuc>News</a>"""
    assert collect_tuples(
        links.category_links(make_fetched_pages_df(spark, "home", home_html)),
        "position",
        "url",
        "name",
    ) == [
        (0, f"{SHOP_URL}/lamps", "Desk lamps"),
        (1, f"{SHOP_URL}/ovens", "Ovens"),
        (2, f"{SHOP_URL}/irons", "Irons"),
        (3, f"{SHOP_URL}/late", "Found last"),
    ]


def test_pagination(spark):
    expected = {
        "<a class=next href=#></a><a rel=next href=/fans?page=2>": (
            True,
            f"{SHOP_URL}/fans?page=2",
            None,
            None,
        ),
        "<a class=next href=?page=2>": (True, None, None, None),
        "<p class=paging><a class=active>3</a><a class=inactive>1</a><a>4th</a><a>2</a>": (
            True,
            None,
            1,
            3,
        ),
        "<p class=paging><a>1</a><a class=active>2</a>": (False, None, 2, 2),
        "<p class=paging><a class=active>0</a><a>99999999999</a>": (
            False,
            None,
            0,
            None,
        ),
        None: (False, None, None, None),
    }
    actual = collect_tuples(
        listings.extract_listing_pagination(
            make_fetched_pages_df(spark, "listing", *expected)
        )
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_nested_breadcrumb_entries_are_duplicated(spark):
    html = "<title>Fans</title><ul class=breadcrumb><li>Home<li><a>Air</a><li>&gt;</ul><b class=total-items>1.234</b>"
    assert collect_tuples(
        listings.extract_category_info(make_fetched_pages_df(spark, "listing", html))
    ) == [(1, "Fans", 1, ["Air", "Air"])]


def test_selector_coverage_reports_used_shadowed_and_unmatched_rules(spark):
    pages_df = make_fetched_pages_df(
        spark, "product", "<h1> </h1><h1>Unread</h1><h2>Fan</h2><h3>Also</h3>", None
    )
    rules_df = table(
        spark,
        "selector_rules",
        *(
            {"selector": selector}
            for selector in ["h1", "h2", "h3", "h4", "h2", "h1>b"]
        ),
    )
    assert collect_tuples(
        rules.extract_first_match_fields(pages_df, rules_df), "rule_id", "field_value"
    ) == [(2, "Fan")]
    coverage = collect_tuples(
        rules.compute_selector_coverage(pages_df, rules_df),
        "rule_id",
        "pages",
        "elements",
        "pages_won",
    )
    assert coverage == [(1, 2, 2, 0), (2, 2, 1, 1), (3, 2, 1, 0), (4, 2, 0, 0)]


def test_robots_uses_first_matching_rule_in_user_agent_group(spark):
    body = (
        "Disallow: /outside\nUser-agent: *\nDisallow: /\nCrawl-delay: 9\n\nAllow: /stray\n"
        "USER-AGENT: other\r\nSitemap: /map\r\nuser-agent: SIFT # ours\r\nAllow: /a/b\r\nDisallow: /a\r\n"
        "Disallow: /%C3%A9\r\nDisallow: /*.pdf$\r\nCrawl-delay: 2\r\nCrawl-delay: 2.5\r\n"
        "User-agent: sift\r\nDisallow: *"
    )
    sites_df = table(
        spark,
        "sites",
        {"user_agent": "ShopSift/1"},
        {"user_agent": "x/sift"},
        {"robots_check": False},
        {},
    )
    downloads = [
        {"site_id": site_id, "status_code": 200, "body": body}
        for site_id in (1, 2, 3, 4)
    ]
    robots_df = table(
        spark,
        "robots_files",
        *downloads,
        {"site_id": 4, "status_code": 503, "fetched_at": at(1)},
    )
    assert collect_tuples(
        robots.with_robots(sites_df, robots_df), "site_id", "loaded", "crawl_delay"
    ) == [
        (1, True, 2),
        (2, True, 9),
        (3, True, 9),
        (4, False, None),
    ]
    expected = [
        (1, f"{SHOP_URL}/%c3%a9", False, 2),
        (1, f"{SHOP_URL}/A.pdf", True, None),
        (1, f"{SHOP_URL}/a/b/c", True, 0),
        (1, f"{SHOP_URL}/ab", False, 1),
        (2, SHOP_URL, False, 0),
        *((site_id, SHOP_URL, True, None) for site_id in (3, 4, 5)),
    ]
    requests_df = table(
        spark,
        "fetched_pages",
        *({"site_id": site_id, "url": url} for site_id, url, *_ in expected),
    )
    assert (
        collect_tuples(robots.apply_robots_rules(requests_df, sites_df, robots_df))
        == expected
    )


def test_parses_large_robots_file(spark):
    body = "User-agent: *\n" * 20_000 + "Disallow: /private\n" * 20_000
    robots_df = table(spark, "robots_files", {"status_code": 200, "body": body})
    assert (
        len(robots.with_robots(table(spark, "sites", {}), robots_df).first().rules)
        == 20_000
    )


def test_preserves_text_of_many_unclosed_anchors_in_multi_page_batch(spark):
    anchor_text = "a text of twenty b. "
    anchor_count = 7500
    bodies = [
        f"<p class=list-cates><a href=/fans>Fans {i}</a>"
        + f"<a href=/all>{anchor_text}" * anchor_count
        for i in range(5)
    ]
    pages_df = make_fetched_pages_df(spark, "home", *bodies)
    menus_df = parse(
        pages_df.coalesce(1),
        links.named_categories,
        fields=load_standard_selectors()["home"],
    )
    names = [
        name
        for (name,) in collect_tuples(links.explode_category_links(menus_df), "name")
    ]
    assert (
        names
        == [f"Fans {i}" for i in range(5)] + [anchor_text.strip() * anchor_count] * 5
    )
    expected_expr = f"if(position = 0, 'Fans 0', repeat('{anchor_text.strip()}', {anchor_count + 1} - position))"
    assert (
        links.extract_links(pages_df.limit(1))
        .filter(f"anchor_text = {expected_expr}")
        .count()
        == anchor_count + 1
    )
