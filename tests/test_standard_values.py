"""Tests that every standard selector and URL pattern affects a result. Pages and URLs are hard-coded and synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array

from shopsift.functions import urls
from shopsift.operators import links, listings, products
from shopsift.operators.page import extract_for_page_type
from tests.helpers import SHOP_URL, evaluate, table, collect_tuples


def make_divs_with_classes(class_names, content="{}"):
    return [f"<div class={name}>{content}</div>" for name in class_names.split()]


LINK = "<a href=/goods/{}>{}</a>"
IMAGE = "<img src={}>"
(ITEM,) = make_divs_with_classes("item", LINK)
# HTML templates that produce each extracted field, grouped by page type and listed in selector priority order.
PREFERENCES = {
    "product": {
        "name": ["<h1>{}</h1>", *make_divs_with_classes("product-name")],
        "brand": [
            "<p data-brand={}></p>",
            *make_divs_with_classes("brand"),
            "<a href=/brand>{}</a>",
        ],
        "code": [
            f"<meta {attribute} content={{}}>"
            for attribute in ("name=product:id", "property=product:id", "name=sku")
        ],
        "price_regular": make_divs_with_classes(
            "price box-price-present price-current price-regular"
        ),
        "price_promo": make_divs_with_classes(
            "price-sale price-promo box-price-present"
        ),
        "price_old": make_divs_with_classes("price-old box-price-old price-before"),
        "discount_percent": make_divs_with_classes(
            "percent box-price-percent discount-percent"
        ),
        "short_desc": make_divs_with_classes(
            "short-desc product-summary product-intro", "About {}"
        ),
        "full_desc_html": make_divs_with_classes(
            "product-desc description product-content detail-content"
        ),
        "availability": make_divs_with_classes(
            "availability stock-status product-status"
        ),
        "warranty_info": make_divs_with_classes("warranty guarantee x-warranty"),
        "shipping_info": make_divs_with_classes("shipping delivery x-shipping"),
        "rating_avg": make_divs_with_classes("rating rating-star vote-txt", "{}/5"),
        "specifications": [
            *make_divs_with_classes(
                "parameter specifications", "<p class=spec-item>a: {}</p>"
            ),
            *make_divs_with_classes("specs", "<table><tr><td>a<td>{}</table>"),
            *make_divs_with_classes("parameter__list", "<li>a: {}"),
        ],
        "images": make_divs_with_classes(
            "gallery product-images box01__show item-img", IMAGE
        ),
    },
    "listing": {
        "title": [
            "<h1>{}</h1>",
            *make_divs_with_classes("category-title page-title"),
            "<title>{}</title>",
        ],
        "product_count": make_divs_with_classes(
            "product-count results-count total-items"
        ),
        "breadcrumb": make_divs_with_classes("breadcrumb", LINK),
        "get(links, 0)": [
            *make_divs_with_classes("listproduct", ITEM),
            *make_divs_with_classes("item-img", LINK),
            f"<h3>{LINK}</h3>",
        ],
        "next_url": ["<a class=next href=/{}></a>", "<a rel=next href=/{}></a>"]
        + make_divs_with_classes("pagination", "<b class=next href=/{}></b>"),
        "max_page": make_divs_with_classes("pagination", LINK),
        "current_page": make_divs_with_classes("paging", "<a class=active>{}</a>"),
    },
    "home": {
        "get(categories, 0)": make_divs_with_classes(
            "main-menu-categories list-cates gr-cates cate-item", LINK
        ),
        "get(featured, 0)": make_divs_with_classes(
            "featured-products hot-products sale-products", LINK
        )
        + make_divs_with_classes("owl-carousel", ITEM),
    },
}
EXTRACTORS = {
    "product": products.RECORD_EXTRACTORS,
    "listing": [
        listings.heading,
        listings.advertised_count,
        listings.listed_products,
        listings.next_page_url,
        listings.pagination,
    ],
    "home": [
        links.named_categories,
        lambda page: {
            "featured": links.select_link_urls(page, page.fields["featured_products"])
        },
    ],
}


@pytest.mark.parametrize("page_type", PREFERENCES)
def test_earlier_selectors_take_precedence(spark, page_type):
    templates_by_field, bodies, expected = PREFERENCES[page_type], [], []
    for field_index, templates in enumerate(templates_by_field.values()):
        snippets = [
            template.replace("{}", f"77700{rank}")
            for rank, template in enumerate(templates)
        ]
        bodies += ["".join(reversed(snippets[rank:])) for rank in range(len(templates))]
        expected += [(field_index, f"77700{rank}") for rank in range(len(templates))]
    pages_df = table(
        spark,
        "fetched_pages",
        *({"page_type": page_type, "html": body} for body in bodies),
    )
    rows = collect_tuples(
        extract_for_page_type(pages_df, page_type, *EXTRACTORS[page_type]).selectExpr(
            "fetch_id", *templates_by_field
        )
    )
    assert [
        body
        for body, row, (field_index, marker) in zip(bodies, rows, expected)
        if marker not in str(row[field_index + 1])
    ] == []


def test_each_url_pattern_affects_classification(spark):
    shared_exclusions = "javascript: mailto: tel: /khuyen-mai /tin-tuc /huong-dan /lien-he /chuong-trinh".split()
    category_exclusions = (
        "# /gio-hang /thanh-toan /dang-nhap /dang-ky /flashsale .html utm_ ?g=".split()
    )
    expected = {
        **dict.fromkeys(shared_exclusions, [False, False]),
        **dict.fromkeys(category_exclusions, [False, True]),
    }
    expected |= {"/bang-gia": [True, False], "/plain": [True, True]}
    input_urls = [
        f"{SHOP_URL}/fans{'' if pattern[0] == '/' else '/x'}{pattern}"
        for pattern in expected
    ]
    actual = evaluate(
        spark,
        lambda url: array(urls.is_category(url), urls.is_product(url)),
        input_urls,
    )
    assert dict(zip(expected, actual)) == expected
    featured_candidates = [
        f"{SHOP_URL}/{path}" for path in ("a.html", "sp1", "product", "item", "plain")
    ]
    assert evaluate(spark, urls.is_featured, featured_candidates) == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_normalize_removes_tracking_parameters(spark):
    query_params = "utm_source utm_medium utm_campaign utm_content utm_term fbclid gclid ref referrer source campaign".split()
    query_params += "mc_cid mc_eid _ga _gid affiliate_id page".split()
    assert evaluate(spark, urls.normalize, [f"/a?{'=1&'.join(query_params)}=1"]) == [
        f"{SHOP_URL}/a?page=1"
    ]


def test_generic_menu_labels_are_excluded_from_categories(spark):
    labels = [
        "Danh mục",
        "Tất cả",
        "Xem thêm",
        "More",
        "Menu",
        "Home",
        "Trang chủ",
        "Fans",
    ]
    body = "<p class=list-cates>" + "".join(
        f"<a href=/cat{i}>{label}</a>" for i, label in enumerate(labels)
    )
    pages_df = table(spark, "fetched_pages", {"page_type": "home", "html": body})
    assert collect_tuples(links.category_links(pages_df), "name") == [("Fans",)]
