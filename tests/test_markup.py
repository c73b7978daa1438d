"""Tests for HTML parsing and CSS selection. All markup is synthetic, and much of it is intentionally malformed."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopsift.markup import css, picks
from shopsift.markup.picks import ElementQuery, select_elements
from tests.bruteforce.dom import document
from tests.helpers import evaluate
from tests.oddities import generate_malformed_html


def select_element_properties(spark, bodies, selector, *properties, **options):
    chains = css.chains(selector) if selector else css.UNIVERSAL_SELECTOR
    query = ElementQuery([chains], properties, **options)
    results = evaluate(
        spark, lambda html: select_elements(html, {"found": query})["found"], bodies
    )
    return [[tuple(element.values()) for element in result] for result in results]


def outline(elements):
    return " ".join("." * depth + tag for tag, depth in elements)


def test_malformed_html_is_repaired(spark):
    outlines = {
        "<ul><li>a<li>b<ul><li>c</ul><li>d</ul>": "ul .li .li ..ul ...li .li",
        "<table><tr><th>a<td><table><tr><td>b</table><tr><td>c": "table .tr ..th ..td ...table ....tr .....td .tr ..td",
        "<p><b>a<p>b<div>c</div><p>d<hr><i>": "p .b p div p hr i",
        "<div><br><img src=a><span/><b></div><i></b></i>": "div .br .img .span ..b i",
        "</div></p><A HREF=x></a></br><B>": "a b",
        "<script>if (1<2) '<p></scripted>'</script><!-- <h1> --><style>a>b{}</STYLE><i>": "script style i",
        "<a title='1 > 0 <b>' x = \"<i>\"><u>": "a .u",
        "<!DOCTYPE html><?xml x?>1 < 2 <3 <b>": "b",
        "<b><!-- never closed <i>": "b",
        "<b><i class='cut": "b",
        "<b><script>cut <i>": "b .script",
        '{"error": "<"}': "",
        "": "",
        None: "",
    }
    assert (
        dict(
            zip(
                outlines,
                map(
                    outline,
                    select_element_properties(
                        spark, list(outlines), None, "tag", "depth"
                    ),
                ),
            )
        )
        == outlines
    )


def test_truncated_page_does_not_affect_next_page(spark):
    bodies = [
        "<b>one",
        "</b>two<b>three<a href='",
        "'>four<b><!--",
        "--><b>five</b",
        "><b>",
    ]
    assert select_element_properties(spark, bodies, "b", "text") == [
        [("one",)],
        [("three",)],
        [("",)],
        [("five",)],
        [("",)],
    ]


def test_extracts_element_text_and_outer_html(spark):
    bodies = [
        "x<h1 id=é>A &amp; <b>B&nbsp;</b><!-- c --> C  D</h1>y",
        "<div><h1>open <br></div>",
        "<h1></h1>",
    ]
    assert select_element_properties(
        spark, bodies, "h1", "text", "raw_text", "outer_html"
    ) == [
        [
            (
                "A &BC  D",
                "A & B\xa0 C  D",
                "<h1 id=é>A &amp; <b>B&nbsp;</b><!-- c --> C  D</h1>",
            )
        ],
        [("open", "open ", "<h1>open <br>")],
        [("", "", "<h1></h1>")],
    ]
    assert select_element_properties(
        spark, ["<script>a &amp; b</script><br>c"], "script, br", "text", "outer_html"
    ) == [[("a &amp; b", "<script>a &amp; b</script>"), ("", "<br>")]]


def test_extracts_attribute_values(spark):
    hrefs = {
        "<a HREF='/a?x=1&amp;y=2&copy=3'>": "/a?x=1&y=2&copy=3",
        "<a href=/bare/path>": "/bare/path",
        '<a\nhref = " padded " href="second">': " padded ",
        "<a href>": "",
        "<a class=x href/>": "",
        "<a data-href=x hreflang=vi title='href=y'>": None,
        "<a href='&#99999999999999999999;'>": "\N{REPLACEMENT CHARACTER}",
    }
    assert select_element_properties(spark, list(hrefs), "a", "@href") == [
        [(href,)] for href in hrefs.values()
    ]


@pytest.mark.parametrize(
    "selector, texts",
    [
        ("DIV.a.b i", "12"),
        (".a .a i", "2"),
        (".A i, .ab i", "3"),
        ("i, div i, [lang]", "1234"),
        ("[LANG='x y']", "1"),
        ("i[lang*=y]", "1"),
        ("[lang='']", "2"),
        ("[lang*='']", ""),
    ],
)
def test_selectors_follow_css_semantics(spark, selector, texts):
    body = "<div class='a b'><i lang='x y'>1</i><p class=a><i lang>2</i></div><p class=ab><i>3</i></p><i>4</i>"
    assert select_element_properties(spark, [body], selector, "text") == [
        [(text,) for text in texts]
    ]


def test_spark_and_python_support_the_same_selectors(spark):
    supported = [
        "a",
        " h1 , .b ",
        "a.b__c[d][e='f, g']",
        '[a*="]"]',
        "ul li\ta",
        ".giá",
        "a[href=/x]",
        "a.b " * 9999,
    ]
    unsupported = [
        "",
        " ",
        "#id",
        "a > b",
        "a + b",
        "a:hover",
        "*",
        "a,",
        ",a",
        "a[b",
        "a[b^=c]",
        "a[b='c]",
        "a..b",
        ".b[c]a",
    ]
    assert evaluate(spark, css.is_supported, [*supported, *unsupported, None]) == [
        True
    ] * len(supported) + [False] * (len(unsupported) + 1)
    assert all(map(css.chains, supported))
    for selector in unsupported:
        with pytest.raises(ValueError, match="unsupported"):
            css.chains(selector)


def test_malformed_html_tree_matches_standard_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(picks, "CHUNK_BYTES", 10_000)
    rng = random.Random(1)
    bodies = [generate_malformed_html(rng, rng.randrange(120)) for _ in range(600)] * 2
    expected = [
        [
            (
                node.tag,
                len(node.lineage()) - 1,
                len(node.inside()),
                node.text(),
                node.get("href"),
            )
            for node in nodes
        ]
        for nodes in (document(body).inside() for body in bodies)
    ]
    assert (
        select_element_properties(
            spark, bodies, None, "tag", "depth", "descendants", "text", "@href"
        )
        == expected
    )


def test_parses_arbitrary_text(spark):
    rng = random.Random(2)
    fragments = [*"<<<>>/!-?='\" \v\0&#;aép🙂", "script", "<!--", "-->", "<li", "class"]
    bodies = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(5000)]
    for body, elements in zip(
        bodies,
        select_element_properties(
            spark, bodies, None, "outer_html", "tag", "text", "classes", "parent"
        ),
    ):
        assert all(
            markup in body and markup.lower().startswith(f"<{tag}")
            for markup, tag, *_ in elements
        )


def test_invalid_utf8_bytes_are_replaced(spark):
    def extract_heading(html_bytes):
        return select_elements(
            html_bytes.cast("string"),
            {"found": ElementQuery([css.chains("h1")], ["text"])},
        )["found"]["text"]

    assert evaluate(spark, extract_heading, [b"<h1>a\xffb</h1>"], pa.binary()) == [
        ["a\N{REPLACEMENT CHARACTER}b"]
    ]


def test_parses_large_and_deeply_nested_pages(spark):
    size = 200_000
    bodies = [
        "<div>" * size + "</b>" * size + "<i>",
        "<div>" + "<li><i>" * size,
        "<" * size,
        "<a x='" * size,
    ]
    query = ElementQuery([css.chains("div i")], ["depth"])
    match_counts = evaluate(
        spark,
        lambda html: F.size(select_elements(html, {"found": query})["found"]),
        bodies,
    )
    assert match_counts == [1, size, 0, 0]


def test_deeply_nested_text_extraction_scales_with_output_size(spark):
    (texts,) = select_element_properties(spark, ["<b> " * 200_000 + "x"], "b", "text")
    assert texts == [("x",)] * 200_000


def test_spans_resolve_to_text_in_deduplicated_pool(spark, monkeypatch):
    monkeypatch.setattr(picks, "CHUNK_BYTES", 10_000)
    rng = random.Random(3)
    span_to_property = {
        "span": "text",
        "raw_span": "raw_text",
        "html_span": "outer_html",
    }
    bodies = [
        None,
        "<b>é" * 300,
        *(generate_malformed_html(rng, rng.randrange(120)) for _ in range(300)),
    ]
    query = ElementQuery(
        [css.chains("li, b"), css.UNIVERSAL_SELECTOR],
        [*span_to_property, *span_to_property.values()],
    )
    for body, result in zip(
        bodies,
        evaluate(spark, lambda html: select_elements(html, {"found": query}), bodies),
    ):
        assert len(result["pool"]) <= len(span_to_property) * len((body or "").encode())
        for element in result["found"]:
            for span, name in span_to_property.items():
                assert (
                    result["pool"][element[span]["start"] - 1 :][
                        : element[span]["size"]
                    ].decode()
                    == element[name]
                )
