"""Tests for column functions against hand-computed values. The malformed inputs are synthetic."""

from __future__ import annotations

import random
from datetime import datetime
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql.functions import array, lit

from shopsift.functions import numbers, products, text, times, urls
from tests.bruteforce.pages import format_decimal
from tests.helpers import evaluate


def assert_function_results(spark, function, expected, input_type=pa.string()):
    assert (
        dict(zip(expected, evaluate(spark, function, list(expected), input_type)))
        == expected
    )


def test_normalize(spark):
    expected = {
        "/a/b/#top": "https://shop.example/a/b",
        "//cdn.example/x/../y": "https://cdn.example/y",
        "HTTP://Host.example/a;v=1?UTM_Source=x&b=2&flag&a=1": "http://Host.example/a?b=2&a=1",
        "HTTP://Host.example/a;v=1?": "HTTP://Host.example/a;v=1?",
        "https://h.example/a?next=/b//": "https://h.example/a?next=/b",
        "https://h.example/?ref=x": "https://h.example/",
        "not a url%zz/": "not a url%zz",
        "": "",
    }
    assert_function_results(spark, urls.normalize, expected)


def test_resolve_link(spark):
    expected = {
        "/a/./b/../c?x=/../#/.": "http://h.example:81/a/c?x=/../#/.",
        "/../../a/..": "http://h.example:81/",
        "//other.example/a": "http://other.example/a",
        "https://other.example/../a": "https://other.example/../a",
        **dict.fromkeys(
            [
                "HTTP://other.example",
                " /padded",
                "relative",
                "#top",
                "mailto:a@h.example",
                "",
                None,
            ]
        ),
    }
    assert_function_results(
        spark,
        lambda href: urls.resolve_link(
            urls.origin(lit("http://h.example:81/x/y?z")), href
        ),
        expected,
    )
    assert_function_results(
        spark,
        lambda url: urls.resolve_link(urls.origin(url), lit("/a")),
        {"h.example/x": None, "http:///x": None},
    )


def test_extracts_url_components(spark):
    expected = {
        "https://Www.H.example:8080//a//b%20c+d/;v?q#f": [
            "Www.H.example:8080",
            "b%20c+d",
            "/a/b c+d/;v",
        ],
        "https://h.example?q=/a": ["h.example", "", ""],
        "/a%2F%2Fb/%zz%/": ["", "%zz%", "/a/b/%zz%"],
        "///": ["", "", "/"],
    }
    assert_function_results(
        spark,
        lambda url: array(urls.host(url), urls.extract_slug(url), urls.clean_path(url)),
        expected,
    )


def test_percent_decode_matches_standard_library(spark):
    rng = random.Random(3)
    tokens = [
        "%",
        "%2",
        "%25",
        "%C3",
        "%A9",
        "%E1",
        "%BB",
        "%ED",
        "%A0",
        "%F0",
        "%9f",
        "%80",
        "%FF",
        "+",
        "é",
        "a",
    ]
    inputs = {"".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(3000)}
    assert_function_results(
        spark, urls.percent_decode, {encoded: unquote(encoded) for encoded in inputs}
    )


def test_classifies_urls(spark):
    expected = {
        "https://h.example/tv": [False, False, False],
        "https://h.example/Tivi": [True, False, False],
        "https://h.example/tivi/x1": [True, True, True],
        "https://h.example/a/b/c": [False, True, True],
        "https://h.example/x.html": [False, True, True],
        "https://h.example/TIN-TUC/x1": [False, False, True],
        "https://h.example/bang-gia/x1": [True, False, True],
        "https://sp.example/;sp": [False, False, False],
    }
    assert_function_results(
        spark,
        lambda url: array(
            urls.is_category(url), urls.is_product(url), urls.is_featured(url)
        ),
        expected,
    )


def test_parses_numbers_from_text(spark):
    assert_function_results(
        spark,
        numbers.parse_price,
        {
            "1.990.000₫": 1990000,
            "12.50": 1250,
            "05 - 7": 57,
            "0đ": None,
            "9" * 400: None,
        },
    )
    assert_function_results(
        spark,
        numbers.parse_percentage,
        {"-12.5%": 12.5, "-12,5%": 12, "0% or 5%": None, "٣%": None, None: None},
    )
    assert_function_results(
        spark,
        numbers.parse_rating,
        {"4.5\xa0/ 5": 4.5, "4,5/5": 5, "12 votes, 0★": 0, "4/10": None},
    )
    assert_function_results(
        spark,
        numbers.parse_review_count,
        {"1.234 đánh giá": 234, "5 Reviews": None, "9999999999 review": None},
    )
    assert_function_results(
        spark,
        numbers.first_integer,
        {"1.234 items": 1, "0": 0, "none": None, "9" * 20: None},
    )


def test_decimal_text_is_shortest_round_trip_representation(spark):
    rng = random.Random(4)
    values = [
        0.0,
        -5.0,
        19900000.0,
        1e16,
        1.5e16,
        2e23,
        1e-7,
        *(rng.random() * 10**power for power in range(-9, 30)),
    ]
    assert_function_results(
        spark,
        numbers.decimal_text,
        {None: None, **{value: format_decimal(value) for value in values}},
        pa.float64(),
    )


def test_extracts_product_codes_from_json(spark):
    expected = {
        ' {"mpn": "M", "sku": "S"} ': "S",
        '{"sku": "", "productID": -12}': "-12",
        '{"sku": 0, "productID": 1.0, "mpn": 12345678901234567890123}': "12345678901234567890123",
        '{"sku": true, "productID": ["a"], "offers": {"sku": "S"}}': None,
        **dict.fromkeys(
            [
                '[{"sku": "S"}]',
                '{"sku": "S",}',
                "{'sku': 'S'}",
                '{"sku": "S"} x',
                '{"sku": "S"}, {}',
                "",
            ]
        ),
        **dict.fromkeys(
            [
                '{"sku": "S"}, "name": "x"',
                '{"sku": "S", "price": NaN}',
                '{"SKU": "S"}',
                "null",
            ]
        ),
        **dict.fromkeys(
            [
                '{"mpn":"A"}],"x":[',
                '{"mpn":"A"},"whole":true} x',
                '{"mpn":10000000000000000000.0}',
            ]
        ),
        **dict.fromkeys(
            ['{"mpn":1e2}', '{"mpn":-0}', '{"mpn":"A', '{"_mpn":"A"}', '{"mpn":"\n"}']
        ),
        '{"sku":{"a":1,"a":2},"mpn":"OK"}': "OK",
        f'{{"mpn":{"9" * 39}}}': "9" * 39,
        '{"sku":"x","\\u0073ku":"_1.0\\"\\\\"}': '_1.0"\\',
        '{"text":"' + '\\"' * 50_000 + '","sku":"0"}': "0",
    }
    assert_function_results(spark, products.code_in_json, expected)


def test_extracts_product_codes_from_scripts(spark):
    expected = {
        "sku; var ITEMID = 'é_1-b'; sku=2": "é_1",
        '"product_id":\xa07': "7",
        "sku: -": "",
        None: None,
    }
    assert_function_results(spark, products.code_in_assignment, expected)


def test_text_functions_handle_unicode(spark):
    assert_function_results(
        spark,
        text.collapse_spaces,
        {"\xa0 a\t\N{EM SPACE}\nb\N{IDEOGRAPHIC SPACE}": "a b", None: None},
    )
    assert_function_results(spark, text.match_key, {" ĐÈN\xa0": "đèn", " ": None})
    expected_matches = {
        "Tủ MÁY x\\y": True,
        "may x\\y": False,
        "máy\n\n\\": True,
        "máy\\": False,
    }
    assert_function_results(
        spark, lambda name: text.contains_like(name, "Máy_%\\"), expected_matches
    )


def test_time_functions_ignore_session_time_zone(spark):
    los_angeles_dst_gap = datetime(2024, 3, 10, 2, 30)
    values = [
        los_angeles_dst_gap,
        datetime(2024, 1, 2, 3, 4, 5, 600),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    input_type = pa.timestamp("us")
    epoch = datetime(1970, 1, 1)
    assert_function_results(
        spark, times.iso_format, {ts: ts.isoformat() for ts in values}, input_type
    )
    assert_function_results(
        spark,
        times.epoch_micros,
        {ts: times.to_micros(ts - epoch) for ts in values},
        input_type,
    )
    assert_function_results(
        spark,
        lambda ts: times.from_epoch_micros(times.epoch_micros(ts)),
        dict(zip(values, values)),
        input_type,
    )
