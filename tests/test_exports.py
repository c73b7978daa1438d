"""Tests that export files are readable by standard parsers. The special-character strings are synthetic."""

from __future__ import annotations

import csv
import json

import pytest

from shopsift.operators.catalog import CATEGORY_COLUMNS, FLAT_PRODUCT_COLUMNS
from shopsift.plans.export import export_categories, export_products
from tests.helpers import at, make_catalog

SPECIAL_CHARS_TEXT = ' Đèn "A", back\\slash\\\r\nnext\0line '


@pytest.fixture
def catalog(spark, tmp_path):
    return make_catalog(
        spark,
        tmp_path,
        categories=[
            {"name": "MÁY lạnh", "level": 2},
            {"name": "Lamps", "level": 2},
            {"name": "Unlevelled"},
        ],
        products=[
            {"category_id": 1},
            {
                "name": SPECIAL_CHARS_TEXT,
                "category_id": 1,
                "price_regular": 19900000.0,
                "crawled_at": at(0.5),
            },
            {"category_id": 9, "crawled_at": at(1)},
        ],
        product_specs=[
            {"product_id": 2, "spec_key": "Last"},
            {"product_id": 2, "spec_key": "First", "spec_value": "1", "position": 5},
        ],
    )


def read_csv_rows(folder):
    rows = []
    for part in sorted(folder.glob("*.csv")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json_lines(folder):
    return [
        line
        for part in sorted(folder.glob("*.json"))
        for line in part.read_text("utf-8").splitlines()
    ]


def test_csv_export_is_standard_and_sorted_newest_first(spark, catalog, tmp_path):
    result = export_products(catalog, str(tmp_path / "new" / "out"))
    assert (
        result.count == 3
        and result.read(spark).filter("id = 2").first().name == SPECIAL_CHARS_TEXT
    )
    rows = read_csv_rows(tmp_path / "new" / "out")
    assert list(rows[0]) == FLAT_PRODUCT_COLUMNS
    assert [
        (row["name"], row["price_regular"], row["specifications"], row["crawled_at"])
        for row in rows
    ] == [
        ("Plain name", "", "", "2024-03-20T00:00:01"),
        (
            SPECIAL_CHARS_TEXT,
            "19900000.0",
            "First: 1; Last: ",
            "2024-03-20T00:00:00.500000",
        ),
        ("Plain name", "", "", ""),
    ]


def test_json_export_preserves_nulls_and_unicode_and_limits_by_product(
    catalog, tmp_path
):
    assert (
        export_products(
            catalog, str(tmp_path / "out"), "json", limit=1, category="m_y L"
        ).count
        == 1
    )
    (line,) = read_json_lines(tmp_path / "out")
    assert "Đèn" in line and '"brand":null' in line
    product = json.loads(line)
    assert (product["name"], product["images"], len(product["specifications"])) == (
        SPECIAL_CHARS_TEXT,
        [],
        2,
    )


def test_categories_are_sorted_by_level_and_name(catalog, tmp_path):
    for file_format in ("csv", "json"):
        assert (
            export_categories(catalog, str(tmp_path / file_format), file_format).count
            == 3
        )
    for rows in (
        read_csv_rows(tmp_path / "csv"),
        list(map(json.loads, read_json_lines(tmp_path / "json"))),
    ):
        assert list(rows[0]) == CATEGORY_COLUMNS
        assert [row["name"] for row in rows] == ["Unlevelled", "Lamps", "MÁY lạnh"]


def test_writes_nothing_for_empty_result_or_unknown_format(spark, catalog, tmp_path):
    result = export_products(catalog, str(tmp_path / "out"), category="may")
    assert result.count == 0 and result.read(spark).isEmpty()
    for export in (export_products, export_categories):
        with pytest.raises(ValueError, match="unknown export format"):
            export(catalog, str(tmp_path / "out"), "xml")
    assert not (tmp_path / "out").exists()
