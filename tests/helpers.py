"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from shopsift.plans.catalog import PRODUCT_TABLES, create_temp_catalog
from shopsift.sources.schemas import CATALOG_TABLES, schema_of

SHOP_URL = "https://shop.example"


def at(seconds=0.0, days=0):
    """Return the timestamp at the given offset from 2024-03-20 00:00:00."""
    return datetime(2024, 3, 20) + timedelta(days=days, seconds=seconds)


_DEFAULTS = {
    "site_id": 1,
    "session_id": "s1",
    "base_url": SHOP_URL,
    "site_domain": "shop.example",
    "page_type": "product",
    "fetched_at": at(),
    "crawled_at": at(),
    "name": "Plain name",
    "rule_set": "current",
    "field_name": "heading",
    "product_id": 1,
}


def arrow_table(name, *rows):
    """Build an Arrow table with the named schema, filling in IDs from 1 and defaults for other missing required columns."""
    schema = schema_of(name)
    defaults = {
        field.name: _DEFAULTS.get(field.name) for field in schema if not field.nullable
    }
    records = [
        {
            **defaults,
            schema.names[0]: row_id,
            "url": f"{SHOP_URL}/goods/{row_id}",
            **row,
        }
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def table(spark, name, *rows):
    return spark.createDataFrame(arrow_table(name, *rows), schema_of(name).toNullable())


def write_tables(folder, **tables):
    """Write each list of rows to a Parquet file in ``folder`` and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, *rows), folder / f"{name}.parquet")
    return str(folder)


def make_catalog(spark, folder, **tables):
    """Create a temporary catalog seeded with the given rows. All other tables are empty."""
    data_dir = write_tables(
        folder / "stored", **{**dict.fromkeys(CATALOG_TABLES, ()), **tables}
    )
    return create_temp_catalog(spark, data_dir, *CATALOG_TABLES)


def collect_catalog_tables(catalog):
    return {
        name: collect_tuples(catalog.read(name))
        for name in ("categories", *PRODUCT_TABLES)
    }


@cache
def load(data_dir, name):
    """Load a table's rows as dictionaries, deduplicated on the first column."""
    source_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(
        {
            row[source_table.column_names[0]]: row for row in source_table.to_pylist()
        }.values()
    )


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB over the Parquet tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))),
        key=_sort_key,
    )


def evaluate(spark, column_fn, values, data_type=pa.string()):
    """Apply a column function to the values and return the results in input order."""
    input_table = pa.table({"value": pa.array(values, data_type)})
    df = spark.createDataFrame(
        input_table, from_arrow_schema(input_table.schema, prefer_timestamp_ntz=True)
    )
    return [
        row["result"]
        for row in collect_dicts(df.select(column_fn(df["value"]).alias("result")))
    ]


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, tolerating floating-point differences caused by summation order."""
    actual = sorted(
        collect_dicts(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(value):
    if isinstance(value, dict):
        value = [value[name] for name in sorted(value)]
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (
        (0, 0)
        if value is None
        else (1, float(f"{value:.7e}") if isinstance(value, float) else value)
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _values_match(actual[name], expected[name]) for name in actual
        )
    return actual == expected
