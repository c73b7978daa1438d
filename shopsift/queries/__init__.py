"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries never modify the data directory. Those that run a full job do so in scratch space and return its output.
Where a query can be expressed in plain SQL, ``sql/<name>.sql`` holds the DuckDB equivalent, and the tests
compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from shopsift.queries import (
    catalog,
    crawl,
    exports,
    links,
    logs,
    models,
    pages,
    prices,
    products,
    urls,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            catalog,
            crawl,
            exports,
            links,
            logs,
            models,
            pages,
            prices,
            products,
            urls,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_statements() -> dict[str, str]:
    """Return the available SQL equivalents, keyed by query name."""
    sql_dir = resources.files(__name__).joinpath("sql")
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sorted(sql_dir.iterdir(), key=str)
    }
