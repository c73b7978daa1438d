"""Upsert product records into the stored products, specifications and images.

The result is equivalent to applying each URL's records in time order, where null never overwrites a value.
It is computed without iteration: one aggregation selects each field's latest value, and one join applies them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, transform

from shopsift.functions import urls
from shopsift.functions.arrays import deduplicate_by_field
from shopsift.functions.products import content_hash
from shopsift.functions.text import or_empty
from shopsift.operators.groups import lookup
from shopsift.operators.ids import reserve_ids, get_used_ids
from shopsift.sources.schemas import schema_of

# Maps each list column of a record to the child table that stores its entries.
CHILD_TABLES = {"specifications": "product_specs", "images": "product_images"}

# A batch with more hosts than this covers too much of a table to benefit from data skipping.
MAX_FILTERED_HOSTS = 64
# The equivalent limit for products. Batches within it are filtered using at most ID_RANGES id ranges.
MAX_FILTERED_IDS = 10_000
ID_RANGES = 128

# Non-null defaults for new products, as SQL expressions.
_DEFAULTS = {
    "rating_count": "0",
    "review_count": "0",
    "first_seen_at": "first_record.crawled_at",
}


def reduce_to_updates(records: DataFrame, with_moments: bool = False) -> DataFrame:
    """Return one update per URL with the latest non-null value of each catalogue field. Duplicates have no effect.

    ``first_record`` is the sort key (``crawled_at``, ``record_id``) of the URL's first record, and ``moments``
    holds the sort key of each field's value. Columns missing from the records are omitted from the update.
    """
    hashed = (
        records
        if "hash_content" in records.columns
        else records.withColumn("hash_content", content_hash())
    )
    stored_fields = {*schema_of("products").names, *CHILD_TABLES} - {
        "id",
        "url",
        "slug",
    }
    sort_keys = {
        field: f"if({field} IS NULL, NULL, moment)"
        for field in hashed.columns
        if field in stored_fields
    }
    aggregates = [
        f"max_by({field}, {key}) AS {field}" for field, key in sort_keys.items()
    ]
    aggregates.append("min(moment) AS first_record")
    if with_moments:
        aggregates.append(
            f"struct({', '.join(f'max({key}) AS {field}' for field, key in sort_keys.items())}) AS moments"
        )
    return (
        hashed.withColumn("moment", struct("crawled_at", "record_id"))
        .groupBy("url")
        .agg(*map(expr, aggregates))
    )


def apply_updates(
    updates: DataFrame,
    matched_products: DataFrame,
    tables: Mapping[str, DataFrame],
    free_ids: Mapping[str, range],
) -> tuple[DataFrame, dict[str, range]]:
    """Return the upserted products, materialised with their ids and ``action`` (inserted or updated).

    Other update columns are passed through. Each list is cleaned, and ``first_id_of_<list>`` starts the id range
    reserved for its entries. Also returns the remaining free ids; passing those as ``free_ids`` on the next call
    avoids scanning the tables. ``matched_products`` are the stored products that have updates.
    """
    products = tables["products"]
    list_columns = [name for name in CHILD_TABLES if name in updates.columns]
    updates = drop_invalid_list_entries(updates).withColumns(
        {"slug": urls.extract_slug("url"), "last_seen_at": col("crawled_at")}
    )

    def build_merge_expr(name: str) -> str:
        fallback = (
            f"if(stored IS NULL, {_DEFAULTS[name]}, stored.{name})"
            if name in _DEFAULTS
            else f"stored.{name}"
        )
        return (
            f"coalesce({name}, {fallback}) AS {name}"
            if name in updates.columns
            else f"{fallback} AS {name}"
        )

    merged = with_stored_row(updates, matched_products, "stored").selectExpr(
        *map(build_merge_expr, products.columns),
        *(name for name in updates.columns if name not in products.columns),
        "if(stored IS NULL, 'inserted', 'updated') AS action",
    )
    id_requests = {
        f"first_id_of_{name}": (
            f"coalesce(array_size({name}), 0)",
            tables[CHILD_TABLES[name]],
        )
        for name in list_columns
    }
    id_requests["new_id"] = ("if(id IS NULL, 1, 0)", get_used_ids(tables, "products"))
    id_requests = {
        name: (count, free_ids.get(name, used_ids))
        for name, (count, used_ids) in id_requests.items()
    }
    with_ids, remaining_ids = reserve_ids(merged, ["url"], **id_requests)
    return (
        with_ids.withColumn("id", coalesce("id", "new_id")).drop("new_id"),
        remaining_ids,
    )


def drop_invalid_list_entries(records: DataFrame) -> DataFrame:
    """Drop list entries that would violate their child table's constraints."""
    return records.withColumns(
        {name: clean() for name, clean in _CLEANERS.items() if name in records.columns}
    )


def build_host_filter(df: DataFrame) -> Column:
    """Build a ``url`` predicate that matches every row of ``df`` and can be pushed down to Parquet to skip other shops."""
    origins = [
        row[0]
        for row in df.select(or_empty(urls.origin("url")))
        .distinct()
        .take(MAX_FILTERED_HOSTS + 1)
    ]
    if len(origins) > MAX_FILTERED_HOSTS:
        return lit(True)
    return reduce(or_, map(col("url").startswith, origins), lit(False))


def build_product_id_filter(products: DataFrame) -> Column:
    """Build a ``product_id`` predicate that matches these products' child rows and lets Parquet skip most others.

    The ids are split into ranges at the largest gaps.
    """
    ids = sorted(row.id for row in products.select("id").take(MAX_FILTERED_IDS + 1))
    if not 0 < len(ids) <= MAX_FILTERED_IDS:
        return lit(bool(ids))
    split_points = sorted(
        nlargest(ID_RANGES - 1, range(1, len(ids)), key=lambda i: ids[i] - ids[i - 1])
    )
    ranges = (
        (ids[start], ids[end - 1])
        for start, end in pairwise([0, *split_points, len(ids)])
    )
    return expr(
        " OR ".join(
            f"product_id >= {low}L AND product_id <= {high}L" for low, high in ranges
        )
    )


def filter_by_urls(table: DataFrame, target_urls: DataFrame) -> DataFrame:
    """Semi-join the table to ``target_urls`` on ``url``. Spark broadcasts a small URL set, so the table is not shuffled."""
    return table.join(target_urls.select("url"), "url", "left_semi")


def with_stored_row(updates: DataFrame, stored_rows: DataFrame, name: str) -> DataFrame:
    """Add the stored row for each update's URL as the struct column ``name``."""
    return updates.join(
        stored_rows.selectExpr("url", f"struct(*) AS {name}"), "url", "left"
    )


def get_stored_child_ids(child_table: DataFrame, products: DataFrame) -> DataFrame:
    """Return the ``id`` and ``product_id`` of the stored child rows that belong to these products."""
    product_ids = products.selectExpr("id AS product_id")
    return lookup(
        child_table.select("id", "product_id"), product_ids, "product_id", "left_semi"
    )


def build_child_rows(
    merged: DataFrame, name: str, replaced_rows: DataFrame
) -> DataFrame:
    """Explode the merged products' list column ``name`` into child rows, with ids ascending in list order.

    A product reuses the ids of its ``replaced_rows`` if they are consecutive and there are enough of them, so ids
    stay stable when a merge is repeated.
    """
    reusable_ids = replaced_rows.groupBy("product_id").agg(
        expr("min(id) AS first_held"),
        expr("if(min(id) + (count(*) - 1) = max(id), count(*), 0) AS ids_held"),
    )
    with_reusable_ids = merged.withColumnRenamed("id", "product_id").join(
        reusable_ids, "product_id", "left"
    )
    entries = with_reusable_ids.selectExpr(
        "product_id",
        f"if(array_size({name}) <= ids_held, first_held, first_id_of_{name}) AS first_id",
        f"posexplode({name}) AS (index, entry)",
    )
    return entries.selectExpr("first_id + index AS id", "product_id", "entry.*")


def _clean_specifications() -> Column:
    """Keep the first entry for each non-null key, with its ``position`` in the original list."""
    with_positions = transform(
        "specifications", lambda entry, index: entry.withField("position", index)
    )
    return deduplicate_by_field(
        F.filter(with_positions, lambda entry: isnotnull(entry["spec_key"])), "spec_key"
    )


def _clean_images() -> Column:
    return F.filter("images", lambda image: isnotnull(image["image_url"]))


_CLEANERS = {"specifications": _clean_specifications, "images": _clean_images}
