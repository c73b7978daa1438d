"""Import nested JSON product exports to migrate existing crawls into the catalogue."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, raise_error

from shopsift.functions import urls
from shopsift.functions.products import content_hash
from shopsift.operators import catalog as views
from shopsift.operators import merge
from shopsift.operators.groups import get_latest_per_key, lookup, union_all
from shopsift.operators.ids import reserve_ids, get_used_ids
from shopsift.plans.catalog import PRODUCT_TABLES, read_with_referencing_tables
from shopsift.sources.exports import read_documents
from shopsift.sources.scratch import materialize
from shopsift.sources.store import Append, Store
from shopsift.sources.tables import create_empty_table

log = logging.getLogger(__name__)

_TIMESTAMP_COLUMNS = ("first_seen_at", "last_seen_at", "crawled_at")


def import_products(catalog: Store, path: str) -> dict[str, int]:
    """Insert exported products and categories whose URLs are not yet in the catalogue, in a single commit.

    Source IDs are not preserved because they are not unique across exports. Documents are deduplicated by URL,
    keeping the most recently crawled. Returns the number of rows loaded into each table.
    """
    documents = get_latest_per_key(
        _read_products(catalog, path), ["url"], ["crawled_at", "last_seen_at", "id"]
    )
    documents = materialize(documents.drop("id"))
    tables = read_with_referencing_tables(
        catalog, "categories"
    ) | read_with_referencing_tables(catalog, "products")
    new_documents = documents.join(tables["products"], "url", "left_anti")
    categories = _build_new_categories(new_documents, tables)
    category_ids = union_all([tables["categories"], categories]).selectExpr(
        "url AS category_url", "id AS category_id"
    )

    id_requests = {
        f"first_id_of_{key}": (f"array_size({key})", tables[table])
        for key, table in merge.CHILD_TABLES.items()
    }
    id_requests["id"] = ("1", get_used_ids(tables, "products"))
    categorized = lookup(
        new_documents, category_ids, "category_url", "left"
    ).withColumn("hash_content", content_hash())
    products, _ = reserve_ids(
        merge.drop_invalid_list_entries(categorized), ["url"], **id_requests
    )
    inserts = {"categories": categories, "products": products}
    for name, table in merge.CHILD_TABLES.items():
        inserts[table] = merge.build_child_rows(
            products, name, create_empty_table(catalog.spark, table)
        )

    counts = {table: df.count() for table, df in inserts.items()}
    if any(counts.values()):
        catalog.commit({table: Append(df) for table, df in inserts.items()})
    log.info("imported %s", counts)
    return counts


def _read_products(catalog: Store, path: str) -> DataFrame:
    """Read documents using the library's JSON export schema and flatten them into records."""
    products, specs, images, categories = (
        create_empty_table(catalog.spark, name)
        for name in (*PRODUCT_TABLES, "categories")
    )
    schema = views.to_nested_export(
        views.with_details(products, categories, specs, images)
    ).schema
    documents = read_documents(catalog.spark, path, schema)

    def require_non_null(name: str) -> Column:
        return coalesce(
            name, raise_error(f"{path} is no product export: {name} is missing")
        ).alias(name)

    def transform_array(name: str, fields: str) -> Column:
        return expr(
            f"transform(coalesce({name}, array()), e -> struct({fields})) AS {name}"
        )

    return documents.select(
        require_non_null("url"),
        require_non_null("name"),
        *"id brand model product_code canonical_url slug category_path".split(),
        *"availability warranty_info shipping_info".split(),
        *(f"{group}.*" for group in ("pricing", "descriptions", "rating", "seo")),
        *(
            col(f"timestamps.{name}").cast("timestamp_ntz").alias(name)
            for name in _TIMESTAMP_COLUMNS
        ),
        *(
            col(f"category.{name}").alias(f"category_{name}")
            for name in ("url", "name")
        ),
        transform_array(
            "specifications",
            "e.key AS spec_key, e.value AS spec_value, e.`group` AS spec_group",
        ),
        transform_array(
            "images",
            "e.url AS image_url, e.alt AS alt, e.position AS position, e.is_primary AS is_primary",
        ),
    )


def _build_new_categories(
    documents: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    grouped_by_url = documents.filter("category_url IS NOT NULL").groupBy(
        col("category_url").alias("url")
    )
    new_categories = grouped_by_url.agg(
        coalesce(F.min("category_name"), lit("")).alias("name")
    )
    new_categories = new_categories.join(tables["categories"], "url", "left_anti")
    derived_columns = {
        "canonical_url": urls.normalize(col("url")),
        "slug": urls.extract_slug("url"),
        "is_active": lit(True),
    }
    return reserve_ids(
        new_categories.withColumns(derived_columns),
        ["url"],
        id=("1", get_used_ids(tables, "categories")),
    )[0]
