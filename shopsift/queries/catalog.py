"""Queries that create, update, validate and summarize the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    lit,
    sort_array,
)

from shopsift.functions.products import PRICE_COLUMNS
from shopsift.operators import catalog as views
from shopsift.operators import constraints, duplicates, hierarchy, matching
from shopsift.operators.groups import lookup, union_all
from shopsift.operators.merge import CHILD_TABLES
from shopsift.operators.sequences import with_row_number
from shopsift.plans import catalog as jobs
from shopsift.plans import intake
from shopsift.sources.schemas import CATALOG_TABLES
from shopsift.sources.scratch import materialize, scratch_path
from shopsift.sources.store import Store
from shopsift.sources.tables import read_table, read_tables, table_path


def init_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's column count and its row counts after the initial load, a rerun and a reset."""
    location = scratch_path(spark, "catalog")
    stages = {
        "rows_loaded": jobs.init_catalog(spark, location, load_from=data_dir),
        "rows_after_rerun": jobs.init_catalog(spark, location, load_from=data_dir),
        "rows_after_reset": jobs.init_catalog(spark, location, reset=True),
    }

    def compute_table_stats(table: str) -> DataFrame:
        stage_rows = union_all(
            catalog.read(table).select(lit(stage).alias("stage"))
            for stage, catalog in stages.items()
        )
        return stage_rows.agg(
            lit(table).alias("table_name"),
            lit(len(stages["rows_after_reset"].read(table).columns)).alias(
                "column_count"
            ),
            *[count_if(col("stage") == stage).alias(stage) for stage in stages],
        )

    return union_all(map(compute_table_stats, CATALOG_TABLES))


def catalog_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's size and its five most recently crawled products."""
    return views.summarize_catalog(
        *read_tables(spark, data_dir, "products", "categories")
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scraped records and return all products with their ``action``: inserted, updated or kept."""
    catalog = jobs.create_temp_catalog(spark, data_dir, "products")
    merge_result = jobs.merge_records(
        catalog, read_table(spark, data_dir, "scraped_products").drop(*CHILD_TABLES)
    )
    products = catalog.read("products")
    with_action = products.join(
        merge_result.rows.select("id", "action"), "id", "left"
    ).fillna("kept", "action")
    return with_action.select(
        "url", "id", "action", *products.drop("url", "id").columns
    )


def _get_child_rows_after_merge(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Merge the scraped records and return one child table's rows with their product URL and origin."""
    catalog = jobs.create_temp_catalog(spark, data_dir, "products", CHILD_TABLES[name])
    records = read_table(spark, data_dir, "scraped_products").drop(
        *CHILD_TABLES.keys() - {name}
    )
    merged = jobs.merge_records(catalog, records).rows
    replaced = merged.filter(isnotnull(name)).selectExpr("id", "'scraped' AS origin")
    products = (
        catalog.read("products")
        .select("id", "url")
        .join(replaced, "id", "left")
        .fillna("stored", "origin")
    )
    return lookup(
        catalog.read(CHILD_TABLES[name]),
        products.withColumnRenamed("id", "product_id"),
        "product_id",
    )


def replace_product_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the specifications of re-scraped products and return all specifications, one value per key."""
    specs = _get_child_rows_after_merge(spark, data_dir, "specifications")
    return specs.select(
        "url", "spec_key", "spec_value", "spec_group", "position", "origin"
    )


def replace_product_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the images of re-scraped products and return all images, numbered per product."""
    images = materialize(_get_child_rows_after_merge(spark, data_dir, "images"))
    numbered = with_row_number(images, ["product_id"], ["id"], "image_no", start=0)
    return numbered.select(
        "url",
        col("image_no").cast("int"),
        "image_url",
        "alt",
        "position",
        "is_primary",
        "origin",
    )


def record_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the scraped records, record their prices and return the price history with new rows flagged."""
    catalog = jobs.create_temp_catalog(spark, data_dir, "products", "price_history")
    records = read_table(spark, data_dir, "scraped_products").drop(*CHILD_TABLES)
    existing_history = catalog.read("price_history").selectExpr("id", "false AS is_new")
    jobs.merge_records(catalog, records)
    jobs.record_prices(catalog, records)

    product_urls = catalog.read("products").selectExpr("id AS product_id", "url")
    history = (
        catalog.read("price_history").join(existing_history, "id", "left").fillna(True)
    )
    return lookup(history, product_urls, "product_id").select(
        "url", "recorded_at", *PRICE_COLUMNS, "is_new"
    )


def fill_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category path before and after populating it from the category tree."""
    catalog = jobs.create_temp_catalog(spark, data_dir, "categories", "products")
    before = catalog.read("products").selectExpr(
        "id", "category_id", "category_path AS old_path"
    )
    jobs.fill_category_paths(catalog)
    return before.join(catalog.read("products").select("id", "category_path"), "id")


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each scraped record and return one row per record with its validation errors."""
    store = Store(spark, scratch_path(spark, "record-store"))
    intake.validate_records(store, table_path(data_dir, "scraped_products"))
    return union_all(
        [store.read(intake.RECORDS), store.read(intake.REFUSED_RECORDS)]
    ).select(
        "record_id",
        isnull("problems").alias("accepted"),
        coalesce("problems", array()).alias("problems"),
    )


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the length, foreign key and unique constraints on the six catalogue tables."""
    return constraints.build_constraint_report(
        dict(zip(CATALOG_TABLES, read_tables(spark, data_dir, *CATALOG_TABLES)))
    )


def purge_gone_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete products whose pages are gone and return deleted and remaining child row counts per original product."""
    catalog = jobs.create_temp_catalog(spark, data_dir, *jobs.PRODUCT_TABLES)
    before = views.with_child_counts(*map(catalog.read, jobs.PRODUCT_TABLES))
    before = before.select(
        "id",
        "url",
        col("spec_count").alias("specs"),
        col("image_count").alias("images"),
    )
    jobs.purge_gone_products(catalog, read_table(spark, data_dir, "crawl_logs"))

    products, specs, images = map(catalog.read, jobs.PRODUCT_TABLES)
    joined = before.join(
        products.select("id", lit(True).alias("is_kept")), "id", "left"
    )
    return views.with_child_counts(joined, specs, images).select(
        "id",
        "url",
        isnull("is_kept").alias("deleted"),
        (col("specs") - col("spec_count")).alias("specs_deleted"),
        (col("images") - col("image_count")).alias("images_deleted"),
        col("spec_count").alias("specs_left"),
        col("image_count").alias("images_left"),
    )


def spec_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each specification per category."""
    return views.compute_spec_facets(
        *read_tables(spark, data_dir, "products", "product_specs")
    )


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root, depth and ancestors, flagging orphans and cycles."""
    return hierarchy.build_category_tree(read_table(spark, data_dir, "categories"))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate products, brands and prices over each category and its descendants."""
    return hierarchy.roll_up_categories(
        *read_tables(spark, data_dir, "categories", "products")
    )


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that share a normalized URL and identify which one to keep."""
    return duplicates.find_duplicate_products(read_table(spark, data_dir, "products"))


def merge_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate products and return each remaining product with its merged URLs and child row counts."""
    catalog = jobs.create_temp_catalog(
        spark, data_dir, *jobs.PRODUCT_TABLES, "price_history"
    )
    jobs.merge_duplicate_products(catalog)
    duplicate_groups = catalog.read(jobs.MERGED_PRODUCTS).groupBy(
        col("keep_id").alias("id")
    )
    history_counts = (
        catalog.read("price_history").groupBy(col("product_id").alias("id")).count()
    )
    products = views.with_child_counts(*map(catalog.read, jobs.PRODUCT_TABLES)).join(
        history_counts, "id", "left"
    )
    return products.join(
        duplicate_groups.agg(sort_array(collect_list("url")).alias("urls")),
        "id",
        "left",
    ).selectExpr(
        *"id url first_seen_at last_seen_at".split(),
        "coalesce(urls, array()) AS merged_urls",
        "spec_count",
        "image_count",
        "coalesce(count, 0) AS history_count",
    )


def refile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category before and after recategorizing it from its page's breadcrumb."""
    catalog = jobs.create_temp_catalog(spark, data_dir, "categories", "products")
    return jobs.recategorize_products(
        catalog, read_table(spark, data_dir, "fetched_pages")
    )[0]


def canonical_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each product's canonical URL chain, flagging cycles and dangling references."""
    return duplicates.resolve_canonical_chains(read_table(spark, data_dir, "products"))


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored products that represent the same item."""
    return duplicates.cluster_products(read_table(spark, data_dir, "products"))


def match_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each product to an offer in another shop whose name has at least 70% token overlap."""
    return matching.match_names(read_table(spark, data_dir, "products"))
