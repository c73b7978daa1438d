"""Views of the stored catalogue: status summary, facets and denormalized product exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    left,
    lit,
    sort_array,
    struct,
    transform,
)

from shopsift.functions.text import contains_like, match_key, or_empty
from shopsift.functions.times import epoch_micros, iso_format
from shopsift.operators.groups import lookup, union_all
from shopsift.operators.sequences import take_first_n_per_key, with_row_number

# The columns of the flat product export and of the category export, in order.
FLAT_PRODUCT_COLUMNS = (
    "id name brand model product_code url category_name category_path price_regular price_promo discount_percent "
    "availability warranty_info rating_avg review_count short_desc specifications image_urls crawled_at"
).split()
CATEGORY_COLUMNS = (
    "id name url slug parent_id level breadcrumb_path is_active created_at".split()
)
CATEGORY_SORT_COLUMNS = ("level", "name", "id")


def get_latest_products(
    products: DataFrame, limit: int, crawled_at: Column | str = "crawled_at"
) -> DataFrame:
    """Return the ``limit`` most recently crawled products (all if 0) with a 1-based ``row_no``.

    Products that were never crawled sort last, and ties are broken by URL.
    """
    order_by = [isnull(crawled_at), -epoch_micros(crawled_at), "url"]
    return (
        take_first_n_per_key(products, [], order_by, limit, "row_no")
        if limit > 0
        else with_row_number(products, [], order_by, "row_no")
    )


def with_child_counts(
    products: DataFrame, specs: DataFrame, images: DataFrame
) -> DataFrame:
    """Add each product's ``spec_count`` and ``image_count``."""
    children = union_all(
        [
            specs.select("product_id", lit(True).alias("is_spec")),
            images.select("product_id"),
        ]
    )
    counts = children.groupBy(col("product_id").alias("id")).agg(
        count("is_spec").alias("spec_count"),
        count_if(isnull("is_spec")).alias("image_count"),
    )
    return products.join(counts, "id", "left").fillna(0, ["spec_count", "image_count"])


def filter_by_category_name(
    products: DataFrame, categories: DataFrame, pattern: str
) -> DataFrame:
    """Return products whose category name contains ``pattern`` (case-insensitive, with ``%`` and ``_`` wildcards)."""
    matching_categories = categories.filter(contains_like("name", pattern)).select(
        col("id").alias("category_id")
    )
    return lookup(
        products.filter(isnotnull("category_id")),
        matching_categories,
        "category_id",
        "left_semi",
    )


def summarize_catalog(
    products: DataFrame,
    categories: DataFrame,
    num_recent: int = 5,
    name_length: int = 60,
) -> DataFrame:
    """Return one row with both tables' row counts and the URLs and truncated names of the most recent products."""
    short_name = concat(left("name", lit(name_length)), lit("...")).alias("name")
    recent_products = sort_array(collect_list(struct("row_no", "url", short_name)))
    return (
        get_latest_products(products, num_recent)
        .agg(recent_products.alias("recent"))
        .select(
            products.groupBy().count().scalar().alias("total_products"),
            categories.groupBy().count().scalar().alias("total_categories"),
            col("recent.url").alias("recent_urls"),
            col("recent.name").alias("recent_names"),
        )
    )


def compute_spec_facets(
    products: DataFrame, specs: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the most frequent values per category and specification, ignoring case and surrounding whitespace."""
    normalized_specs = specs.select(
        "product_id",
        match_key("spec_key").alias("facet"),
        match_key("spec_value").alias("value"),
    )
    product_categories = products.filter(isnotnull("category_id")).select(
        col("id").alias("product_id"), "category_id"
    )
    # A null value represents the facet total. It has the highest product count, so it ranks first.
    value_or_total = explode(array("value", lit(None))).alias("facet_value")
    facet_key = ["category_id", "facet"]
    counts = (
        lookup(normalized_specs.dropna(), product_categories, "product_id")
        .select(*facet_key, "product_id", value_or_total)
        .groupBy(*facet_key, "facet_value")
        .agg(count_distinct("product_id").alias("products"))
    )
    top_values = take_first_n_per_key(
        counts, facet_key, [-col("products"), "facet_value"], top_n + 1, "place"
    )
    facet_products = (
        F.max("products").over(Window.partitionBy(*facet_key)).alias("facet_products")
    )
    ranked = top_values.select(
        *facet_key,
        "facet_value",
        "products",
        facet_products,
        (col("place") - 1).alias("place"),
    )
    return ranked.filter(col("place") > 0)


def with_details(
    products: DataFrame, categories: DataFrame, specs: DataFrame, images: DataFrame
) -> DataFrame:
    """Add each product's ``category`` as a struct, and its ``specifications`` and ``images`` as arrays."""
    category_lookup = categories.select(
        col("id").alias("category_id"), struct("id", "name", "url").alias("category")
    )
    spec = expr("struct(spec_key AS key, spec_value AS value, spec_group AS `group`)")
    image = struct(col("image_url").alias("url"), "alt", "position", "is_primary")
    return (
        lookup(products, category_lookup, "category_id", "left")
        .join(_collect_per_product(specs, spec, "specifications"), "id", "left")
        .join(_collect_per_product(images, image, "images"), "id", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("specifications", "images")}
        )
    )


def _collect_per_product(
    children: DataFrame, entry: Column, output_col: str
) -> DataFrame:
    """Collect each product's entries, sorted by position and ID. The export needs the whole array in one cell."""
    sortable_entry = struct(isnull("position"), "position", "id", entry.alias("entry"))
    collected = children.groupBy("product_id").agg(
        sort_array(collect_list(sortable_entry))["entry"].alias(output_col)
    )
    return collected.withColumnRenamed("product_id", "id")


def to_flat_export(product_details: DataFrame) -> DataFrame:
    """Flatten the output of :func:`with_details` to the CSV export schema."""
    spec_pairs = transform(
        "specifications",
        lambda spec: concat(spec["key"], lit(": "), or_empty(spec["value"])),
    )
    flat_cols = {
        "category_name": col("category.name"),
        "specifications": array_join(spec_pairs, "; "),
        "image_urls": array_join("images.url", "; "),
        "crawled_at": iso_format(col("crawled_at")),
    }
    return (
        product_details.withColumns(flat_cols).select(*FLAT_PRODUCT_COLUMNS).fillna("")
    )


def to_nested_export(product_details: DataFrame) -> DataFrame:
    """Convert the output of :func:`with_details` to the JSON export schema."""
    timestamps = [
        iso_format(col(name)).alias(name)
        for name in ("first_seen_at", "last_seen_at", "crawled_at")
    ]
    return product_details.select(
        *"id name brand model product_code url canonical_url slug category category_path".split(),
        struct("price_regular", "price_promo", "discount_percent").alias("pricing"),
        struct("short_desc", "full_desc_html").alias("descriptions"),
        "availability",
        "warranty_info",
        "shipping_info",
        struct("rating_avg", "rating_count", "review_count").alias("rating"),
        struct("meta_title", "meta_desc").alias("seo"),
        "specifications",
        "images",
        struct(*timestamps).alias("timestamps"),
    )


def to_category_export(categories: DataFrame) -> DataFrame:
    """Sort the categories and convert them to the export schema."""
    sorted_categories = categories.orderBy(*CATEGORY_SORT_COLUMNS)
    return sorted_categories.withColumn(
        "created_at", iso_format(col("created_at"))
    ).select(*CATEGORY_COLUMNS)
