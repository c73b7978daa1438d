"""Build each model's training examples: ``features``, ``label`` and ``fold``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    get,
    isnotnull,
    lit,
    pmod,
    substring_index,
    transform,
    xxhash64,
)

from shopsift.functions.products import PATH_SEPARATOR
from shopsift.functions.text import match_key, null_if_empty, words
from shopsift.models.voting import assign_fold
from shopsift.operators.page import Page, extract, deduplicate_fetches

# Number of hash buckets for specifications. Bounds the row size regardless of how many a product has.
NUM_SPEC_FEATURES = 1 << 14


def _prefix_values(prefix: str, values: Column) -> Column:
    return transform(values, lambda value: concat_ws(":", lit(prefix), value))


def _top_level_category() -> Column:
    return substring_index(null_if_empty(col("category_path")), PATH_SEPARATOR, 1)


def build_department_examples(products: DataFrame) -> DataFrame:
    """Build word features from each product's name, brand and short description, labelled by top-level category."""
    features = concat(
        words(concat_ws(" ", "name", "brand")),
        _prefix_values("text", words("short_desc")),
    )
    fold = assign_fold("id", isnotnull(_top_level_category()))
    return products.select(
        "id",
        fold.alias("fold"),
        _top_level_category().alias("label"),
        features.alias("features"),
    )


def build_page_type_examples(pages: DataFrame) -> DataFrame:
    """Build hashed DOM structure features for non-empty fetches, labelled by page type. Folds are grouped by shop."""

    def extract_features(page: Page) -> dict[str, Column]:
        def hash_element(element: Column) -> Column:
            return xxhash64(
                get(elements, element["parent"])["tag"],
                element["tag"],
                element["classes"],
            )

        elements = page.elements("parent", "tag", "classes")
        return {"features": array_distinct(transform(elements, hash_element))}

    fetches = deduplicate_fetches(
        extract(pages.filter(col("html") != ""), extract_features)
    )
    fold = assign_fold("site_id", lit(True))
    return fetches.select(
        "fetch_id", fold.alias("fold"), col("page_type").alias("label"), "features"
    )


def build_price_examples(products: DataFrame, specs: DataFrame) -> DataFrame:
    """Build product features from name words, brand, categories and specifications, with regular price as target."""
    spec_bucket = pmod(
        xxhash64(match_key("spec_key"), match_key("spec_value")), lit(NUM_SPEC_FEATURES)
    )
    spec_sets = specs.groupBy(col("product_id").alias("id")).agg(
        collect_set(spec_bucket).alias("specs")
    )
    features = concat(
        words("name"),
        _prefix_values("brand", array(match_key("brand"))),
        _prefix_values("department", array(_top_level_category())),
        _prefix_values("path", array("category_path")),
        _prefix_values("spec", coalesce("specs", array())),
    )
    fold = assign_fold("id", col("price_regular") > 0)
    products_with_specs = products.join(spec_sets, "id", "left")
    return products_with_specs.select(
        "id", fold.alias("fold"), "price_regular", features.alias("features")
    )
