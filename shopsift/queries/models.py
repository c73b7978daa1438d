"""Queries that train and evaluate models on an 80/20 train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsift.models import examples
from shopsift.plans.training import train_classifier, train_price_model
from shopsift.sources.scratch import scratch_path
from shopsift.sources.tables import read_table, read_tables


def predict_department(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict each product's top-level category, training on the products that already have one."""
    examples_df = examples.build_department_examples(
        read_table(spark, data_dir, "products")
    )
    return train_classifier(
        examples_df, model_path or scratch_path(spark, "department-model")
    )


def predict_page_type(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict the type of each fetched page from its markup alone."""
    examples_df = examples.build_page_type_examples(
        read_table(spark, data_dir, "fetched_pages")
    )
    return train_classifier(
        examples_df, model_path or scratch_path(spark, "page-type-model")
    )


def estimate_price(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Estimate each product's price, to impute missing prices and detect incorrectly parsed ones."""
    examples_df = examples.build_price_examples(
        *read_tables(spark, data_dir, "products", "product_specs")
    )
    return train_price_model(
        examples_df, model_path or scratch_path(spark, "price-model")
    )
