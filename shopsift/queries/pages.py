"""Queries for page ingestion, HTML element extraction and selector rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopsift.operators import audits, elements, rules
from shopsift.plans import intake, selectors
from shopsift.sources.scratch import scratch_path
from shopsift.sources.store import Store
from shopsift.sources.tables import read_table, read_tables, table_path


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fetched pages into a page store, quarantining rejected ones, and return each fetch's validation result."""
    store = Store(spark, scratch_path(spark, "page-store"))
    intake.ingest_pages(store, table_path(data_dir, "fetched_pages"))
    all_pages = store.read(intake.PAGES).unionByName(store.read(intake.REFUSED_PAGES))
    fetch_date = col("fetched_at").cast("date").alias("fetch_date")
    return all_pages.select(
        "fetch_id", "site_id", "url", fetch_date, "copies", "chars", "verdict"
    )


def shred_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each fetched page into one row per element, with its position in the DOM tree."""
    return elements.explode_elements(read_table(spark, data_dir, "fetched_pages"))


def element_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw text, stripped text and outer HTML of every title and heading."""
    return elements.extract_element_texts(read_table(spark, data_dir, "fetched_pages"))


def _read_pages_and_rules(
    spark: SparkSession, data_dir: str, rule_set: str | None
) -> tuple[DataFrame, DataFrame]:
    pages, all_rules = read_tables(spark, data_dir, "fetched_pages", "selector_rules")
    return pages, rules.filter_by_rule_sets(all_rules, rule_set)


def load_selector_rules(
    spark: SparkSession, data_dir: str, rule_set: str | None = None
) -> DataFrame:
    """Publish the valid rules as YAML files and return each rule with its validation result and evaluation order."""
    selected_rules = rules.filter_by_rule_sets(
        read_table(spark, data_dir, "selector_rules"), rule_set
    )
    return selectors.publish_rules(selected_rules, scratch_path(spark, "rule-sets"))


def match_selectors(
    spark: SparkSession, data_dir: str, rule_set: str | None = None
) -> DataFrame:
    """Return the elements matched by each valid rule on each fetched page."""
    return rules.match_selectors(*_read_pages_and_rules(spark, data_dir, rule_set))


def first_match_fields(
    spark: SparkSession, data_dir: str, rule_set: str | None = None
) -> DataFrame:
    """Extract the first matching value per rule set, fetched page and field."""
    return rules.extract_first_match_fields(
        *_read_pages_and_rules(spark, data_dir, rule_set)
    )


def selector_coverage(
    spark: SparkSession, data_dir: str, rule_set: str | None = None
) -> DataFrame:
    """Count how often each valid rule matches and is the first match, to identify dead and shadowed rules."""
    return rules.compute_selector_coverage(
        *_read_pages_and_rules(spark, data_dir, rule_set)
    )


def compare_rule_sets(
    spark: SparkSession, data_dir: str, old: str = "current", new: str = "trial"
) -> DataFrame:
    """Compare two rule sets per shop and field, reporting the values kept, changed, gained and lost under ``new``."""
    return rules.compare_rule_sets(
        *read_tables(spark, data_dir, "fetched_pages", "selector_rules"), old, new
    )


def extraction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute field fill rates per run and flag shops where a redesign broke extraction."""
    return audits.detect_extraction_drift(read_table(spark, data_dir, "fetched_pages"))


def induce_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each shop's name, brand and price selectors from the stored products and write them to files."""
    pages, products = read_tables(spark, data_dir, "fetched_pages", "products")
    return selectors.induce_selectors(
        pages, products, scratch_path(spark, "induced-selectors")
    )
