"""Ingest batches of pages and records, quarantining invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, md5, size, struct, unhex, when

from shopsift.operators import products
from shopsift.operators.constraints import page_validation_status, with_violations
from shopsift.operators.groups import broadcast_if_small, union_all
from shopsift.operators.page import deduplicate_fetches
from shopsift.sources.scratch import materialize
from shopsift.sources.selector_config import Selectors
from shopsift.sources.store import Store
from shopsift.sources.tables import read_with_schema_check

PAGES = "fetched_pages"
REFUSED_PAGES = "page_quarantine"
RECORDS = "scraped_products"
REFUSED_RECORDS = "record_quarantine"


def ingest_pages(store: Store, input_path: str) -> None:
    """Deduplicate and append new fetches with their validation status (``verdict``) and row count (``copies``)."""
    fetches = _get_new_rows(
        read_with_schema_check(store.spark, input_path, PAGES),
        "fetch_id",
        store,
        PAGES,
        REFUSED_PAGES,
    )
    validated = fetches.withColumns(
        {"verdict": page_validation_status(), "chars": length("html")}
    )
    routed = validated.withColumn(
        "table", when(col("verdict") == "ok", PAGES).otherwise(REFUSED_PAGES)
    )
    # Most jobs read a single page type, so sorting by it lets them skip the HTML of other types.
    routed = routed.sortWithinPartitions("table", "page_type", "site_id")
    store.commit(
        store.route(routed, dict.fromkeys((PAGES, REFUSED_PAGES), validated.columns))
    )


def validate_records(store: Store, input_path: str) -> None:
    """Validate new records, appending valid ones unchanged and quarantining the rest with their ``problems``."""
    incoming = read_with_schema_check(store.spark, input_path, RECORDS)
    validated = with_violations(
        _get_new_rows(incoming, "record_id", store, RECORDS, REFUSED_RECORDS).drop(
            "copies"
        )
    )
    routed = validated.withColumn(
        "table", when(size("problems") == 0, RECORDS).otherwise(REFUSED_RECORDS)
    )
    store.commit(
        store.route(
            routed, {RECORDS: incoming.columns, REFUSED_RECORDS: validated.columns}
        )
    )


def parse_products(
    pages: DataFrame, unparsed_path: str, selectors: Selectors | None = None
) -> DataFrame:
    """Return one record per successfully parsed product fetch and write unparsed fetches to ``unparsed_path``.

    Duplicates are detected from fetch IDs alone, so only duplicated records are shuffled.
    """
    parsed = materialize(products.parse_product_pages(pages, selectors))
    products.get_unparsed_pages(parsed).write.parquet(unparsed_path)
    records = parsed.filter(products.is_product_record()).select(
        *products.RECORD_COLUMNS
    )
    duplicate_ids = broadcast_if_small(
        materialize(parsed.groupBy("fetch_id").count().filter("count > 1"))
    )
    unique_records, duplicate_records = (
        records.join(duplicate_ids, "fetch_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_records.union(deduplicate_fetches(duplicate_records))


def _get_new_rows(
    incoming: DataFrame, key: str, store: Store, *tables: str
) -> DataFrame:
    """Return one incoming row per key not already in ``tables``, with the key's row count in ``copies``.

    Only keys and row positions are aggregated. The wide rows are then joined to the few duplicate or existing keys,
    which avoids shuffling them unless there are too many such keys to broadcast.
    """
    row_position = struct(
        "_metadata.row_index", unhex(md5("_metadata.file_path")).alias("file")
    )
    with_position = incoming.withColumn("place", row_position)
    existing_keys = [
        store.read(table).select(key) for table in tables if table in store
    ]
    agg_exprs = [
        "count(place) AS copies",
        "min(place) AS first_place",
        "bool_or(place IS NULL) AS is_known",
    ]
    key_stats = (
        union_all([with_position.select(key, "place"), *existing_keys])
        .groupBy(key)
        .agg(*map(expr, agg_exprs))
    )
    joined = with_position.join(
        broadcast_if_small(
            materialize(key_stats.filter("copies > if(is_known, 0, 1)"))
        ),
        key,
        "left",
    )
    new_rows = joined.filter("copies IS NULL OR (NOT is_known AND place = first_place)")
    return new_rows.selectExpr(*incoming.columns, "coalesce(copies, 1) AS copies")
