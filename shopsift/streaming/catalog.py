"""Incrementally update the catalogue from a stream of pages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from shopsift.operators import merge, products
from shopsift.plans.catalog import prepare_merge
from shopsift.sources.scratch import materialize
from shopsift.sources.selector_config import Selectors
from shopsift.sources.store import Store, upsert
from shopsift.streaming.runner import Commit, start_commit_stream

PAGE_ERRORS = "stream_catalog_errors"
# Per-URL state: the source page of each field's value, the earliest page, and whether the stream inserted the product.
FIELD_TIMESTAMPS = "stream_catalog_moments"


def start_catalog_stream(
    pages: DataFrame,
    location: str,
    every: timedelta | None = None,
    selectors: Selectors | None = None,
) -> StreamingQuery:
    """Merge incoming product pages into the catalogue at ``location``, as if they arrived in event-time order."""
    return start_commit_stream(
        products.parse_product_pages(pages, selectors),
        location,
        "catalog",
        _build_commit,
        every,
    )


def _build_commit(catalog: Store, parsed: DataFrame) -> Commit:
    records = parsed.filter(products.is_product_record()).withColumnRenamed(
        "fetch_id", "record_id"
    )
    updates = merge.reduce_to_updates(records, with_moments=True).withColumn(
        "is_ours", lit(False)
    )
    host_filter = merge.build_host_filter(records)
    batch_urls = records.select("url").distinct()

    def read_affected_rows(table: str) -> DataFrame:
        return merge.filter_by_urls(catalog.read(table).filter(host_filter), batch_urls)

    if FIELD_TIMESTAMPS in catalog:
        updates = materialize(
            _nullify_stale_values(updates, read_affected_rows(FIELD_TIMESTAMPS))
        )
    prepared = prepare_merge(catalog, updates, read_affected_rows("products")).pruned()
    timestamps = prepared.rows.selectExpr(
        "url", "moments", "first_record", "is_ours OR action = 'inserted' AS is_ours"
    )
    errors = products.get_unparsed_pages(parsed)
    changes = {
        **prepared.changes,
        FIELD_TIMESTAMPS: upsert(timestamps, "url"),
        PAGE_ERRORS: upsert(errors, "fetch_id"),
    }
    return Commit(changes, prepared.notes(catalog))


def _nullify_stale_values(updates: DataFrame, field_timestamps: DataFrame) -> DataFrame:
    """Null out fields that an earlier batch set from the same or a newer page, so that the merge ignores them.

    A late page can still fill fields that newer pages lacked, and can backdate a product that the stream inserted.
    """
    fields = updates.schema["moments"].dataType.names
    latest_timestamps_sql = ", ".join(
        f"greatest(moments.{field}, known.moments.{field}) AS {field}"
        for field in fields
    )
    return merge.with_stored_row(updates, field_timestamps, "known").selectExpr(
        "url",
        *(
            f"if(moments.{field} <= known.moments.{field}, NULL, {field}) AS {field}"
            for field in fields
        ),
        "if(known.is_ours, least(first_record, known.first_record).crawled_at, NULL) AS first_seen_at",
        f"struct({latest_timestamps_sql}) AS moments",
        "least(first_record, known.first_record) AS first_record",
        "known.is_ours IS TRUE AS is_ours",
    )
