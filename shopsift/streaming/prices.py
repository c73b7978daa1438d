"""Detect price changes in a stream of scraped records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from shopsift.functions.products import PRICE_COLUMNS
from shopsift.functions.times import epoch_micros
from shopsift.operators.groups import get_latest_per_key, lookup, union_all
from shopsift.operators.merge import build_host_filter
from shopsift.operators.sequences import SkewAwareWindow, previous
from shopsift.sources.scratch import materialize
from shopsift.sources.store import (
    Append,
    Change,
    Replace,
    Store,
    DeleteInsert,
    sort_by_lookup_key,
)
from shopsift.streaming.runner import start_commit_stream

PRICE_CHANGES = "price_changes"
_SEEN_PRICES = "seen_prices"
_START_PRICES = "start_prices"
_ORDER_COLUMNS = ("crawled_at", "record_id")


def start_price_changes_stream(
    records: DataFrame,
    products: DataFrame,
    location: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the ``PRICE_CHANGES`` table of records whose prices differ from the previous record for their URL.

    A URL's first record is compared with a snapshot of ``products`` taken in the stream's first batch, so records may
    be merged into the catalogue concurrently. A late record can affect whether its successor counts as a change, so
    each batch re-evaluates a URL's records from its earliest new record onward.
    """

    def build_changes(store: Store, batch: DataFrame) -> dict[str, Change]:
        timestamped = batch.withColumn("at", epoch_micros("crawled_at"))
        prices = struct(*PRICE_COLUMNS)
        # Older files can be skipped: an unchanged record has the same prices as the preceding change.
        recent = store.read(_SEEN_PRICES, like=timestamped).filter(
            col("at") >= timestamped.agg(F.min("at")).first()[0]
        )
        # Baseline prices have no timestamp, so they sort before all records.
        baseline = (
            store.read(_START_PRICES)
            if _START_PRICES in store
            else products.select("url", *PRICE_COLUMNS)
        )
        history = union_all(
            [recent, store.read(PRICE_CHANGES, like=batch), baseline]
        ).filter(build_host_filter(batch))
        affected = materialize(
            _get_affected_records(batch, history.select(*batch.columns))
        )
        with_previous = (
            SkewAwareWindow.of(affected, ["url"], _ORDER_COLUMNS)
            .scan(old=previous(prices))
            .rows
        )
        changed = with_previous.filter(
            col("is_open") & ~prices.eqNullSafe(col("old"))
        ).selectExpr(
            *batch.columns,
            "old.price_regular AS old_regular",
            "old.price_promo AS old_promo",
        )
        recomputed = DeleteInsert(
            affected.filter("is_open").select("record_id"), sort_by_lookup_key(changed)
        )
        initial_changes = (
            {}
            if _START_PRICES in store
            else {_START_PRICES: Replace(baseline.orderBy("url"))}
        )
        return {
            **initial_changes,
            _SEEN_PRICES: Append(timestamped.distinct()),
            PRICE_CHANGES: recomputed,
        }

    price_stream = records.select("record_id", "url", "crawled_at", *PRICE_COLUMNS)
    return start_commit_stream(
        price_stream, location, PRICE_CHANGES, build_changes, every
    )


def _get_affected_records(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return the records to evaluate (``is_open``), plus the row immediately preceding them for each URL."""
    lower_bounds = batch.groupBy("url").agg(
        F.min(struct(*_ORDER_COLUMNS)).alias("since")
    )
    url_history = (
        lookup(history, lower_bounds, "url")
        .withColumn("is_open", struct(*_ORDER_COLUMNS) >= col("since"))
        .drop("since")
    )
    combined = url_history.unionByName(batch.withColumn("is_open", lit(True)))
    # Each ``is_open`` record forms its own group, which deduplicates it; a URL's earlier rows share one group.
    grouped = combined.withColumn("group", when(col("is_open"), col("record_id")))
    return get_latest_per_key(grouped, ["url", "group"], _ORDER_COLUMNS).drop("group")
