"""Match the crawl log stream against the page stream to find successful requests with a missing body."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from shopsift.functions.text import or_empty
from shopsift.functions.times import epoch_micros, to_micros, time_bucket_start
from shopsift.operators.groups import lookup, union_all
from shopsift.operators.logs import is_success
from shopsift.sources.store import Append, Change, Store, DeleteInsert
from shopsift.streaming.runner import start_commit_stream

MISSING_BODIES = "missing_bodies"
_SEEN_FETCHES = "seen_fetches"

# Page bodies have only been stored since this date.
PAGE_STORE_START = datetime(2024, 3, 18)

# ``at`` is the event time in epoch microseconds.
_REQUEST_COLUMNS = ("id", "session_id", "url", "crawled_at", "at")
_FETCH_COLUMNS = ("session_id", "url", "at", "has_body")
_SLOT_KEYS = ("session_id", "url", "slot")


def start_missing_bodies_stream(
    logs: DataFrame,
    pages: DataFrame,
    location: str,
    every: timedelta | None = None,
    since: datetime = PAGE_STORE_START,
    tolerance: timedelta = timedelta(seconds=60),
) -> StreamingQuery:
    """Maintain the ``MISSING_BODIES`` table of requests to retry, each with a ``reason``: lost or empty.

    A fetch matches a request with the same session and URL within ``tolerance``. A request stays listed until a
    matching fetch with a body arrives, however late. A stream-stream join could not retract rows in this way.
    """
    eligible_logs = logs.filter(
        is_success()
        & (col("crawled_at") >= lit(since.isoformat()).cast("timestamp_ntz"))
    )
    requests = eligible_logs.withColumn("at", epoch_micros("crawled_at")).select(
        *_REQUEST_COLUMNS
    )
    fetches = pages.withColumns(
        {"at": epoch_micros("fetched_at"), "has_body": or_empty("html") != ""}
    ).select(*_FETCH_COLUMNS)

    def build_changes(store: Store, batch: DataFrame) -> dict[str, Change]:
        new_requests = batch.filter("id IS NOT NULL").select(*_REQUEST_COLUMNS)
        new_fetches = batch.filter("id IS NULL").select(*_FETCH_COLUMNS)
        min_time, max_time = (
            time or 0 for time in batch.agg(F.min("at"), F.max("at")).first()
        )
        batch_keys = batch.select("session_id", "url").distinct()

        def read_in_range(table: str, like: DataFrame, margin: timedelta) -> DataFrame:
            """Read rows for the batch's keys within ``margin`` of its time range. Filter pushdown skips older files."""
            in_range = store.read(table, like).filter(
                col("at").between(
                    min_time - to_micros(margin), max_time + to_micros(margin)
                )
            )
            return lookup(
                in_range.select(*like.columns),
                batch_keys,
                batch_keys.columns,
                "left_semi",
            )

        pending = read_in_range(MISSING_BODIES, new_requests, tolerance)
        candidate_fetches = read_in_range(
            _SEEN_FETCHES, new_fetches, 2 * tolerance
        ).unionByName(new_fetches)
        unmatched = _find_unmatched_requests(
            new_requests.unionByName(pending).distinct(), candidate_fetches, tolerance
        )
        return {
            _SEEN_FETCHES: Append(new_fetches.distinct()),
            MISSING_BODIES: DeleteInsert(pending.select("id"), unmatched),
        }

    return start_commit_stream(
        union_all([requests, fetches]), location, MISSING_BODIES, build_changes, every
    )


def _find_unmatched_requests(
    requests: DataFrame, fetches: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return the requests that match no fetch with a body, avoiding a many-to-many join per URL.

    Time is bucketed into slots of length ``tolerance``. A fetch's match interval overlaps a prefix or a suffix of a
    slot, so all fetches combined cover it ``until`` one time and ``from`` another, giving one lookup row per slot.
    """
    slot_micros = to_micros(tolerance)
    event_time = col("at")
    fetch_slot = time_bucket_start(event_time, tolerance)
    exploded = fetches.withColumn(
        "slot",
        explode(array(fetch_slot - slot_micros, fetch_slot, fetch_slot + slot_micros)),
    )
    is_later = fetch_slot > col("slot")

    def aggregate_coverage(condition: Column) -> Column:
        until = F.max(when(condition & ~is_later, event_time + slot_micros))
        start = F.min(when(condition & is_later, event_time - slot_micros))
        return struct(until.alias("until"), start.alias("from"))

    slot_coverage = exploded.groupBy(*_SLOT_KEYS).agg(
        aggregate_coverage(lit(True)).alias("by_any"),
        aggregate_coverage(col("has_body")).alias("by_body"),
    )

    def is_covered(name: str) -> Column:
        return coalesce(
            (event_time <= col(name)["until"]) | (event_time >= col(name)["from"]),
            lit(False),
        )

    joined = lookup(
        requests.withColumn("slot", time_bucket_start(event_time, tolerance)),
        slot_coverage,
        _SLOT_KEYS,
        "left",
    )
    reason = when(is_covered("by_any"), "empty").otherwise("lost")
    return joined.filter(~is_covered("by_body")).select(
        *_REQUEST_COLUMNS, reason.alias("reason")
    )
