"""Streaming metrics from the crawl log.

By default there is no watermark: late rows always count, so state is never evicted and is stored in RocksDB.
Passing ``lateness`` sets a watermark, which drops rows later than that and keeps the state bounded.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from shopsift.functions import urls
from shopsift.functions.times import epoch_micros, from_epoch_micros
from shopsift.operators.logs import is_success
from shopsift.sources.store import Change, Store, DeleteInsert, upsert
from shopsift.streaming.runner import (
    format_interval,
    start_commit_stream,
    stream_writer,
    deduplicate_within_batches,
)

HOURLY_METRICS = "hourly_host_figures"
ALERTS = "host_alerts"
BURSTS = "session_bursts"
_BURST_SLOTS = "session_burst_slots"

TOO_MANY_REQUESTS = 429
# Set to true if a fetcher resends individual log rows millions of times. Adds Python overhead for every row.
HOT_IDS_SETTING = "spark.shopsift.hotLogIds"


def pass_on_new_urls(
    logs: DataFrame, location: str, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate by session and URL, and append each new pair to the Parquet table at ``location``."""
    keys = ["session_id", "url"]
    deduplicated = deduplicate_within_batches(
        logs.select(*keys, col("id").alias("log_id")), keys
    ).dropDuplicates(keys)
    return stream_writer(deduplicated, every).start(
        location, "parquet", checkpointLocation=f"{location}/_checkpoint"
    )


def keep_hourly_figures(
    logs: DataFrame,
    location: str,
    every: timedelta | None = None,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Maintain request counts, failure counts and response times per host and hour in the ``HOURLY_METRICS`` table."""
    requests = _deduplicate_requests(
        logs, lateness, urls.host("url").alias("host"), "status_code", "response_time"
    )
    metrics = requests.groupBy("host", window("event_time", "1 hour")).agg(
        count("*").alias("requests"),
        count_if(~is_success()).alias("failures"),
        avg("response_time").alias("mean_response"),
        F.max("response_time").alias("max_response"),
    )

    def build_changes(_: Store, updated: DataFrame) -> dict[str, Change]:
        return {HOURLY_METRICS: upsert(updated, "host", "window_start")}

    return start_commit_stream(
        _with_window_start(metrics), location, HOURLY_METRICS, build_changes, every
    )


def keep_error_alerts(
    logs: DataFrame,
    location: str,
    every: timedelta | None = None,
    lateness: timedelta | None = None,
    min_failures: int = 5,
    one_in: int = 5,
) -> StreamingQuery:
    """Maintain per-host failure alerts in the ``ALERTS`` table, over ten-minute windows sliding every five minutes.

    An alert requires at least ``min_failures`` failures and a failure rate of at least 1 / ``one_in``. A failure is
    a missing response, throttling or a server error. Late-arriving successes can retract an alert.
    """
    status = col("status_code")
    is_failure = isnull(status) | (status == TOO_MANY_REQUESTS) | (status >= 500)
    requests = _deduplicate_requests(
        logs, lateness, urls.host("url").alias("host"), is_failure.alias("failed")
    )
    metrics = requests.groupBy(
        "host", window("event_time", "10 minutes", "5 minutes")
    ).agg(count("*").alias("requests"), count_if("failed").alias("failures"))

    def build_changes(_: Store, updated: DataFrame) -> dict[str, Change]:
        candidates = updated.filter(col("failures") >= min_failures)
        meets_rate_threshold = col("failures") * one_in >= col("requests")
        return {
            ALERTS: DeleteInsert(
                candidates.select("host", "window_start"),
                candidates.filter(meets_rate_threshold),
            )
        }

    return start_commit_stream(
        _with_window_start(metrics), location, ALERTS, build_changes, every
    )


def keep_crawl_bursts(
    logs: DataFrame,
    location: str,
    every: timedelta | None = None,
    lateness: timedelta | None = None,
    pause: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain the ``BURSTS`` table of each session's runs of requests with no gap longer than ``pause``.

    A session window would shuffle all of a session's rows to one task, so the stream pre-aggregates into tumbling
    windows (slots) of length ``pause``. A slot never spans two bursts, so bursts are built by merging slots, of
    which there are only thousands per year.
    """
    requests = _deduplicate_requests(
        logs, lateness, "session_id", "status_code", "crawled_at"
    )
    slots = requests.groupBy(
        "session_id", window("event_time", format_interval(pause))
    ).agg(
        F.min("crawled_at").alias("started_at"),
        F.max("crawled_at").alias("ended_at"),
        count("*").alias("requests"),
        count_if(~is_success()).alias("failures"),
    )

    def build_changes(store: Store, updated: DataFrame) -> dict[str, Change]:
        slot_keys = ["session_id", "window_start"]
        sessions = updated.select("session_id").distinct()
        stored = store.read(_BURST_SLOTS, like=updated).join(
            sessions, "session_id", "left_semi"
        )
        current = stored.join(updated, slot_keys, "left_anti").unionByName(updated)
        return {
            _BURST_SLOTS: upsert(updated, *slot_keys),
            BURSTS: DeleteInsert(sessions, _merge_slots_into_bursts(current, pause)),
        }

    return start_commit_stream(
        _with_window_start(slots), location, BURSTS, build_changes, every
    )


def _merge_slots_into_bursts(slots: DataFrame, pause: timedelta) -> DataFrame:
    window_spec = Window.partitionBy("session_id").orderBy("window_start")
    flagged = slots.withColumn(
        "resumes", col("started_at") - lag("ended_at").over(window_spec) > lit(pause)
    )
    return (
        flagged.withColumn("burst_no", count_if("resumes").over(window_spec))
        .groupBy("session_id", "burst_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.sum("failures").alias("failures"),
        )
        .drop("burst_no")
    )


def _deduplicate_requests(
    logs: DataFrame, lateness: timedelta | None, *columns: Column | str
) -> DataFrame:
    """Deduplicate timestamped log rows by ID, selecting ``columns`` and a timezone-aware ``event_time`` for watermarks."""
    event_time = timestamp_micros(epoch_micros("crawled_at")).alias("event_time")
    requests = logs.filter(isnotnull("crawled_at")).select("id", event_time, *columns)
    if logs.sparkSession.conf.get(HOT_IDS_SETTING, "false") == "true":
        requests = deduplicate_within_batches(requests, ["id"])
    if lateness is None:
        return requests.dropDuplicates(["id"])
    return requests.withWatermark(
        "event_time", format_interval(lateness)
    ).dropDuplicates(["id", "event_time"])


def _with_window_start(windowed: DataFrame) -> DataFrame:
    start = from_epoch_micros(unix_micros("window.start"))
    return windowed.withColumn("window", start).withColumnRenamed(
        "window", "window_start"
    )
