"""Reports on the crawl log, which has one row per request attempt. Rows with the same id are counted once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    percentile_approx,
    struct,
    when,
)

from shopsift.functions import urls
from shopsift.functions.times import epoch_micros, to_micros
from shopsift.operators.groups import get_latest_per_key, lookup
from shopsift.operators.robots import with_robots
from shopsift.operators.sequences import SkewAwareWindow, previous, total_before
from shopsift.sources.scratch import materialize

GONE_STATUSES = (404, 410)
DEFAULT_DELAY_SECONDS = 1.0


def is_success() -> Column:
    """Return whether a log row has a 2xx status code. Never null."""
    return coalesce(col("status_code").between(200, 299), lit(False))


def is_error() -> Column:
    """Return whether a log row was unsuccessful or has an error message. Never null."""
    return ~is_success() | coalesce(col("error_message") != "", lit(False))


def deduplicate_logs(logs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``id`` and the given columns, then drop duplicates. Only these columns are shuffled."""
    return logs.select("id", *columns).distinct()


def find_gone_urls(logs: DataFrame) -> DataFrame:
    """Return the URLs whose latest status is 404 or 410, with that ``status_code`` and ``checked_at``."""
    latest = get_latest_per_key(
        logs.select("url", "crawled_at", "id", "status_code"),
        ["url"],
        ["crawled_at", "id"],
    )
    gone = latest.filter(col("status_code").isin(*GONE_STATUSES))
    return gone.select("url", "status_code", col("crawled_at").alias("checked_at"))


def count_requests_per_url(logs: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its number of ``requests``."""
    return logs.groupBy("url").agg(count_distinct("id").alias("requests"))


def compute_tracking_key_usage(logs: DataFrame) -> DataFrame:
    """Count ``urls`` and ``requests`` per host and tracking key.

    The crawler compares URLs exactly, so these are the requests that URL normalisation could avoid or merge.
    """
    request_counts = count_requests_per_url(logs.filter(col("url").contains("?")))
    tracked = request_counts.withColumn(
        "tracking_key", explode(urls.tracking_keys("url"))
    )
    per_key = tracked.groupBy(urls.host("url").alias("host"), "tracking_key")
    return per_key.agg(count("*").alias("urls"), F.sum("requests").alias("requests"))


def compute_session_stats(logs: DataFrame) -> DataFrame:
    """Summarise each session: requests, distinct URLs, status classes, errors, response times, start and end."""
    unique_logs = deduplicate_logs(
        logs,
        "session_id",
        "url",
        "status_code",
        "response_time",
        "crawled_at",
        is_error().alias("is_error"),
    )
    status = coalesce("status_code", lit(0))
    return unique_logs.groupBy("session_id").agg(
        count("*").alias("requests"),
        count_distinct("url").alias("urls"),
        *[
            count_if(status.between(n * 100, n * 100 + 99)).alias(f"status_{n}xx")
            for n in (2, 3, 4, 5)
        ],
        count_if(~status.between(200, 599)).alias("status_other"),
        count_if("is_error").alias("errors"),
        avg("response_time").alias("mean_response"),
        F.max("response_time").alias("max_response"),
        F.min("crawled_at").alias("started_at"),
        F.max("crawled_at").alias("ended_at"),
    )


def build_error_report(logs: DataFrame) -> DataFrame:
    """For each URL that ever failed, report its error count, latest error and whether a later request succeeded."""
    sort_key = struct("crawled_at", "id")
    errors = deduplicate_logs(
        logs.filter(is_error()),
        "url",
        "session_id",
        "status_code",
        "error_message",
        "crawled_at",
    )
    error_stats = errors.groupBy("url").agg(
        count("*").alias("errors"),
        count_distinct("session_id").alias("sessions"),
        F.max(struct(sort_key.alias("moment"), "status_code", "error_message")).alias(
            "last"
        ),
    )
    last_success = (
        logs.filter(~is_error()).groupBy("url").agg(F.max(sort_key).alias("last_good"))
    )
    return error_stats.join(last_success, "url", "left").select(
        "url",
        "errors",
        "sessions",
        col("last.status_code").alias("last_status"),
        col("last.error_message").alias("last_error"),
        col("last.moment.crawled_at").alias("last_error_at"),
        coalesce(col("last_good") > col("last.moment"), lit(False)).alias("recovered"),
    )


def summarize_retry_outcomes(
    logs: DataFrame,
    max_attempts: int = 3,
    max_retry_gap: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Count each session's requests by outcome: first-try success, recovered, exhausted or abandoned.

    Attempts on a URL belong to the same request until one succeeds, ``max_attempts`` is reached, or no retry
    follows within ``max_retry_gap``.
    """
    timestamped = logs.dropna(subset="crawled_at").withColumn(
        "at", epoch_micros("crawled_at")
    )
    attempts = deduplicate_logs(
        timestamped, "session_id", "url", "at", is_success().alias("ok")
    )
    continues_streak = ~col("before.ok") & (
        col("at") - col("before.at") <= to_micros(max_retry_gap)
    )
    new_streak_flag = when(continues_streak, 0).otherwise(1)
    # A streak is consecutive failures plus an optional final success. Its length determines how it splits into requests.
    streaks = (
        SkewAwareWindow.of(materialize(attempts), ["session_id", "url"], ["at", "id"])
        .scan(before=previous(struct("at", "ok")))
        .scan(earlier_streaks=total_before(new_streak_flag))
        .rows.groupBy("session_id", "url", col("earlier_streaks") + new_streak_flag)
        .agg(count("*").alias("length"), bool_or("ok").alias("ok"))
    )
    succeeded = col("ok")
    streak_length = col("length")
    request_count = ceil(streak_length / max_attempts)
    last_request_attempts = streak_length - (request_count - 1) * max_attempts
    abandoned = ~succeeded & (last_request_attempts < max_attempts)
    return streaks.groupBy("session_id").agg(
        F.sum(streak_length).alias("attempts"),
        F.sum(request_count).alias("requests"),
        count_if(succeeded & (last_request_attempts == 1)).alias("first_try"),
        count_if(succeeded & (last_request_attempts > 1)).alias("recovered"),
        (F.sum(request_count) - count_if(succeeded | abandoned)).alias("exhausted"),
        count_if(abandoned).alias("abandoned"),
    )


def audit_politeness(
    logs: DataFrame, sites: DataFrame, robots_files: DataFrame
) -> DataFrame:
    """Count the requests that violated the required crawl delay, per shop and day.

    The required delay is the greater of the shop's setting and the Crawl-delay in its robots.txt.
    """
    required_delay = greatest(
        coalesce("min_delay", lit(DEFAULT_DELAY_SECONDS)),
        coalesce("crawl_delay", lit(0)),
    )
    site_rules = with_robots(sites, robots_files)
    shops = materialize(
        site_rules.select(
            "site_id",
            urls.host("base_url").alias("host"),
            required_delay.alias("required_delay"),
        )
    )

    timestamped = logs.dropna(subset="crawled_at")
    requests = materialize(
        deduplicate_logs(timestamped, urls.host("url").alias("host"), "crawled_at")
    )
    with_previous = (
        SkewAwareWindow.of(requests, ["host"], ["crawled_at", "id"])
        .scan(before=previous(col("crawled_at")))
        .rows
    )
    gap_seconds = (epoch_micros("crawled_at") - epoch_micros("before")) / 1e6
    gaps = with_previous.select(
        "host",
        col("crawled_at").cast("date").alias("crawl_date"),
        gap_seconds.alias("gap"),
    )

    # Aggregate once per host and delay, so shops that share both do not fan out the log rows.
    daily_stats = (
        lookup(gaps, shops.select("host", "required_delay").distinct(), "host")
        .groupBy("host", "required_delay", "crawl_date")
        .agg(
            count("*").alias("requests"),
            count_if(col("gap") < col("required_delay")).alias("too_fast"),
            F.min("gap").alias("min_gap"),
        )
    )
    shop_stats = lookup(shops, daily_stats, ["host", "required_delay"])
    return shop_stats.select(
        "site_id", "crawl_date", "required_delay", "requests", "too_fast", "min_gap"
    )


def compute_latency_quantiles(logs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p95 and p99 response times per host, with a relative rank error of at most ``1 / accuracy``."""
    samples = deduplicate_logs(
        logs.dropna(subset="response_time"),
        urls.host("url").alias("host"),
        "response_time",
    )
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "response_time", [percentile / 100 for percentile in percentiles], accuracy
    )
    per_host = samples.groupBy("host").agg(
        count("*").alias("samples"), estimates.alias("estimates")
    )
    quantiles = [
        col("estimates")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    return per_host.select("host", "samples", *quantiles)
