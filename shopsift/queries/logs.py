"""Reports on the crawl log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsift.operators import logs, sketches
from shopsift.sources.scratch import scratch_path, write_and_read_back
from shopsift.sources.tables import read_table, read_tables


def crawl_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, status classes, errors and response times per session."""
    return logs.compute_session_stats(read_table(spark, data_dir, "crawl_logs"))


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed URLs with their latest error and whether they recovered."""
    return logs.build_error_report(read_table(spark, data_dir, "crawl_logs"))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often retries succeeded in each session."""
    return logs.summarize_retry_outcomes(read_table(spark, data_dir, "crawl_logs"))


def politeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl delay violations per shop and day."""
    return logs.audit_politeness(
        *read_tables(spark, data_dir, "crawl_logs", "sites", "robots_files")
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per host."""
    return logs.compute_latency_quantiles(read_table(spark, data_dir, "crawl_logs"))


def approx_distinct_urls(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Write daily URL sketches and use them to estimate distinct URL counts per day, per month and overall."""
    daily_sketches = sketches.build_daily_url_sketches(
        read_table(spark, data_dir, "crawl_logs")
    )
    return sketches.estimate_distinct_urls(
        write_and_read_back(
            daily_sketches, sketch_path or scratch_path(spark, "url-sketches")
        )
    )
