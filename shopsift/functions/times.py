"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    rpad,
    translate,
    try_subtract,
    when,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(time: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", try_subtract(time, expr(_EPOCH)), expr(_MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`epoch_micros`."""
    return expr(_EPOCH) + micros * expr(_MICROSECOND)


def time_bucket_start(micros: Column, bucket_size: timedelta) -> Column:
    """Round a time down to the start of its bucket. Both the input and the result are epoch microseconds."""
    return micros - pmod(micros, lit(to_micros(bucket_size)))


def iso_format(time: Column) -> Column:
    """Format a timestamp as ISO 8601, e.g. 2024-02-29T22:44:30.676000, omitting fractional seconds if zero."""
    text = translate(time.cast("string"), " ", "T")
    return when(
        text.contains("."), rpad(text, len("2024-02-29T22:44:30.676000"), "0")
    ).otherwise(text)
