"""Hourly batch boundaries and their UTC text forms.

A record's batch is the publish-time interval ``[T - 3600 s, T)`` with ``T`` a multiple
of 3600 s since the epoch; ``T`` is the batch time. All arithmetic is on epoch
microseconds and all formatting goes through ``TIMESTAMP_NTZ``, so the session time
zone never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_SECONDS = 3600
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
HOUR_FORMAT = "HH"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def batch_end_seconds(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Epoch seconds of the end of the batch holding ``ts`` (rounded up, exclusive)."""
    micros = F.unix_micros(ts)
    width = F.lit(seconds * 1_000_000).cast("long")
    start = micros - F.pmod(micros, width)
    return (start / F.lit(1_000_000)).cast("long") + F.lit(seconds)


def utc_ntz(epoch_seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", epoch_seconds, _epoch_ntz())


def format_utc(epoch_seconds: Column, fmt: str) -> Column:
    return F.date_format(utc_ntz(epoch_seconds), fmt)


def format_batch_time(epoch_seconds: Column) -> Column:
    return format_utc(epoch_seconds, TIME_FORMAT)


def format_batch_date(epoch_seconds: Column) -> Column:
    return format_utc(epoch_seconds, DATE_FORMAT)


def format_batch_hour(epoch_seconds: Column) -> Column:
    return format_utc(epoch_seconds, HOUR_FORMAT)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.lit(86_400_000_000).cast("long")
    return F.date_add(F.lit("1970-01-01").cast("date"), ((micros - F.pmod(micros, day)) / day).cast("int"))
