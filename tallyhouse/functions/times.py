"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_date, unix_micros


def epoch_hour(moment: Column) -> Column:
    """Return the hours since 1970-01-01 00:00, floored even for pre-epoch timestamps."""
    return unix_date(moment.cast("date")).cast("long") * 24 + F.hour(moment)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact duration from `start` to `end` in decimal seconds."""
    return (end - start).cast("decimal(19,6)")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC."""
    microsecond = expr("INTERVAL '0.000001' SECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01'") + microsecond * unix_micros(timestamp)


def hour_start(hour: int) -> Column:
    """Return the timestamp at the start of the given `epoch_hour`."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + expr("INTERVAL '1' HOUR") * hour
