"""UTC time buckets and durations.

The session time zone is UTC (see ``stationflow.session``), so ``date_trunc``,
``to_date``, ``hour`` and ``dayofweek`` all give UTC values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc(value: str | dt.datetime) -> dt.datetime:
    """Parse 'YYYY-MM-DD HH:MM:SS' (UTC) or pass through an aware or naive datetime."""
    if isinstance(value, dt.datetime):
        ts = value
    else:
        ts = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def ts_lit(value: str | dt.datetime) -> Column:
    """A UTC instant as a timestamp literal."""
    ts = as_utc(value)
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def hour_bucket(ts: Column | str = "collected_at") -> Column:
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def day_bucket(ts: Column | str = "collected_at") -> Column:
    return F.date_trunc("day", F.col(ts) if isinstance(ts, str) else ts)


def minute_bucket(ts: Column | str = "collected_at") -> Column:
    return F.date_trunc("minute", F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: Column | str = "collected_at") -> Column:
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def day_of_week_sunday0(ts: Column) -> Column:
    """Weekday number with Sunday = 0 and Saturday = 6."""
    return (F.dayofweek(ts) - 1).cast("int")


def padded_day_name(ts: Column) -> Column:
    """English weekday name right-padded with blanks to 9 characters."""
    return F.rpad(F.date_format(ts, "EEEE"), 9, " ")


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(
        -F.floor(-micros / 1_000_000)).cast("long")


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / 60_000_000)).otherwise(
        -F.floor(-micros / 60_000_000)).cast("long")
