"""Regular run grids: t_k = start + k * step for k = 0 .. count - 1.

Backfills re-evaluate a report at every grid time. Rather than copying each
snapshot into every run whose window covers it, rows are mapped to grid
slots with integer arithmetic on microseconds and then either

* attached to the few runs a short window covers (``attach_runs``), or
* pre-aggregated per slot and turned into sliding sums (``dense_slots``),
  so a 24-hour window over a 5-minute grid costs one pass, not 288 copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.timecols import as_utc


def _micros(value) -> int:
    ts = as_utc(value)
    return int((ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def grid_time(start, step: dt.timedelta, k: Column) -> Column:
    """The timestamp start + k * step."""
    step_us = int(step / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(_micros(start)) + k.cast("long") * step_us)


def ceil_slot(ts: Column, start, step: dt.timedelta) -> Column:
    """Smallest k with start + k * step >= ts."""
    step_us = int(step / dt.timedelta(microseconds=1))
    d = F.unix_micros(ts) - F.lit(_micros(start))
    return (-F.floor(-d / F.lit(step_us))).cast("long")


def floor_slot(ts: Column, start, step: dt.timedelta) -> Column:
    """Largest k with start + k * step <= ts."""
    step_us = int(step / dt.timedelta(microseconds=1))
    d = F.unix_micros(ts) - F.lit(_micros(start))
    return F.floor(d / F.lit(step_us)).cast("long")


def on_grid(ts: Column, start, step: dt.timedelta) -> Column:
    step_us = int(step / dt.timedelta(microseconds=1))
    d = F.unix_micros(ts) - F.lit(_micros(start))
    return F.pmod(d, F.lit(step_us)) == 0


def run_grid(spark: SparkSession, start, step: dt.timedelta, count: int) -> DataFrame:
    """The grid itself: one row (k, t) per run time; size set by the parameters."""
    return spark.range(count).select(F.col("id").alias("k"),
                                     grid_time(start, step, F.col("id")).alias("t"))


def attach_runs(rows: DataFrame, start, step: dt.timedelta, count: int,
                window: dt.timedelta, ts: str = "collected_at") -> DataFrame:
    """Copy each row to the runs k with t_k - window <= ts <= t_k.

    A row lands in about window / step + 1 runs, so use this only for short
    windows (a few steps). Adds column ``k``. The outer bounds of the grid are
    literals, so the scan reads only the time range that any run covers.
    """
    first = grid_time(start, step, F.lit(0)) - F.make_dt_interval(secs=F.lit(window.total_seconds()))
    last = grid_time(start, step, F.lit(count - 1))
    rows = rows.filter((F.col(ts) >= first) & (F.col(ts) <= last))
    lo = F.greatest(ceil_slot(F.col(ts), start, step), F.lit(0))
    hi = F.least(floor_slot(F.col(ts) + F.make_dt_interval(secs=F.lit(window.total_seconds())),
                            start, step), F.lit(count - 1))
    return (rows.filter(lo <= hi)
            .withColumn("k", F.explode(F.sequence(lo, hi))))
