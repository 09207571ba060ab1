"""The maintenance crew's worklist: what is wrong at each station now, and since when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.station import is_incoherent
from stationflow.functions.timecols import ts_lit
from stationflow.operators.sequences import FROZEN

DETAILS = ["station_name", "latitude", "longitude"]


def row_faults() -> dict[str, tuple[Column, Column]]:
    """Faults that a single reading shows: the condition, and the number of bikes or docks concerned."""
    missing = F.col("capacity") - F.col("bikes_available") - F.col("docks_available")
    return {
        "out_of_service": (~F.col("is_installed"), F.lit(None)),
        "incoherent": (is_incoherent(), F.col("bikes_available") - F.col("capacity")),
        "missing_docks": (F.col("is_installed") & (missing > 0), missing),
    }


def open_station_faults(snapshots: DataFrame, as_of, frozen_for: dt.timedelta = dt.timedelta(hours=6),
                        silent_for: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """One row per station and fault that its last reading shows: since when, and how much.

    A fault has lasted since the first reading after the last one without it;
    ``frozen`` since the first after the last that differs from the newest one.
    Each step is an aggregate of the history by station, so no station's readings
    are ever sorted or brought together.
    """
    history = snapshots.where(F.col("collected_at") <= ts_lit(as_of))
    faults = {name: (F.coalesce(found, F.lit(False)), amount) for name, (found, amount) in row_faults().items()}
    now = F.struct("collected_at", *DETAILS, *FROZEN, *(found.alias(name) for name, (found, _) in faults.items()),
                   *(amount.cast("int").alias(f"{name}_amount") for name, (_, amount) in faults.items()))
    last = history.groupBy("station_code").agg(
        F.max_by(now, "collected_at").alias("now"),
        *(F.max(F.when(~found, F.col("collected_at"))).alias(f"{name}_clear") for name, (found, _) in faults.items())).checkpoint()

    same = F.lit(True)
    for reading in FROZEN:
        same = same & F.col(reading).eqNullSafe(F.col("now")[reading])
    moved = history.join(last.select("station_code", "now"), "station_code").groupBy("station_code").agg(
        F.max(F.when(~same, F.col("collected_at"))).alias("frozen_clear"))
    last = last.join(moved, "station_code").checkpoint()

    clear = {name: F.col(f"{name}_clear") for name in (*faults, "frozen")}
    since = history.select("station_code", "collected_at").join(last.select("station_code", *clear.values()), "station_code").groupBy(
        "station_code").agg(*(F.min(F.when(at.isNull() | (F.col("collected_at") > at), F.col("collected_at"))).alias(name)
                              for name, at in clear.items()))

    at, nothing = F.col("now.collected_at"), F.lit(None).cast("int")
    long_frozen = F.unix_micros(at) - F.unix_micros("frozen") >= frozen_for // dt.timedelta(microseconds=1)
    silent = F.unix_micros(ts_lit(as_of)) - F.unix_micros(at) > silent_for // dt.timedelta(microseconds=1)
    open_now = [(name, F.col(f"now.{name}"), F.col(name), F.col(f"now.{name}_amount")) for name in faults]
    open_now += [("frozen", long_frozen, F.col("frozen"), nothing), ("silent", silent, at, nothing)]
    rows = F.array(*(F.when(shown, F.struct(F.lit(name).alias("fault"), start.alias("since"), amount.alias("amount")))
                     for name, shown, start, amount in open_now))
    return (last.join(since, "station_code").select("station_code", F.explode(F.array_compact(rows)).alias("open"), "now")
            .select("station_code", "open.*", *(f"now.{name}" for name in DETAILS)))
