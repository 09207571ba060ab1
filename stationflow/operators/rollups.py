"""Hourly and daily rollups per station and name.

One row per (bucket, station_code, station_name). A null name is its own
group and names compare exactly, so a station renamed inside a bucket gives
two rows. Means are exact and rounded half away from zero: counts to 2
places, occupancy to 4. The daily rollup is computed from the snapshots
themselves, never from hourly rows.

Every measure is a sum, count, min or max, so Spark aggregates partially on
the map side before the shuffle; a hot station adds one partial row per task
and bucket, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.rounding import mean_places, occupancy_units
from stationflow.functions.station import count_where, is_empty, is_saturated
from stationflow.functions.timecols import day_bucket, hour_bucket

HOURLY_COLUMNS = [
    "hour_bucket", "station_code", "station_name",
    "avg_bikes_available", "avg_mechanical_bikes", "avg_electric_bikes", "avg_docks_available",
    "avg_occupancy_rate", "min_bikes_available", "max_bikes_available",
    "snapshot_count", "saturated_count", "empty_count", "capacity",
]
DAILY_COLUMNS = ["day_bucket"] + [c for c in HOURLY_COLUMNS[1:] if c != "avg_docks_available"]

_MEANS = ["bikes_available", "mechanical_bikes", "electric_bikes", "docks_available"]


def _station_measures(with_docks: bool) -> list[Column]:
    means = _MEANS if with_docks else [m for m in _MEANS if m != "docks_available"]
    aggs = []
    for m in means:
        aggs += [F.sum(m).alias(f"_s_{m}"), F.count(m).alias(f"_n_{m}")]
    occ = occupancy_units(F.col("occupancy_rate"))
    aggs += [
        F.sum(occ).alias("_s_occ"), F.count(occ).alias("_n_occ"),
        F.min("bikes_available").cast("int").alias("min_bikes_available"),
        F.max("bikes_available").cast("int").alias("max_bikes_available"),
        F.count(F.lit(1)).alias("snapshot_count"),
        count_where(is_saturated()).alias("saturated_count"),
        count_where(is_empty()).alias("empty_count"),
        F.max("capacity").cast("int").alias("capacity"),
    ]
    return aggs


def _finish(df: DataFrame, bucket: str, with_docks: bool) -> DataFrame:
    means = _MEANS if with_docks else [m for m in _MEANS if m != "docks_available"]
    out = [F.col(bucket), F.col("station_code"), F.col("station_name")]
    for m in means:
        out.append(mean_places(F.col(f"_s_{m}"), F.col(f"_n_{m}"), 2, 8).alias(f"avg_{m}"))
    out.append(mean_places(F.col("_s_occ"), F.col("_n_occ"), 4, 5, unit_places=4)
               .alias("avg_occupancy_rate"))
    out += [F.col(c) for c in ("min_bikes_available", "max_bikes_available", "snapshot_count",
                                "saturated_count", "empty_count", "capacity")]
    return df.select(*out)


def hourly_station_stats(snapshots: DataFrame) -> DataFrame:
    """Hourly rollup of snapshots per station and name."""
    grouped = (snapshots
               .groupBy(hour_bucket().alias("hour_bucket"), "station_code", "station_name")
               .agg(*_station_measures(with_docks=True)))
    return _finish(grouped, "hour_bucket", with_docks=True)


def daily_station_stats(snapshots: DataFrame) -> DataFrame:
    """Daily rollup of snapshots per station and name, without mean docks."""
    grouped = (snapshots
               .groupBy(day_bucket().alias("day_bucket"), "station_code", "station_name")
               .agg(*_station_measures(with_docks=False)))
    return _finish(grouped, "day_bucket", with_docks=False)
