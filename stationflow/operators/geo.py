"""Rebalancing pairs: saturated stations next to empty ones.

Stations are placed in cubes of a 3-D grid over the unit sphere whose edge
is the chord length of the search radius, so two stations within the radius
always lie in the same or adjacent cubes. Each saturated station is sent to
its 27 neighbouring cubes and joined to the empty stations on the cube id:
an equi-join on a spatial key, with candidates limited to nearby stations,
followed by the exact great-circle distance test.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.timecols import ts_lit
from stationflow.operators.latest import newest_per_key
from stationflow.schemas import STATUS_IN_SERVICE

EARTH_RADIUS_M = 6_371_000.0


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    dphi = F.radians(lat2) - F.radians(lat1)
    dlam = F.radians(lon2) - F.radians(lon1)
    a = (F.pow(F.sin(dphi / 2), 2) +
         F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlam / 2), 2))
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def live_stations(snapshots: DataFrame, as_of, freshness: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Latest state of stations seen within `freshness` and in service."""
    since = ts_lit(as_of) - F.make_dt_interval(secs=F.lit(freshness.total_seconds()))
    cols = ["collected_at", "station_status", "bikes_available", "docks_available", "capacity", "latitude", "longitude"]
    latest = newest_per_key(snapshots.filter(F.col("collected_at") >= since), ["station_code"],
                            [F.col("collected_at")], cols)
    return latest.filter(F.col("station_status") == STATUS_IN_SERVICE)


def placed(stations: DataFrame) -> DataFrame:
    """The stations whose coordinates are known."""
    return stations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def _with_cube(stations: DataFrame, radius_m: float) -> DataFrame:
    # Cube edge: the chord of the radius, with a small margin against rounding.
    edge = 2 * math.sin(radius_m / (2 * EARTH_RADIUS_M)) * 1.001
    xyz = _unit_vector(F.col("latitude"), F.col("longitude"))
    return stations.select("*", *[F.floor(c / edge).cast("long").alias(f"c{i}") for i, c in enumerate(xyz)])


def pairs_within(left: DataFrame, right: DataFrame, radius_m: float) -> DataFrame:
    """Pairs (l_*, r_*) of different stations at most `radius_m` apart, with distance_m.

    `left` is sent to its 27 neighbouring cubes and equi-joined with `right`
    on the cube id; only nearby stations ever meet.
    """
    shifts = F.array(*[F.array(*[F.lit(d) for d in s]) for s in itertools.product((-1, 0, 1), repeat=3)])
    lc = _with_cube(left, radius_m)
    rc = _with_cube(right, radius_m)
    l_cols = [c for c in left.columns]
    r_cols = [c for c in right.columns]
    ln = (lc.withColumn("_s", F.explode(shifts))
          .select(*[F.col(c).alias("l_" + c) for c in l_cols],
                  *[(F.col(f"c{i}") + F.col("_s")[i]).alias(f"c{i}") for i in range(3)]))
    rn = rc.select(*[F.col(c).alias("r_" + c) for c in r_cols], "c0", "c1", "c2")
    pairs = ln.join(rn, ["c0", "c1", "c2"]).filter(F.col("l_station_code") != F.col("r_station_code"))
    dist = haversine_m(F.col("l_latitude"), F.col("l_longitude"), F.col("r_latitude"), F.col("r_longitude"))
    return pairs.withColumn("distance_m", dist).filter(F.col("distance_m") <= radius_m).drop("c0", "c1", "c2")


def rebalancing_pairs(snapshots: DataFrame, as_of, radius_m: float = 1500.0,
                      freshness: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Ordered pairs (saturated station, empty station) within `radius_m` of each other."""
    live = placed(live_stations(snapshots, as_of, freshness)).select(
        "station_code", "latitude", "longitude", "bikes_available", "docks_available")
    full = live.filter(F.col("docks_available") == 0)
    empty = live.filter(F.col("bikes_available") == 0)
    pairs = pairs_within(full, empty, radius_m)
    return pairs.select(F.col("l_station_code").alias("full_code"), F.col("r_station_code").alias("empty_code"),
                        "distance_m", F.col("l_bikes_available").cast("int").alias("full_bikes"),
                        F.col("r_docks_available").cast("int").alias("empty_docks"))


def nearest_available(snapshots: DataFrame, as_of, radius_m: float = 1000.0,
                      freshness: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """For each live station: the nearest other live station with a bike, and with a free dock.

    Candidates are all live stations within `radius_m` (ties in distance go
    to the smaller code); a station without one gets nulls.
    """
    live = placed(live_stations(snapshots, as_of, freshness)).select(
        "station_code", "latitude", "longitude", "bikes_available", "docks_available")

    def nearest(targets: DataFrame, label: str) -> DataFrame:
        pairs = pairs_within(live.select("station_code", "latitude", "longitude"), targets, radius_m)
        best = pairs.groupBy(F.col("l_station_code").alias("station_code")).agg(
            F.min_by(F.struct(F.col("r_station_code").alias("code"), "distance_m"),
                     F.struct("distance_m", "r_station_code")).alias("b"))
        return best.select("station_code", F.col("b.code").alias(f"nearest_with_{label}"),
                           F.col("b.distance_m").alias(f"{label}_distance_m"))

    with_bikes = nearest(live.filter(F.col("bikes_available") > 0), "bikes")
    with_docks = nearest(live.filter(F.col("docks_available") > 0), "docks")
    return (live.select("station_code")
            .join(with_bikes, "station_code", "left").join(with_docks, "station_code", "left"))
