"""Where the bikes should stand: truck moves for now, and stocks for the next morning.

Both plans work on tables of the network's size (stations, docks, or pairs of
stations near each other); only :func:`failures_by_level` reads the history.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.timecols import utc_date
from stationflow.operators.geo import EARTH_RADIUS_M, live_stations, pairs_within, placed
from stationflow.operators.sequences import with_next
from stationflow.schemas import STATUS_IN_SERVICE

#: Half the way around the earth: no two stations are farther apart.
FARTHEST_M = math.pi * EARTH_RADIUS_M
MOVES = "from_code string, to_code string, distance_m double, bikes_moved int"


def _settle_first(pairs: DataFrame) -> DataFrame:
    """Move bikes between the pairs that come first for both of their stations: adds ``bikes_moved``, 0 for all others.

    ``spare`` and ``room`` become what each pair's stations have left afterwards.
    """
    giver, taker = Window.partitionBy("from_code"), Window.partitionBy("to_code")
    first_to_give = F.row_number().over(giver.orderBy("distance_m", "to_code")) == 1
    first_to_take = F.row_number().over(taker.orderBy("distance_m", "from_code")) == 1
    moved = F.when(F.col("_first") & first_to_take, F.least("spare", "room")).otherwise(0).cast("int")
    return (pairs.withColumn("_first", first_to_give).withColumn("bikes_moved", moved)
            .withColumn("room", F.col("room") - F.max("bikes_moved").over(taker))
            .withColumn("spare", F.col("spare") - F.max("bikes_moved").over(giver)).drop("_first"))


def _less_moved(df: DataFrame, moves: DataFrame, code: str, amount: str) -> DataFrame:
    """Take what was moved off the stations' amounts, and drop stations with nothing left."""
    moved = moves.groupBy(code).agg(F.sum("bikes_moved").alias("_moved"))
    left = F.col(amount) - F.coalesce("_moved", F.lit(0))
    return df.join(moved, code, "left").withColumn(amount, left).drop("_moved").where(F.col(amount) > 0)


def rebalancing_plan(snapshots: DataFrame, as_of, first_radius_m: float = 500.0) -> DataFrame:
    """Moves that bring live stations to half full, the shortest first: one row per pair of stations.

    A station above half its capacity gives the difference; one below takes it,
    as far as it has free docks. Pairs are served in order of distance, then codes.

    A pair that comes first for both of its stations depends on no other, so all
    such pairs are settled at once, again and again. Pairs are formed within a
    radius that doubles once nothing within it is left to move; most stations are
    done before it grows large.
    """
    half = F.floor(F.col("capacity") / 2)
    stations = placed(live_stations(snapshots, as_of)).select(
        "station_code", "latitude", "longitude", (F.col("bikes_available") - half).alias("spare"),
        F.least(half - F.col("bikes_available"), F.col("docks_available")).alias("room")).checkpoint()
    givers = stations.where("spare > 0").select("station_code", "latitude", "longitude", "spare")
    takers = stations.where("room > 0").select("station_code", "latitude", "longitude", "room")
    plan, radius = [snapshots.sparkSession.createDataFrame([], MOVES)], first_radius_m
    while not (givers.isEmpty() or takers.isEmpty()):
        pairs = pairs_within(givers, takers, min(radius, FARTHEST_M)).select(
            F.col("l_station_code").alias("from_code"), F.col("r_station_code").alias("to_code"), "distance_m",
            F.col("l_spare").alias("spare"), F.col("r_room").alias("room")).checkpoint()
        settled = []
        while not pairs.isEmpty():
            pairs = _settle_first(pairs).checkpoint()
            settled.append(pairs.where("bikes_moved > 0").select("from_code", "to_code", "distance_m", "bikes_moved"))
            pairs = pairs.where("spare > 0 and room > 0").drop("bikes_moved")
        if settled:
            moves = functools.reduce(DataFrame.unionByName, settled)
            givers = _less_moved(givers, moves.withColumnRenamed("from_code", "station_code"), "station_code", "spare").checkpoint()
            takers = _less_moved(takers, moves.withColumnRenamed("to_code", "station_code"), "station_code", "room").checkpoint()
            plan += settled
        if radius >= FARTHEST_M:
            break
        radius *= 2
    return functools.reduce(DataFrame.unionByName, plan)


def _replay(changes: np.ndarray, capacity: int) -> np.ndarray:
    """Bikes that could not be taken or returned in a day that starts with 0, 1, ... ``capacity`` bikes."""
    level, failed = np.arange(capacity + 1), np.zeros(capacity + 1, np.int64)
    for change in changes:
        wanted = level + change
        level = np.clip(wanted, 0, capacity)
        failed += np.abs(wanted - level)
    return failed


def failures_by_level(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """(station_code, level, failures): what would have failed had every past day begun with ``level`` bikes.

    A day of one station is replayed in one task, for all levels at once. Only the
    readings at which its bikes changed get there.
    """
    rows = with_next(snapshots.select("station_code", "collected_at", "snapshot_id", "station_status", "bikes_available"),
                     ["collected_at", "station_status", "bikes_available"])
    both_open = (F.col("station_status") == STATUS_IN_SERVICE) & (F.col("next_station_status") == STATUS_IN_SERVICE)
    changes = rows.where(both_open & (utc_date() == F.to_date("next_collected_at"))).select(
        "station_code", utc_date().alias("day"), "collected_at",
        (F.col("next_bikes_available") - F.col("bikes_available")).alias("change")).where("change != 0")

    def replay(day: pd.DataFrame) -> pd.DataFrame:
        failed = _replay(day.sort_values("collected_at")["change"].to_numpy(), int(day["capacity"].iloc[0]))
        return pd.DataFrame({"station_code": day["station_code"].iloc[0], "level": np.arange(len(failed)), "failures": failed})

    days = changes.join(stations.select("station_code", "capacity"), "station_code").groupBy("station_code", "day")
    found = days.applyInPandas(replay, "station_code string, level int, failures long")
    levels = stations.select("station_code", F.explode(F.sequence(F.lit(0), "capacity")).alias("level"))
    return levels.join(found.groupBy("station_code", "level").agg(F.sum("failures").alias("failures")),
                       ["station_code", "level"], "left").fillna(0, ["failures"])


def overnight_fleet_plan(snapshots: DataFrame, as_of) -> DataFrame:
    """The stock of each live station with which the fewest past rentals and returns would have failed.

    Each further bike at a station saves less than the one before it (the failures
    are convex in the stock), so the best plan takes the single bikes that save
    most, as many as there are. Of bikes that save the same, smaller codes come first.
    """
    def count(name: str) -> Column:
        return F.greatest(F.coalesce(name, F.lit(0)), F.lit(0)).cast("int")

    stations = live_stations(snapshots, as_of).select("station_code", count("capacity").alias("capacity"), F.least(
        count("bikes_available"), count("capacity")).alias("stock")).checkpoint()
    curve = failures_by_level(snapshots, stations).checkpoint()
    bikes = stations.agg(F.coalesce(F.sum("stock"), F.lit(0))).first()[0]
    saved = F.lag("failures").over(Window.partitionBy("station_code").orderBy("level")) - F.col("failures")
    # One row per dock of the network, so this order is small however long the history is.
    best = Window.orderBy(F.desc("saved"), "station_code", "level")
    target = (curve.withColumn("saved", saved).where("level > 0").withColumn("place", F.row_number().over(best))
              .where(F.col("place") <= bikes).groupBy("station_code").agg(F.count("*").cast("int").alias("target_stock")))
    planned = stations.join(target, "station_code", "left").fillna(0, ["target_stock"])

    def failures_at(stock: str) -> DataFrame:
        return curve.select("station_code", F.col("level").alias(stock), F.col("failures").alias(
            stock.removesuffix("_stock") + "_failures"))

    return (planned.join(failures_at("stock"), ["station_code", "stock"]).join(failures_at("target_stock"), ["station_code", "target_stock"])
            .select("station_code", "capacity", "stock", "target_stock", "stock_failures", "target_failures"))
