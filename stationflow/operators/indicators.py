"""The network indicators: live overview, rankings, profiles, trends, heatmap.

Each takes the evaluation instant `as_of` as an argument instead of reading
the clock, so a report can be reproduced for any past instant. Windows have
an inclusive lower bound and no upper bound. Filters on ``collected_at``
sit directly on the snapshot scan so Parquet skips older row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.rounding import (
    decimal_units, mean_places, occupancy_units, ratio_pct, round_ratio, scaled,
)
from stationflow.functions.station import (
    count_where, is_electric_only, is_empty, is_incoherent, is_saturated,
)
from stationflow.functions.timecols import (
    day_of_week_sunday0, hour_bucket, padded_day_name, ts_lit, whole_minutes,
)
from stationflow.operators.latest import newest_per_key
from stationflow.operators.rollups import daily_station_stats, hourly_station_stats
from stationflow.operators.timegrid import attach_runs, run_grid
from stationflow.schemas import STATUS_IN_SERVICE, STATUS_OUT_OF_SERVICE

OVERVIEW_COLUMNS = [
    "total_stations", "active_stations", "out_of_service_stations", "empty_stations",
    "saturated_stations", "total_bikes", "total_mechanical", "total_electric", "total_docks",
    "occupancy_pct",
]

_STATE_COLUMNS = ["collected_at", "station_status", "bikes_available", "mechanical_bikes",
                  "electric_bikes", "docks_available", "occupancy_rate"]


def _since(as_of, delta: dt.timedelta):
    return ts_lit(as_of) - F.make_dt_interval(secs=F.lit(delta.total_seconds()))


def overview_measures():
    """Aggregates of the overview over a set of latest station rows."""
    occ = occupancy_units(F.col("occupancy_rate"))
    return [
        F.count(F.lit(1)).alias("total_stations"),
        count_where(F.col("station_status") == STATUS_IN_SERVICE).alias("active_stations"),
        count_where(F.col("station_status") == STATUS_OUT_OF_SERVICE).alias("out_of_service_stations"),
        count_where(is_empty()).alias("empty_stations"),
        count_where(is_saturated()).alias("saturated_stations"),
        F.sum("bikes_available").cast("long").alias("total_bikes"),
        F.sum("mechanical_bikes").cast("long").alias("total_mechanical"),
        F.sum("electric_bikes").cast("long").alias("total_electric"),
        F.sum("docks_available").cast("long").alias("total_docks"),
        F.sum(occ).alias("_s_occ"), F.count(occ).alias("_n_occ"),
    ]


def finish_overview(df: DataFrame, extra: list | None = None) -> DataFrame:
    pct = scaled(round_ratio(F.col("_s_occ"), F.col("_n_occ"), divisor=10), 1, 6)
    return df.select(*(extra or []), *OVERVIEW_COLUMNS[:-1], pct.alias("occupancy_pct"))


def network_overview(snapshots: DataFrame, as_of, freshness: dt.timedelta = dt.timedelta(minutes=5)
                     ) -> DataFrame:
    """One row over stations whose latest snapshot is at most `freshness` old.

    A station with any row in the window has its overall latest row there
    too, so the window filter is applied before the latest-row search and
    reaches the scan. Empty input still yields one row with zero counts.
    """
    recent = snapshots.filter(F.col("collected_at") >= _since(as_of, freshness))
    return state_overview(newest_per_key(recent, ["station_code"], [F.col("collected_at")], _STATE_COLUMNS), as_of, freshness)


def state_overview(latest: DataFrame, as_of, freshness: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """The overview from the latest state: one row per station, of which those fresh enough count."""
    fresh = latest.filter(F.col("collected_at") >= _since(as_of, freshness))
    return finish_overview(fresh.agg(*overview_measures()))


def stale_stations(snapshots: DataFrame, as_of, threshold: dt.timedelta = dt.timedelta(minutes=10)
                   ) -> DataFrame:
    """Stations whose latest snapshot is older than as_of - threshold."""
    latest = newest_per_key(snapshots, ["station_code"], [F.col("collected_at")],
                            ["collected_at", "station_name", "station_status"])
    return (latest.filter(F.col("collected_at") < _since(as_of, threshold))
            .select("station_code", "station_name", "station_status", "collected_at",
                    whole_minutes(F.col("collected_at"), ts_lit(as_of)).alias("minutes_since")))


def top_saturated(ranking: DataFrame, n: int = 10) -> DataFrame:
    """The n stations with the best saturation rank of one ranking run."""
    return (ranking.orderBy(F.col("rank_saturation").asc(), F.col("station_code").asc())
            .limit(n)
            .select("station_code", "station_name",
                    (F.col("avg_occupancy_rate") * 100).cast("decimal(7,2)").alias("occupancy_pct"),
                    "saturation_minutes",
                    ratio_pct(F.col("saturation_minutes"), F.lit(1440)).alias("saturated_time_pct"),
                    "rank_saturation"))


def top_empty(ranking: DataFrame, n: int = 10) -> DataFrame:
    """The n stations with the lowest mean bikes of one ranking run.

    ``empty_minutes`` counts empty snapshots, not minutes.
    """
    return (ranking.orderBy(F.col("rank_availability").asc(), F.col("station_code").asc())
            .limit(n)
            .select("station_code", "station_name", "avg_bikes_available", "empty_minutes",
                    "rank_availability"))


def _network_means(rollup: DataFrame, keys: list) -> DataFrame:
    """Unweighted means of a rollup's rounded per-station means, plus sums."""
    bikes = decimal_units(F.col("avg_bikes_available"), 2)
    occ = occupancy_units(F.col("avg_occupancy_rate"))
    return rollup.groupBy(*keys).agg(
        F.sum(bikes).alias("_s_b"), F.count(bikes).alias("_n_b"),
        F.sum(occ).alias("_s_o"), F.count(occ).alias("_n_o"),
        F.sum("saturated_count").cast("long").alias("saturated_count"),
        F.sum("empty_count").cast("long").alias("empty_count"),
        F.countDistinct("station_code").alias("station_count"))


def _avg_bikes_1dp():
    return mean_places(F.col("_s_b"), F.col("_n_b"), 1, 6, unit_places=2).alias("avg_bikes")


def _occ_pct_1dp():
    return scaled(round_ratio(F.col("_s_o"), F.col("_n_o"), divisor=10), 1, 6).alias("occupancy_pct")


def hourly_network_profile(snapshots: DataFrame, as_of,
                           window: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Network curve per hour bucket starting within the window (partial first hour dropped)."""
    return network_profile(hourly_station_stats(snapshots.filter(F.col("collected_at") >= _since(as_of, window))), as_of, window)


def network_profile(hourly: DataFrame, as_of, window: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """The network curve from the hourly rollup."""
    recent = hourly.filter(F.col("hour_bucket") >= _since(as_of, window))
    return (_network_means(recent, ["hour_bucket"])
            .select("hour_bucket", F.hour("hour_bucket").alias("hour_of_day"),
                    _avg_bikes_1dp(), _occ_pct_1dp(),
                    "saturated_count", "empty_count", "station_count")
            .orderBy("hour_bucket"))


def bike_type_mix(snapshots: DataFrame, as_of, window: dt.timedelta = dt.timedelta(hours=24)
                  ) -> DataFrame:
    """Per hour: bikes on offer by type (sums over snapshots, not distinct bikes)."""
    rows = snapshots.filter(F.col("collected_at") >= _since(as_of, window))
    agg = rows.groupBy(hour_bucket().alias("hour_bucket")).agg(
        F.sum("mechanical_bikes").cast("long").alias("total_mechanical"),
        F.sum("electric_bikes").cast("long").alias("total_electric"),
        F.sum(F.col("mechanical_bikes") + F.col("electric_bikes")).cast("long").alias("total_bikes"),
        count_where(is_electric_only()).alias("electric_only_snapshots"))
    return (agg.select("hour_bucket", "total_mechanical", "total_electric", "total_bikes",
                       ratio_pct(F.col("total_electric"), F.col("total_bikes")).alias("electric_pct"),
                       "electric_only_snapshots")
            .orderBy("hour_bucket"))


def problem_stations(snapshots: DataFrame, as_of, n: int = 20,
                     window: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Stations (per name) most often not installed in the window, top n by rounded share."""
    rows = snapshots.filter(F.col("collected_at") >= _since(as_of, window))
    agg = rows.groupBy("station_code", "station_name").agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        count_where(~F.col("is_installed")).alias("out_of_service_count"),
        count_where(is_incoherent()).alias("incoherent_count"),
        F.min("collected_at").alias("first_snapshot"),
        F.max("collected_at").alias("last_snapshot"))
    return (agg.filter(F.col("out_of_service_count") > 0)
            .withColumn("out_of_service_pct",
                        ratio_pct(F.col("out_of_service_count"), F.col("snapshot_count")))
            .orderBy(F.col("out_of_service_pct").desc(), F.col("station_code").asc(),
                     F.col("station_name").asc_nulls_last())
            .limit(n)
            .select("station_code", "station_name", "snapshot_count", "out_of_service_count",
                    "incoherent_count", "out_of_service_pct", "first_snapshot", "last_snapshot"))


def daily_network_trend(snapshots: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per day from UTC midnight `days` days before as_of's date (so up to days + 1 rows)."""
    return network_trend(daily_station_stats(snapshots.filter(F.col("collected_at") >= _midnight(as_of, days))), as_of, days)


def _midnight(as_of, days: int):
    return F.to_timestamp(F.date_sub(F.to_date(ts_lit(as_of)), days))


def network_trend(daily: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The day-by-day trend from the daily rollup."""
    recent = daily.filter(F.col("day_bucket") >= _midnight(as_of, days))
    return (_network_means(recent, ["day_bucket"])
            .select("day_bucket", _avg_bikes_1dp(), _occ_pct_1dp(),
                    "saturated_count", "empty_count", "station_count")
            .orderBy("day_bucket"))


def weekly_heatmap(snapshots: DataFrame, as_of, window: dt.timedelta = dt.timedelta(days=30)
                   ) -> DataFrame:
    """Weekday x hour means of the hourly rollup over the window; no gap filling."""
    return occupancy_heatmap(hourly_station_stats(snapshots.filter(F.col("collected_at") >= _since(as_of, window))), as_of, window)


def occupancy_heatmap(hourly: DataFrame, as_of, window: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """The weekday x hour heatmap from the hourly rollup."""
    hourly = (hourly.filter(F.col("hour_bucket") >= _since(as_of, window))
              .withColumn("day_of_week", day_of_week_sunday0(F.col("hour_bucket")))
              .withColumn("hour_of_day", F.hour("hour_bucket"))
              .withColumn("day_name", padded_day_name(F.col("hour_bucket"))))
    bikes = decimal_units(F.col("avg_bikes_available"), 2)
    occ = occupancy_units(F.col("avg_occupancy_rate"))
    agg = hourly.groupBy("day_of_week", "hour_of_day").agg(
        F.first("day_name").alias("day_name"),
        F.sum(bikes).alias("_s_b"), F.count(bikes).alias("_n_b"),
        F.sum(occ).alias("_s_o"), F.count(occ).alias("_n_o"))
    return (agg.select("day_name", "day_of_week", "hour_of_day", _occ_pct_1dp(), _avg_bikes_1dp())
            .orderBy("day_of_week", "hour_of_day"))


def overview_timeline(snapshots: DataFrame, spark: SparkSession, day_start, count: int = 288,
                      step: dt.timedelta = dt.timedelta(minutes=5),
                      freshness: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """The live overview re-evaluated at t = day_start + k * step, one row per t.

    At time t only rows with collected_at <= t exist and a station counts if
    its latest such row is at most `freshness` old, so only rows with
    t - freshness <= collected_at <= t matter: each row is attached to the
    one or two grid times that cover it, then the latest row per (t,
    station) is found and summed. Grid times with no station get zero counts.
    """
    rows = attach_runs(snapshots.select("station_code", *_STATE_COLUMNS), day_start, step, count,
                       freshness)
    latest = newest_per_key(rows, ["k", "station_code"], [F.col("collected_at")], _STATE_COLUMNS)
    per_run = latest.groupBy("k").agg(*overview_measures())
    grid = run_grid(spark, day_start, step, count)
    joined = grid.join(per_run, "k", "left").withColumn(
        "total_stations", F.coalesce(F.col("total_stations"), F.lit(0)))
    for c in ("active_stations", "out_of_service_stations", "empty_stations", "saturated_stations"):
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return finish_overview(joined, [F.col("t").alias("as_of")]).orderBy("as_of")


def hourly_rebalancing_need(snapshots: DataFrame, as_of, low: float = 0.2, high: float = 0.8,
                            window: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Per hour bucket of the window: bikes to move to bring stations into an occupancy band.

    A station's hour has mean bikes m (over its snapshots, all names
    together) and capacity c (largest in the hour). Above `high` * c its
    surplus is m - high * c; below `low` * c its deficit is low * c - m.
    bikes_to_move is the smaller of the network's total surplus and total
    deficit: what trucks could move from full stations to empty ones.
    """
    start = _since(as_of, window)
    per_station = (snapshots.filter(F.col("collected_at") >= start)
                   .groupBy(hour_bucket().alias("hour_bucket"), "station_code")
                   .agg((F.sum("bikes_available") / F.count("bikes_available")).alias("m"),
                        F.max("capacity").alias("c"))
                   .filter(F.col("hour_bucket") >= start))
    surplus = F.greatest(F.col("m") - F.lit(high) * F.col("c"), F.lit(0.0))
    deficit = F.greatest(F.lit(low) * F.col("c") - F.col("m"), F.lit(0.0))
    agg = per_station.groupBy("hour_bucket").agg(
        F.count(F.lit(1)).alias("stations"),
        count_where(surplus > 0).alias("stations_over"),
        count_where(deficit > 0).alias("stations_under"),
        F.sum(surplus).alias("_s"), F.sum(deficit).alias("_d"))
    return (agg.select("hour_bucket", "stations", "stations_over", "stations_under",
                       F.round("_s", 1).alias("surplus_bikes"), F.round("_d", 1).alias("deficit_bikes"),
                       F.round(F.least("_s", "_d"), 1).alias("bikes_to_move"))
            .orderBy("hour_bucket"))
