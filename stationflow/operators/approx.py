"""Sketch-based monitoring reports: distinct counts and quantiles.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summary
behind ``percentile_approx`` are mergeable, so both aggregate partially on
the map side and never gather a group's raw values in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.timecols import hour_bucket, ts_lit

# Relative standard deviation of the distinct-count sketch (1%: a 5% error is 5 sigma away).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy (0.01% of the values).
QUANTILE_ACCURACY = 10000


def approx_distinct_stations_hourly(snapshots: DataFrame) -> DataFrame:
    """Per hour: exact snapshot count and approximate distinct stations."""
    return snapshots.groupBy(hour_bucket().alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.approx_count_distinct("station_code", DISTINCT_RSD).cast("double").alias("approx_stations"))


def approx_occupancy_quantiles(snapshots: DataFrame) -> DataFrame:
    """Per hour: approximate 10th, 50th and 90th percentiles of known occupancy."""
    rate = F.col("occupancy_rate").cast("double")
    q = F.percentile_approx(rate, [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    agg = (snapshots.filter(F.col("occupancy_rate").isNotNull())
           .groupBy(hour_bucket().alias("hour_bucket"))
           .agg(F.count(F.lit(1)).alias("value_count"), q.alias("q")))
    return agg.select("hour_bucket", "value_count", F.col("q")[0].alias("p10"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_station_bikes_quantiles(snapshots: DataFrame, as_of,
                                   window: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Per station over the window: approximate median and 90th percentile of bikes."""
    since = ts_lit(as_of) - F.make_dt_interval(secs=F.lit(window.total_seconds()))
    q = F.percentile_approx(F.col("bikes_available").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    agg = (snapshots.filter(F.col("collected_at") >= since)
           .groupBy("station_code").agg(F.count(F.lit(1)).alias("value_count"), q.alias("q")))
    return agg.select("station_code", "value_count", F.col("q")[0].alias("median_bikes"),
                      F.col("q")[1].alias("p90_bikes"))
