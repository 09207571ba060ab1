"""All network indicators at once, from the tables that the scheduled cycle keeps.

The overview reads the latest state, the two top lists the newest ranking run and
the profile, trend and heatmap the rollups; only the bike mix and the problem
stations, which no stored table sums up, read the history of their window.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.timecols import as_utc
from stationflow.operators import indicators, ranking, rollups
from stationflow.plans.refresh import newest_ranking
from stationflow.plans.warehouse import Warehouse


def _recent(warehouse: Warehouse, table: str, since: dt.datetime, build) -> DataFrame:
    """A stored rollup from the date of `since` on; what `build` makes of no snapshots where none is stored."""
    stored = warehouse.table(table)
    if stored is None:
        return build(warehouse.history().limit(0))
    return stored.filter(F.col("bucket_date") >= F.lit(since.date()))


def _measures(number: int, report: DataFrame, item: Column, key: list[str], named: bool = False) -> DataFrame:
    """One row (indicator, item, station_name, measure, value) per row of a report and numeric column outside its key."""
    numeric = [f.name for f in report.schema if f.name not in key and f.dataType.typeName() in ("integer", "long", "decimal")]
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(20,2)").alias("value"))
                                 for c in numeric)))
    name = F.col("station_name") if named else F.lit(None).cast("string")
    return report.select(F.lit(number).alias("indicator"), item.alias("item"), name.alias("station_name"),
                         values.alias("m")).select("indicator", "item", "station_name", "m.measure", "m.value")


def indicator_report(warehouse: Warehouse, as_of) -> DataFrame:
    """Every value of the eight indicators at `as_of` in one long table.

    Indicators are numbered 1 overview, 2 saturated stations, 3 empty stations,
    4 hourly profile, 5 bike mix, 6 problem stations, 7 daily trend and 8 weekly
    heatmap. If no ranking run could be computed at `as_of`, the two top lists
    show the last one that was.
    """
    stamp = as_utc(as_of)
    run = newest_ranking(warehouse)
    if run is None:
        run = ranking.station_ranking(warehouse.history().limit(0), stamp)
    latest = warehouse.latest()
    if latest is None:
        latest = warehouse.history().limit(0)
    hourly = _recent(warehouse, "hourly", stamp - dt.timedelta(days=30), rollups.hourly_station_stats)
    daily = _recent(warehouse, "daily", stamp - dt.timedelta(days=7), rollups.daily_station_stats)
    week = warehouse.history(since=stamp - dt.timedelta(days=7))
    hour, day = (F.date_format(c, "yyyy-MM-dd HH:mm") for c in ("hour_bucket", "day_bucket"))
    station = F.col("station_code")
    parts = [
        _measures(1, indicators.state_overview(latest, stamp), F.lit(""), []),
        _measures(2, indicators.top_saturated(run), station, [], named=True),
        _measures(3, indicators.top_empty(run), station, [], named=True),
        _measures(4, indicators.network_profile(hourly, stamp), hour, []),
        _measures(5, indicators.bike_type_mix(week, stamp), hour, []),
        _measures(6, indicators.problem_stations(week, stamp), station, [], named=True),
        _measures(7, indicators.network_trend(daily, stamp), day, []),
        _measures(8, indicators.occupancy_heatmap(hourly, stamp), F.concat_ws("-", "day_of_week", "hour_of_day"),
                  ["day_of_week", "hour_of_day"]),
    ]
    return reduce(DataFrame.unionByName, parts)
