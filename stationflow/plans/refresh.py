"""The refresh cycle after each load: rollups, ranking run, quality checks.

``refresh_rollups`` recomputes the hourly and daily rollups only for the
collection dates the loads touched (read from the warehouse's ``pending``
table, so a restart finishes what a crashed cycle left), from the history
rows of those dates, and overwrites just those date partitions. The result
equals a full recompute because every rollup group lies inside one date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.timecols import as_utc, ts_lit
from stationflow.operators import quality, ranking, rollups
from stationflow.plans.warehouse import Warehouse


def pending_dates(warehouse: Warehouse, table: str) -> tuple[list, list]:
    """Collection dates `table` still has to refresh, and the load ids they come from."""
    pending = warehouse.table("pending")
    if pending is None:
        return [], []
    done = warehouse.table("refreshed")
    if done is not None:
        pending = pending.join(done.filter(F.col("table_name") == table).select("load_id").distinct(),
                               "load_id", "left_anti")
    rows = pending.select("collected_date", "load_id").distinct().collect()
    return sorted({r[0] for r in rows}), sorted({r[1] for r in rows})


def _rows_of_dates(warehouse: Warehouse, dates: list) -> DataFrame:
    """History rows collected on `dates` (partition-pruned on the appended rows)."""
    lo = min(dates)
    hi = max(dates) + dt.timedelta(days=1)
    rows = warehouse.history(since=lo, until=hi)
    if len(set(dates)) == (hi - lo).days:
        return rows  # the dates form one contiguous range: the bounds already select them
    return rows.filter(F.to_date("collected_at").isin(dates))


_BUILDERS = {
    "hourly": lambda rows: rollups.hourly_station_stats(rows).withColumn("bucket_date", F.to_date("hour_bucket")),
    "daily": lambda rows: rollups.daily_station_stats(rows).withColumn("bucket_date", F.to_date("day_bucket")),
}


def refresh_rollups(warehouse: Warehouse, dates: list | None = None,
                    tables: tuple = ("hourly", "daily")) -> list:
    """Recompute the rollups in `tables` for `dates` (default: each table's pending dates).

    Each table records which loads it has absorbed, so a cycle stopped after
    one table finishes the other on the next run. Returns the dates refreshed.
    """
    refreshed = set()
    for table in tables:
        load_ids = []
        todo = dates
        if todo is None:
            todo, load_ids = pending_dates(warehouse, table)
        if todo:
            warehouse.overwrite_partitions(table, _BUILDERS[table](_rows_of_dates(warehouse, todo)),
                                           ["bucket_date"])
            refreshed.update(todo)
        if load_ids:
            marks = (warehouse.spark.range(1)
                     .select(F.explode(F.array(*[F.lit(i).cast("long") for i in load_ids])).alias("load_id"),
                             F.lit(table).alias("table_name")))
            warehouse.append("refreshed", marks, keys=["load_id", "table_name"])
    return sorted(refreshed)


def mark_history_pending(warehouse: Warehouse) -> None:
    """Have every collection date of the history refreshed: the initial build of the rollups."""
    dates = (warehouse.history().select(F.to_date("collected_at").alias("collected_date")).distinct()
             .withColumn("load_id", F.lit(0).cast("long")))
    warehouse.append("pending", dates, keys=["collected_date", "load_id"])


def append_ranking(warehouse: Warehouse, as_of) -> bool:
    """Append the ranking run at as_of unless that run is already stored."""
    existing = warehouse.table("ranking")
    stamp = as_utc(as_of)
    if existing is not None and not ranking_run(existing, stamp).isEmpty():
        return False
    run = ranking.station_ranking(warehouse.history(since=stamp - dt.timedelta(hours=24)), stamp)
    # One write holds the whole run, so there is never a part of it to add to.
    warehouse.append("ranking", run.withColumn("run_date", F.to_date("computed_at")), partition_by=["run_date"])
    return True


def ranking_run(runs: DataFrame, computed_at) -> DataFrame:
    """One stored ranking run, read from the partition of its date."""
    stamp = ts_lit(computed_at)
    return runs.filter((F.col("run_date") == F.to_date(stamp)) & (F.col("computed_at") == stamp))


def newest_ranking(warehouse: Warehouse) -> DataFrame | None:
    """The newest stored ranking run, found from the partition names and then within the last date."""
    runs = warehouse.table("ranking")
    if runs is None:
        return None
    last = runs.filter(F.col("run_date") == runs.agg(F.max("run_date")).first()[0])
    return last.join(last.agg(F.max("computed_at").alias("computed_at")), "computed_at")


def write_ranking_history(warehouse: Warehouse, runs: DataFrame) -> None:
    """Store many runs (a backfill), replacing the run dates they cover."""
    warehouse.overwrite_partitions("ranking", runs.withColumn("run_date", F.to_date("computed_at")), ["run_date"],
                                   spread=["computed_at"])


def refresh_cycle(warehouse: Warehouse, as_of) -> DataFrame:
    """Hourly and daily rollups, then the ranking run and the quality checks, at one as_of."""
    refresh_rollups(warehouse)
    append_ranking(warehouse, as_of)
    checks = quality.data_quality_checks(warehouse.history(since=as_utc(as_of) - quality.WINDOW), as_of)
    quality.log_warnings(checks.collect())
    return checks
