"""The scheduled cycle: load, refresh, rank and check on one lasting warehouse.

Each cycle continues from the tables that the last one left. Read positions are
stored after the history, so a cycle that stops midway is repeated without loss
or double rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.loader import latest_from_history
from stationflow.plans.ingest import ingest, unread
from stationflow.plans.refresh import mark_history_pending, ranking_run, refresh_cycle
from stationflow.plans.warehouse import Warehouse

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def newest_collection(warehouse: Warehouse) -> dt.datetime | None:
    """The greatest collected_at of the history, None when it is empty."""
    micros = warehouse.history().agg(F.unix_micros(F.max("collected_at"))).first()[0]
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


def load_cycle(warehouse: Warehouse, records: DataFrame, as_of=None) -> DataFrame:
    """Run one cycle over the unread ones of `records`; returns (measure, value) rows.

    Without unread records nothing is loaded and no table changes but for the
    ranking run of a new `as_of`, by default the newest collection time.
    """
    todo = unread(warehouse, records)
    measures = dict.fromkeys(("received", "inserted", "duplicate", "rejected"), 0)
    if not todo.isEmpty():
        measures.update(ingest(warehouse, todo))
    if warehouse.table("hourly") is None:
        mark_history_pending(warehouse)
    if warehouse.latest() is None:
        warehouse.publish_latest(latest_from_history(warehouse.history()))
    as_of = as_of or newest_collection(warehouse) or EPOCH
    checks = {row["check_name"]: row["observed"] for row in refresh_cycle(warehouse, as_of).collect()}
    run = warehouse.table("ranking")
    sizes = {"history_rows": warehouse.history(), "latest_stations": warehouse.latest(),
             "hourly_rows": warehouse.table("hourly"), "daily_rows": warehouse.table("daily"),
             "ranked_stations": None if run is None else ranking_run(run, as_of)}
    measures |= {name: 0 if table is None else table.count() for name, table in sizes.items()} | checks
    rows = F.array(*(F.struct(F.lit(name).alias("measure"), F.lit(int(value)).cast("long").alias("value"))
                     for name, value in measures.items()))
    return warehouse.spark.range(1).select(F.inline(rows))
