"""Refresh cycle: incremental equals full, reruns change nothing, maintenance rewrites only what it must."""

import datetime as dt
import os

from pyspark.sql import functions as F

from stationflow.operators import rollups
from stationflow.plans import maintenance
from stationflow.session import new_run_folder
from stationflow.sources.tables import read_snapshots

AS_OF = dt.datetime(2026, 4, 2, 18, tzinfo=dt.timezone.utc)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is not None, x if x is not None else 0) for x in t))


def _snapshot(wh):
    tables = {}
    for name, cols in (("hourly", rollups.HOURLY_COLUMNS), ("daily", rollups.DAILY_COLUMNS)):
        tables[name] = _rows(wh.table(name), cols)
    tables["ranking"] = _rows(wh.table("ranking"), ["computed_at", "station_code", "rank_saturation"])
    return tables


def test_unify_status_rewrites_only_dates_with_accented_rows(spark, sf_dir):
    snaps = read_snapshots(spark, sf_dir)
    target = new_run_folder(spark, "history")
    maintenance.rewrite_history(snaps, target)
    accented = {r[0] for r in snaps.filter(maintenance.accented_rows(F.col("station_status")))
                .select(F.to_date("collected_at")).distinct().collect()}
    before = {d: sorted(os.listdir(os.path.join(target, f"collected_date={d}")))
              for d in [r[0] for r in snaps.select(F.to_date("collected_at")).distinct().collect()]}
    dates = maintenance.unify_status_in_place(spark, target)
    assert set(dates) == accented
    for d, files in before.items():
        if d not in accented:
            assert sorted(os.listdir(os.path.join(target, f"collected_date={d}"))) == files
    cols = [c for c in snaps.columns]
    got = spark.read.parquet(target).select(*cols)
    want = maintenance.unify_status_rows(snaps)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
