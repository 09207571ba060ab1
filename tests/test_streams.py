"""Streams give the batch answer for any split into batches and across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.operators import rollups
from stationflow.plans.warehouse import Warehouse
from stationflow.session import new_run_folder
from stationflow.streaming import ingest_stream, monitors
from stationflow.sources.tables import read_snapshots


def _land(df, folder, pieces, order_col):
    """Write `df` as `pieces` files in `order_col` order, one write per file (test input)."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = float(lo), float(hi)
    step = (hi - lo) / pieces
    for i in range(pieces):
        a = lo + i * step
        cond = (F.col(order_col) >= a) if i == 0 else (F.col(order_col) > a)
        if i < pieces - 1:
            cond = cond & (F.col(order_col) <= a + step)
        df.filter(cond).drop("_o").coalesce(1).write.mode("append").parquet(folder)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is not None, x if x is not None else 0) for x in t))


def test_slices_are_ordered_bounded_and_complete(spark):
    rows = [("t", p, o) for p in (0, 1, 2) for o in range(0, 1000, 1 + 6 * p)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long")
    slices = ingest_stream.plan_slices(records, 100)
    seen = [[r for r in rows if first <= r[1:] <= last] for first, last in slices]
    assert sum(seen, []) == rows and max(map(len, seen)) <= 100
    for (first, last), want in zip(slices[::5], seen[::5], strict=True):
        assert sorted(map(tuple, records.where(ingest_stream.within(first, last)).collect())) == want
    assert ingest_stream.plan_slices(records.limit(0), 100) == []


def test_replayed_monitor_batch_changes_nothing(spark, sf_dir):
    snaps = read_snapshots(spark, sf_dir)
    wh = Warehouse(spark, new_run_folder(spark, "replay-batch"))
    part = snaps.filter(F.dayofmonth("collected_at") == 2)
    monitors.hourly_batch(wh, part, 0)
    first = _rows(monitors.hourly_result(wh), rollups.HOURLY_COLUMNS)
    monitors.hourly_batch(wh, part, 0)
    assert _rows(monitors.hourly_result(wh), rollups.HOURLY_COLUMNS) == first


def test_backlog_of_small_files_takes_few_batches_and_files(spark, sf_dir, monkeypatch):
    root = new_run_folder(spark, "backlog")
    snaps = read_snapshots(spark, sf_dir)
    snaps.repartition(12).write.parquet(os.path.join(root, "data", "station_snapshots.parquet"))
    monkeypatch.setattr(jobs, "new_run_folder", lambda spark, name: os.path.join(root, name))
    got = jobs.hourly_stats_stream(spark, os.path.join(root, "data"))
    want = rollups.hourly_station_stats(snaps)
    assert _rows(got, want.columns) == _rows(want, want.columns)
    stored = spark.read.parquet(os.path.join(root, "hourly-stream", "rows"))
    assert stored.select("batch_id").distinct().count() == 1
    assert len(stored.inputFiles()) == stored.select("collected_date").distinct().count()
