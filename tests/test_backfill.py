"""Ranking backfill: every run equals a ranking computed on its own, including grid-edge rows."""

import datetime as dt

from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.functions.timecols import ts_lit
from stationflow.operators import ranking
from stationflow.sources.tables import read_snapshots

START = dt.datetime(2026, 4, 1, 18, 5, tzinfo=dt.timezone.utc)
STEP = dt.timedelta(minutes=5)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*ranking.RANKING_COLUMNS).collect())


def test_backfill_runs_equal_single_runs(spark, sf_dir):
    snaps = read_snapshots(spark, sf_dir)
    runs = jobs.ranking_backfill(spark, sf_dir)
    assert runs.select("computed_at").distinct().count() <= 288
    for k in (0, 1, 57, 144, 287):
        t = START + k * STEP
        single = ranking.station_ranking(snaps.filter(F.col("collected_at") <= ts_lit(t)), t)
        assert _rows(runs.filter(F.col("computed_at") == ts_lit(t))) == _rows(single), k


def test_rows_on_window_edges(spark):
    """Rows exactly at t - 24 h and at t belong to run t; a row just after t does not."""
    t = START + 10 * STEP
    rows = [
        ("A", "A", 5, 10, 0, t - dt.timedelta(hours=24)),
        ("A", "A", 10, 10, 0, t),
        ("B", "B", 1, 10, 9, t - dt.timedelta(hours=24, microseconds=1)),
        ("B", "B", 2, 10, 8, t - dt.timedelta(hours=3)),
        ("C", "C", 3, 10, 7, t + dt.timedelta(microseconds=1)),
    ]
    df = spark.createDataFrame(
        [(i, c, n, b, d, cap, ts) for i, (c, n, b, cap, d, ts) in enumerate(rows)],
        "snapshot_id long, station_code string, station_name string, bikes_available int, "
        "docks_available int, capacity int, collected_at timestamp"
    ).withColumn("occupancy_rate", (F.col("bikes_available") / F.col("capacity")).cast("decimal(5,4)"))
    runs = ranking.ranking_runs(df, START, STEP, 288)
    for k in (9, 10, 11, 298 - 288):
        tk = START + k * STEP
        single = ranking.station_ranking(df.filter(F.col("collected_at") <= ts_lit(tk)), tk)
        assert _rows(runs.filter(F.col("computed_at") == ts_lit(tk))) == _rows(single), k
    got = {r.station_code: r for r in runs.filter(F.col("computed_at") == ts_lit(t)).collect()}
    assert sorted(got) == ["A", "B"]
    assert got["A"].avg_bikes_available == 7.5


def test_top_list_stability_matches_run_lists(spark, sf_dir):
    runs = jobs.ranking_backfill(spark, sf_dir).collect()
    lists = {}
    for r in runs:
        lists.setdefault(r.computed_at, []).append((r.rank_saturation, r.station_code))
    tops = {t: {c for _, c in sorted(v)[:10]} for t, v in lists.items()}
    times = sorted(tops)
    got = {r.computed_at: r for r in jobs.ranking_top_stability(spark, sf_dir).collect()}
    assert sorted(got) == times
    for i, t in enumerate(times):
        prev = tops[times[i - 1]] if i else set()
        r = got[t]
        assert (r.top_size, r.kept, r.entered, r.left) == (
            len(tops[t]), len(tops[t] & prev), len(tops[t] - prev), len(prev - tops[t]))
