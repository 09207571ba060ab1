"""Reports without a fixed SQL answer: checked by brute force or by their acceptance rules."""

import datetime as dt
import math
import os
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.operators import forecasting, profiles
from stationflow.sources.tables import read_snapshots


@pytest.fixture(scope="module")
def rows(sf_dir):
    table = pq.read_table(os.path.join(sf_dir, "station_snapshots.parquet")).to_pylist()
    for r in table:
        r["collected_at"] = r["collected_at"].astimezone(dt.timezone.utc)
    return table


def _utc(ts):
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts


def test_usage_clusters_match_plain_kmeans(spark, sf_dir, rows):
    sums = defaultdict(lambda: [0, 0])
    for r in rows:
        if r["occupancy_rate"] is not None:
            cell = sums[(r["station_code"], r["collected_at"].hour)]
            cell[0] += int(r["occupancy_rate"] * 10000)
            cell[1] += 1
    codes = sorted({c for c, _ in sums})
    profiles = {}
    for c in codes:
        tot = sum(sums[(c, h)][0] for h in range(24) if (c, h) in sums)
        n = sum(sums[(c, h)][1] for h in range(24) if (c, h) in sums)
        overall = tot / n / 10000
        profiles[c] = np.array([sums[(c, h)][0] / sums[(c, h)][1] / 10000 if (c, h) in sums else overall
                                for h in range(24)])
    x = np.array([profiles[c] for c in codes])
    centres = x[:4].copy()
    assign = None
    for _ in range(50):
        d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
        new = d.argmin(axis=1)
        centres = np.array([x[new == k].mean(axis=0) if (new == k).any() else centres[k] for k in range(4)])
        if assign is not None and (new == assign).all():
            assign = new
            break
        assign = new
    got = {r.station_code: (r.cluster, r.distance) for r in jobs.station_usage_clusters(spark, sf_dir).collect()}
    assert set(got) == set(codes)
    for i, c in enumerate(codes):
        assert got[c][0] == assign[i]
        assert math.isclose(got[c][1], float(np.sqrt(((x[i] - centres[assign[i]]) ** 2).sum())), rel_tol=1e-9,
                            abs_tol=1e-12)


@pytest.mark.parametrize("z_limit", [3.0, 2.5])
def test_occupancy_anomalies_match_brute_force(spark, sf_dir, rows, z_limit):
    cells = defaultdict(lambda: [0, 0])
    for r in rows:
        if r["occupancy_rate"] is not None:
            hb = r["collected_at"].replace(minute=0, second=0, microsecond=0)
            c = cells[(r["station_code"], hb)]
            c[0] += int(r["occupancy_rate"] * 10000)
            c[1] += 1
    groups = defaultdict(list)
    for (code, hb), (s, n) in cells.items():
        groups[(code, (hb.weekday() + 1) % 7, hb.hour)].append((hb, Fraction(s, n * 10000)))
    want = {}
    for (code, _, _), members in groups.items():
        for hb, m in members:
            others = [v for h, v in members if h != hb]
            if len(others) < 3:
                continue
            mu = sum(others) / len(others)
            var = sum((v - mu) ** 2 for v in others) / len(others)
            # Exact test of |m - mu| > z_limit * sigma: compare squares of fractions.
            if var > 0 and (m - mu) ** 2 > Fraction(z_limit) ** 2 * var:
                want[(code, hb)] = (float(m), float(mu), math.sqrt(float(var)))
    got = {(r.station_code, _utc(r.hour_bucket)): r
           for r in profiles.occupancy_anomalies(read_snapshots(spark, sf_dir), z_limit=z_limit).collect()}
    assert set(got) == set(want)
    for k, (m, mu, sd) in want.items():
        r = got[k]
        assert math.isclose(r.mean_occupancy, m, rel_tol=1e-9)
        assert math.isclose(r.baseline_mean, mu, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.baseline_std, sd, rel_tol=1e-6)


def _labels(rows):
    by_station = defaultdict(list)
    for r in rows:
        by_station[r["station_code"]].append(r)
    labels = {}
    for code, rs in by_station.items():
        rs.sort(key=lambda r: (r["collected_at"], r["snapshot_id"]))
        times = [r["collected_at"] for r in rs]
        import bisect
        for r in rs:
            target = r["collected_at"] + dt.timedelta(minutes=60)
            lo = bisect.bisect_left(times, target - dt.timedelta(minutes=5))
            hi = bisect.bisect_right(times, target + dt.timedelta(minutes=5))
            best = None
            for j in range(lo, hi):
                d = abs((times[j] - target).total_seconds())
                if best is None or d < best[0] or (d == best[0] and times[j] < best[1]["collected_at"]):
                    best = (d, rs[j])
            if best:
                labels[(code, r["collected_at"])] = (r, best[1])
    return labels


def test_forecast_beats_persistence(spark, sf_dir, rows):
    labels = _labels(rows)
    cutoff = dt.datetime(2026, 3, 26, tzinfo=dt.timezone.utc)
    want = {k: v for k, v in labels.items() if k[1] >= cutoff}
    got = jobs.forecast_bikes_next_hour(spark, sf_dir).collect()
    keyed = {(r.station_code, _utc(r.collected_at)): r for r in got}
    assert set(keyed) == set(want)
    err_model = err_base = 0.0
    for k, (row, label) in want.items():
        r = keyed[k]
        assert r.actual_bikes == label["bikes_available"]
        assert 0 <= r.predicted_bikes <= max(row["capacity"], 0)
        err_model += abs(r.predicted_bikes - label["bikes_available"])
        err_base += abs(row["bikes_available"] - label["bikes_available"])
    assert err_model <= err_base


def test_empty_risk_beats_persistence(spark, sf_dir, rows):
    got = jobs.empty_risk_next_hour(spark, sf_dir).collect()
    labels = _labels(rows)
    se_model = se_base = 0.0
    for r in got:
        row, label = labels[(r.station_code, _utc(r.collected_at))]
        actual = 1.0 if label["bikes_available"] == 0 else 0.0
        assert r.actual_empty == (actual == 1.0)
        assert 0.0 <= r.p_empty <= 1.0
        se_model += (r.p_empty - actual) ** 2
        se_base += ((1.0 if row["bikes_available"] == 0 else 0.0) - actual) ** 2
    assert se_model <= se_base


def test_approx_reports_meet_their_error_bounds(spark, sf_dir, rows):
    exact = defaultdict(set)
    occ = defaultdict(list)
    for r in rows:
        hb = r["collected_at"].replace(minute=0, second=0, microsecond=0)
        exact[hb].add(r["station_code"])
        if r["occupancy_rate"] is not None:
            occ[hb].append(float(r["occupancy_rate"]))
    for r in jobs.approx_distinct_stations_hourly(spark, sf_dir).collect():
        true = len(exact[_utc(r.hour_bucket)])
        assert abs(r.approx_stations - true) <= 0.05 * true
    for r in jobs.approx_occupancy_quantiles(spark, sf_dir).collect():
        vals = occ[_utc(r.hour_bucket)]
        n = len(vals)
        assert r.value_count == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert sum(x <= v for x in vals) >= math.floor((q - 0.01) * n)
            assert sum(x >= v for x in vals) >= math.floor((1 - q - 0.01) * n)


def test_frequent_keys(spark, sf_dir):
    recs = pq.read_table(os.path.join(sf_dir, "station_messages.parquet")).to_pylist()
    seen = {(r["topic"], r["partition"], r["offset"]): r["key"] for r in recs}
    n = len(seen)
    counts = defaultdict(int)
    for k in seen.values():
        if k is not None:
            counts[k.decode("utf-8")] += 1
    got = {r.key: r.est_count for r in jobs.approx_frequent_message_keys(spark, sf_dir).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert counts[k] >= 0.005 * n
        assert abs(est - counts[k]) <= 0.005 * n


def test_rebalancing_pairs_match_all_pairs(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    as_of = dt.datetime(2026, 4, 2, 18, tzinfo=dt.timezone.utc)
    table = pq.read_table(os.path.join(d, "station_snapshots.parquet")).to_pylist()
    latest = {}
    for r in table:
        if r["collected_at"] >= as_of - dt.timedelta(minutes=5):
            cur = latest.get(r["station_code"])
            if cur is None or r["collected_at"] > cur["collected_at"]:
                latest[r["station_code"]] = r
    live = [r for r in latest.values() if r["station_status"] == "en_service"
            and r["latitude"] is not None and r["longitude"] is not None]

    def dist(a, b):
        p1, p2 = math.radians(a["latitude"]), math.radians(b["latitude"])
        dp, dl = p2 - p1, math.radians(b["longitude"] - a["longitude"])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371000.0 * math.asin(math.sqrt(min(h, 1.0)))

    radius = 5000.0
    want = {(f["station_code"], e["station_code"]): dist(f, e) for f in live for e in live
            if f is not e and f["docks_available"] == 0 and e["bikes_available"] == 0 and dist(f, e) <= radius}
    got = {(r.full_code, r.empty_code): r.distance_m
           for r in jobs.rebalancing_pairs(spark, d, radius_m=radius).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9)


def test_nearest_available_matches_all_pairs(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    as_of = dt.datetime(2026, 4, 2, 18, tzinfo=dt.timezone.utc)
    table = pq.read_table(os.path.join(d, "station_snapshots.parquet")).to_pylist()
    latest = {}
    for r in table:
        if r["collected_at"] >= as_of - dt.timedelta(minutes=5):
            cur = latest.get(r["station_code"])
            if cur is None or r["collected_at"] > cur["collected_at"]:
                latest[r["station_code"]] = r
    live = [r for r in latest.values() if r["station_status"] == "en_service"
            and r["latitude"] is not None and r["longitude"] is not None]

    def dist(a, b):
        p1, p2 = math.radians(a["latitude"]), math.radians(b["latitude"])
        dp, dl = p2 - p1, math.radians(b["longitude"] - a["longitude"])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371000.0 * math.asin(math.sqrt(min(h, 1.0)))

    radius = 3000.0
    got = {r.station_code: r for r in jobs.station_nearest_available(spark, d, radius_m=radius).collect()}
    assert set(got) == {r["station_code"] for r in live}
    for a in live:
        for field, label in (("bikes_available", "bikes"), ("docks_available", "docks")):
            cands = sorted((dist(a, b), b["station_code"]) for b in live
                           if b is not a and b[field] > 0 and dist(a, b) <= radius)
            r = got[a["station_code"]]
            if cands:
                assert getattr(r, f"nearest_with_{label}") == cands[0][1]
                assert math.isclose(getattr(r, f"{label}_distance_m"), cands[0][0], rel_tol=1e-9)
            else:
                assert getattr(r, f"nearest_with_{label}") is None


def test_hourly_rebalancing_need(spark, sf_dir, rows):
    as_of = dt.datetime(2026, 4, 2, 18, tzinfo=dt.timezone.utc)
    start = as_of - dt.timedelta(hours=24)
    cells = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        if r["collected_at"] >= start:
            hb = r["collected_at"].replace(minute=0, second=0, microsecond=0)
            c = cells[(hb, r["station_code"])]
            c[0] += r["bikes_available"]
            c[1] += 1
            c[2] = max(c[2], r["capacity"])
    hours = defaultdict(lambda: [0, 0, 0, Fraction(0), Fraction(0)])
    for (hb, _), (s, n, cap) in cells.items():
        if hb < start:
            continue
        m = Fraction(s, n)
        sur = max(m - Fraction(4, 5) * cap, 0)
        dfc = max(Fraction(1, 5) * cap - m, 0)
        h = hours[hb]
        h[0] += 1
        h[1] += sur > 0
        h[2] += dfc > 0
        h[3] += sur
        h[4] += dfc
    got = {_utc(r.hour_bucket): r for r in jobs.hourly_rebalancing_need(spark, sf_dir).collect()}
    assert set(got) == set(hours)
    for hb, (n, over, under, sur, dfc) in hours.items():
        r = got[hb]
        assert (r.stations, r.stations_over, r.stations_under) == (n, over, under)
        assert abs(r.surplus_bikes - float(sur)) <= 0.05 + 1e-9
        assert abs(r.deficit_bikes - float(dfc)) <= 0.05 + 1e-9
        assert abs(r.bikes_to_move - float(min(sur, dfc))) <= 0.05 + 1e-9


def test_labels_take_one_shuffle_and_are_found_across_hours(spark):
    # (minute, bikes) of one station: labels before, at and after the full hour, a tie, and none in reach.
    minutes = [(0, 1), (2, 2), (55, 3), (58, 4), (62, 5), (118, 6), (126, 7), (300, 8)]
    rows = [(i, "a", m * 60, bikes, 20) for i, (m, bikes) in enumerate(minutes)]
    snaps = spark.createDataFrame(rows, "snapshot_id long, station_code string, s long, bikes_available int, capacity int") \
        .withColumn("collected_at", F.timestamp_seconds("s"))
    labelled = forecasting.labelled_rows(snaps)
    got = {r.bikes_available: r.label_bikes for r in labelled.collect()}
    # Minute 0 looks for 60 (58 and 62 tie: the earlier), 2 for 62, 55 for 115 (118), 58 for 118, 62 for 122 (118 and 126 tie).
    assert got == {1: 4, 2: 5, 3: 6, 4: 6, 5: 6}
    plan = labelled._jdf.queryExecution().sparkPlan().toString() + labelled._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
