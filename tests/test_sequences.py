"""Chunked sequence operators against plain Python on random timelines with gaps and long runs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from stationflow.operators import sequences

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _timeline(seed):
    rnd = random.Random(seed)
    rows, sid = [], 0
    for code in ("A", "B", "C"):
        t = T0
        bikes = rnd.randint(0, 3)
        for _ in range(rnd.randint(1, 400)):
            # Steps from seconds to several hours, so runs cross empty and full chunks.
            t += dt.timedelta(seconds=rnd.choice([30, 60, 600, 3600, 4 * 3600, 9 * 3600]))
            if rnd.random() < 0.3:
                bikes = rnd.randint(0, 3)
            sid += 1
            rows.append((sid, code, t, bikes))
    return rows


def _episodes(rows):
    out = {}
    by = {}
    for r in rows:
        by.setdefault(r[1], []).append(r)
    for code, rs in by.items():
        rs.sort(key=lambda r: (r[2], r[0]))
        i = 0
        while i < len(rs):
            if rs[i][3] == 0:
                j = i
                while j + 1 < len(rs) and rs[j + 1][3] == 0:
                    j += 1
                rec = rs[j + 1][2] if j + 1 < len(rs) else None
                out[(code, rs[i][2])] = (rs[j][2], rec, j - i + 1)
                i = j + 1
            else:
                i += 1
    return out


def test_episodes_match_brute_force(spark):
    for seed in range(4):
        rows = _timeline(seed)
        df = spark.createDataFrame(rows, "snapshot_id long, station_code string, collected_at timestamp, "
                                         "bikes_available int")
        got = {(r.station_code, r.start_at.replace(tzinfo=dt.timezone.utc)):
               (r.end_at.replace(tzinfo=dt.timezone.utc),
                r.recovered_at.replace(tzinfo=dt.timezone.utc) if r.recovered_at else None, r.snapshot_count)
               for r in sequences.empty_episodes(df).collect()}
        assert got == _episodes(rows), seed


def test_previous_and_next_rows(spark):
    rows = _timeline(7)
    df = spark.createDataFrame(rows, "snapshot_id long, station_code string, collected_at timestamp, "
                                     "bikes_available int")
    prev = {r.snapshot_id: r.prev_snapshot_id
            for r in sequences.with_previous(df, ["snapshot_id"]).collect()}
    nxt = {r.snapshot_id: r.next_snapshot_id for r in sequences.with_next(df, ["snapshot_id"]).collect()}
    by = {}
    for r in rows:
        by.setdefault(r[1], []).append(r)
    for rs in by.values():
        rs.sort(key=lambda r: (r[2], r[0]))
        for i, r in enumerate(rs):
            assert prev[r[0]] == (rs[i - 1][0] if i else None)
            assert nxt[r[0]] == (rs[i + 1][0] if i + 1 < len(rs) else None)
