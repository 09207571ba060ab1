"""Lost demand and area service levels against plain Python over the smallest history and odd rows."""

import math
import os
from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from stationflow import jobs
from stationflow.operators import demand
from stationflow.sources.tables import read_snapshots

HOUR = 3_600_000_000
EPOCH = datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def stations(spark, folder):
    """Each station's rows as (microseconds, snapshot_id, status, bikes, docks, latitude, longitude), in order."""
    found = defaultdict(list)
    for r in read_snapshots(spark, folder).collect():
        micros = (r.collected_at.replace(tzinfo=None) - EPOCH) // timedelta(microseconds=1)
        found[r.station_code].append((micros, r.snapshot_id, r.station_status, r.bikes_available, r.docks_available,
                                      r.latitude, r.longitude))
    return {code: sorted(rows, key=lambda row: row[:2]) for code, rows in found.items()}


def moment(micros):
    return datetime.fromtimestamp(micros // 1_000_000, timezone.utc)


def test_lost_demand(spark, folder, stations):
    want = {}
    for code, rows in stations.items():
        sums, counted = defaultdict(lambda: [0, 0, 0, 0]), []
        for (t, _, status, bikes, docks, *_), later in zip(rows, rows[1:], strict=False):
            if later[0] - t > HOUR or status != "en_service":
                continue
            change, hours, at = later[3] - bikes, (later[0] - t) / HOUR, moment(t)
            of_hour = sums[at.hour]
            if bikes > 0:
                of_hour[0] += max(0, -change)
                of_hour[1] += hours
            if docks > 0:
                of_hour[2] += max(0, change)
                of_hour[3] += hours
            counted.append((at, hours, bikes == 0, docks == 0))
        for at, hours, empty, full in counted:
            rentals, with_bikes, returns, with_docks = sums[at.hour]
            row = want.setdefault((code, at.date()), [0.0] * 4)
            row[0] += hours * empty
            row[1] += hours * empty * (rentals / with_bikes if with_bikes else 0)
            row[2] += hours * full
            row[3] += hours * full * (returns / with_docks if with_docks else 0)
    got = {(r[0], r[1]): list(r)[2:] for r in jobs.unmet_demand_daily(spark, folder).collect()}
    assert got.keys() == want.keys() and any(row[1] for row in want.values())
    for key, row in want.items():
        assert got[key] == pytest.approx(row, abs=1e-9)


def metres(a, b):
    (p, x), (q, y) = (map(math.radians, place) for place in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_area_service(spark, folder, stations):
    places = {code: next(((r[5], r[6]) for r in reversed(rows) if r[5] is not None and r[6] is not None), None)
              for code, rows in stations.items()}
    near = {a: [b for b in places if b != a and places[a] and places[b] and metres(places[a], places[b]) <= 1000] for a in places}
    low, high = min(r[0][0] for r in stations.values()), max(r[-1][0] for r in stations.values())
    times = {code: [r[0] for r in rows] for code, rows in stations.items()}
    want = {}
    for t in range(-(-low // (HOUR // 12)) * (HOUR // 12), high + 1, HOUR // 12):
        state = {}
        for code, rows in stations.items():
            i = bisect_right(times[code], t) - 1
            if i >= 0 and rows[i][0] > t - HOUR:
                state[code] = tuple(rows[i][2] == "en_service" and n > 0 for n in rows[i][3:5])
        for code, offers in state.items():
            row = want.setdefault((code, moment(t).date()), [len(near[code]), 0, 0, 0, 0, 0])
            row[1] += 1
            for i, offered in enumerate(offers):
                if not offered:
                    row[2 + 2 * i] += 1
                    row[3 + 2 * i] += not any(state[n][i] for n in near[code] if n in state)
    got = {(r[0], r[1]): list(r)[2:] for r in jobs.area_service_level(spark, folder).collect()}
    assert any(row[3] for row in want.values())
    assert got == want


def test_no_history_gives_no_rows(spark, folder):
    none = read_snapshots(spark, folder).limit(0)
    assert demand.unmet_demand(none).isEmpty() and demand.area_service_level(none).isEmpty()
