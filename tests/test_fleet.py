"""Truck moves, overnight stocks and the fault worklist against plain Python loops."""

import datetime as dt
import itertools
import math
import os
import random
from collections import defaultdict

import pytest

from stationflow import jobs
from stationflow.operators import faults, fleet
from stationflow.sources.tables import read_snapshots

AS_OF = dt.datetime(2026, 4, 2, 18)
READINGS = ("bikes_available", "mechanical_bikes", "electric_bikes", "docks_available", "last_reported")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def timelines(snapshots):
    found = defaultdict(list)
    for row in snapshots.collect():
        found[row.station_code].append(row)
    return {code: sorted(rows, key=lambda r: r.collected_at) for code, rows in found.items()}


def live(snapshots):
    last = {code: rows[-1] for code, rows in timelines(snapshots).items()}
    return {code: r for code, r in last.items()
            if r.collected_at >= AS_OF - dt.timedelta(minutes=5) and r.station_status == "en_service"}


def metres(a, b):
    (p, x), (q, y) = (map(math.radians, (s.latitude, s.longitude)) for s in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, h)))


def moves_by_loop(snapshots):
    stations = {code: r for code, r in live(snapshots).items() if r.latitude is not None and r.longitude is not None}
    spare = {code: r.bikes_available - r.capacity // 2 for code, r in stations.items()}
    room = {code: min(-spare[code], r.docks_available) for code, r in stations.items()}
    pairs = sorted((metres(stations[a], stations[b]), a, b) for a in stations for b in stations if spare[a] > 0 and room[b] > 0)
    plan = {}
    for _, a, b in pairs:
        moved = min(spare[a], room[b])
        if moved > 0:
            plan[a, b] = moved
            spare[a] -= moved
            room[b] -= moved
    return plan


def some_stations(spark, n):
    """One made-up reading each, a few stations very far away."""
    rng = random.Random(n)
    rows = []
    for i in range(n):
        capacity = rng.randint(0, 40)
        bikes = rng.randint(0, capacity + 2)
        rows.append((i, f"{i:04}", AS_OF, "en_service", bikes, max(0, capacity - bikes - rng.randint(0, 2)), capacity,
                     48.8 + rng.random() / 8 - (i % 50 == 7) * 90, 2.3 + rng.random() / 8))
    return spark.createDataFrame(rows, "snapshot_id long, station_code string, collected_at timestamp, station_status string, "
                                 "bikes_available int, docks_available int, capacity int, latitude double, longitude double")


def test_moves_on_stored_history(spark, folder):
    got = {(r.from_code, r.to_code): r.bikes_moved for r in jobs.rebalancing_plan(spark, folder).collect()}
    assert got == moves_by_loop(read_snapshots(spark, folder))


def test_moves_over_many_stations(spark):
    stations = some_stations(spark, 150)
    want = moves_by_loop(stations)
    assert len(want) > 50
    assert {(r.from_code, r.to_code): r.bikes_moved for r in fleet.rebalancing_plan(stations, AS_OF).collect()} == want
    assert fleet.rebalancing_plan(stations.limit(0), AS_OF).count() == 0


def failures(days, capacity, stock):
    failed = 0
    for changes in days.values():
        level = stock
        for change in changes:
            for _ in range(abs(change)):
                step = 1 if change > 0 else -1
                if 0 <= level + step <= capacity:
                    level += step
                else:
                    failed += 1
    return failed


def test_overnight_stocks(spark, folder):
    snapshots = read_snapshots(spark, folder)
    rows, stations = timelines(snapshots), live(snapshots)
    curves, stock = {}, {}
    for code, r in stations.items():
        days = defaultdict(list)
        for a, b in itertools.pairwise(rows[code]):
            if a.station_status == b.station_status == "en_service" and a.collected_at.date() == b.collected_at.date():
                days[a.collected_at.date()].append(b.bikes_available - a.bikes_available)
        curves[code] = [failures(days, r.capacity, s) for s in range(r.capacity + 1)]
        stock[code] = min(r.bikes_available, r.capacity)
    # All plans, station by station from the last: fewest failures for each number of bikes, then most bikes at the first codes.
    best = {0: (0, ())}
    for code in sorted(stations, reverse=True):
        longer = {}
        for (used, (cost, plan)), (s, more) in itertools.product(best.items(), enumerate(curves[code])):
            option = (cost + more, (-s, *plan))
            longer[used + s] = min(longer.get(used + s, option), option)
        best = longer
    targets = dict(zip(sorted(stations), (-s for s in best[sum(stock.values())][1]), strict=True))
    got = {r.station_code: tuple(r)[1:] for r in jobs.overnight_fleet_plan(spark, folder).collect()}
    assert got == {code: (r.capacity, stock[code], targets[code], curves[code][stock[code]], curves[code][targets[code]])
                   for code, r in stations.items()}


def faults_by_loop(snapshots, as_of):
    shows = {
        "out_of_service": lambda r: (r.is_installed is False, None),
        "incoherent": lambda r: (r.bikes_available > r.capacity, r.bikes_available - r.capacity),
        "missing_docks": lambda r: (r.is_installed and r.bikes_available + r.docks_available < r.capacity,
                                    r.capacity - r.bikes_available - r.docks_available),
    }
    found = {}
    for code, rows in timelines(snapshots.where(f"collected_at <= '{as_of}'")).items():
        last = rows[-1]
        where = (last.station_name, last.latitude, last.longitude)
        for fault, shown in shows.items():
            run = list(itertools.takewhile(lambda r, shown=shown: shown(r)[0], reversed(rows)))
            if run:
                found[code, fault] = (run[-1].collected_at, shown(last)[1], *where)
        run = list(itertools.takewhile(lambda r, last=last: all(r[c] == last[c] for c in READINGS), reversed(rows)))
        if last.collected_at - run[-1].collected_at >= dt.timedelta(hours=6):
            found[code, "frozen"] = (run[-1].collected_at, None, *where)
        if last.collected_at < as_of - dt.timedelta(minutes=10):
            found[code, "silent"] = (last.collected_at, None, *where)
    return found


@pytest.mark.parametrize("hours_ago", [0, 100, 333])
def test_open_faults(spark, folder, hours_ago):
    as_of = AS_OF - dt.timedelta(hours=hours_ago)
    got = {(r.station_code, r.fault): tuple(r)[2:] for r in jobs.open_station_faults(spark, folder, as_of=str(as_of)).collect()}
    assert got == faults_by_loop(read_snapshots(spark, folder), as_of)
    assert got or folder.endswith("sf0.001")


def test_no_history_gives_no_plan(spark, folder):
    none = read_snapshots(spark, folder).limit(0)
    assert fleet.overnight_fleet_plan(none, AS_OF).isEmpty() and faults.open_station_faults(none, AS_OF).isEmpty()
