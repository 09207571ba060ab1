"""Physical plans: windowed reports push their time filter into the scan, and nothing runs in Python."""

import pytest

from stationflow import jobs
from stationflow.operators.latest import newest_per_key

WINDOWED = [
    ("network_overview", jobs.network_overview),
    ("network_overview_timeline", jobs.network_overview_timeline),
    ("top_saturated_stations", jobs.top_saturated_stations),
    ("hourly_network_profile", jobs.hourly_network_profile),
    ("bike_type_mix", jobs.bike_type_mix),
    ("problem_stations", jobs.problem_stations),
    ("daily_network_trend", jobs.daily_network_trend),
    ("weekly_heatmap", jobs.weekly_heatmap),
    ("station_hour_heatmap", jobs.station_hour_heatmap),
    ("approx_station_bikes_quantiles", jobs.approx_station_bikes_quantiles),
    ("rebalancing_pairs", jobs.rebalancing_pairs),
]

ALL_PURE = WINDOWED + [
    ("empty_episodes", jobs.empty_episodes),
    ("station_attribute_history", jobs.station_attribute_history),
    ("occupancy_anomalies", jobs.occupancy_anomalies),
    ("quarantine_messages", jobs.quarantine_messages),
    ("forecast_bikes_next_hour", jobs.forecast_bikes_next_hour),
    ("availability_by_5min", jobs.availability_by_5min),
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", WINDOWED, ids=[w[0] for w in WINDOWED])
def test_time_window_reaches_the_scan(spark, sf_dir, name, job):
    plan = _plan(job(spark, sf_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    assert all("GreaterThanOrEqual(collected_at" in s for s in scans if "station_snapshots" in s), plan


@pytest.mark.parametrize("name,job", ALL_PURE, ids=[w[0] for w in ALL_PURE])
def test_no_python_in_plan(spark, sf_dir, name, job):
    plan = _plan(job(spark, sf_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_grouped_reports_aggregate_before_the_shuffle(spark, sf_dir):
    plan = _plan(jobs.hourly_station_stats(spark, sf_dir))
    assert "partial_sum" in plan and "Exchange hashpartitioning" in plan


def test_newest_row_is_picked_among_the_rows_of_its_time(spark):
    rows = spark.sql("""select * from values ('a', 5, 1), ('a', 5, 2), ('a', 4, 9), ('b', 1, 3), ('c', null, 4), (null, 7, 5), (null, 6, 8)
                        as t (station_code, at, id)""")
    found = newest_per_key(rows, ["station_code"], ["at", "id"], ["at", "id"])
    assert {tuple(r) for r in found.collect()} == {("a", 5, 2), ("b", 1, 3), ("c", None, 4), (None, 7, 5)}
    # Sorting whole rows needs memory for all that it is given.
    assert "LeftSemi" in _plan(found).split("max_by")[-1]
