"""The scheduled cycle and the offset resume against a plain-Python load; jobs without any rows."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stationflow import jobs
from stationflow.operators import rollups
from stationflow.plans.warehouse import Warehouse
from stationflow.session import new_run_folder
from stationflow.sources.tables import read_snapshots
from tests import bruteforce


@pytest.fixture(scope="module")
def unread_load(data_root, tmp_path_factory):
    """What a plain-Python load makes of the records at or past the group's committed offsets."""
    folder = os.path.join(data_root, "odd")
    committed = {(r["topic"], r["partition"]): r["committed_offset"]
                 for r in pq.read_table(os.path.join(folder, "consumer_offsets.parquet")).to_pylist()
                 if r["group_id"] == "dag-ingest"}
    messages = pq.read_table(os.path.join(folder, "station_messages.parquet"))
    rows = [r for r in messages.to_pylist() if r["offset"] >= committed.get((r["topic"], r["partition"]), 0)]
    path = str(tmp_path_factory.mktemp("unread") / "messages.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=messages.schema), path)
    return folder, *bruteforce.load(path, os.path.join(folder, "station_snapshots.parquet"))


def test_resume_loads_what_the_group_has_not_read(spark, unread_load):
    folder, _, inserted, _ = unread_load
    got = {(r.station_code, r.collected_at.replace(tzinfo=dt.timezone.utc))
           for r in jobs.resume_ingest_from_offsets(spark, folder).collect()}
    assert got == set(inserted)


def test_cycle_continues_from_its_warehouse(spark, unread_load):
    folder, _, inserted, counts = unread_load
    root = new_run_folder(spark, "lasting")
    first = {r.measure: r.value for r in jobs.run_load_cycle(spark, folder, warehouse=root).collect()}
    assert {name: first[name] for name in counts} == counts
    assert first["history_rows"] == read_snapshots(spark, folder).count() + len(inserted)
    history = Warehouse(spark, root, seed_history=os.path.join(folder, "station_snapshots.parquet")).history()
    assert first["latest_stations"] == history.select("station_code").distinct().count()
    assert first["hourly_rows"] == rollups.hourly_station_stats(history).count()
    assert first["daily_rows"] == rollups.daily_station_stats(history).count()
    assert first["ranked_stations"] > 0 and first["recent_data_exists"] > 0
    second = {r.measure: r.value for r in jobs.run_load_cycle(spark, folder, warehouse=root).collect()}
    assert second == first | dict.fromkeys(counts, 0)


def test_ranking_runs_stay_in_one_history(spark, odd_dir):
    root = new_run_folder(spark, "rankings")
    runs = ["2026-04-01 18:00:00", "2026-04-02 18:00:00", "2026-04-02 18:00:00"]
    sizes = [jobs.compute_station_ranking(spark, odd_dir, as_of, root).count() for as_of in runs]
    assert sizes[1] == sizes[2] > 0
    assert Warehouse(spark, root).table("ranking").count() == sizes[0] + sizes[1]


def test_jobs_without_rows_return_empty_tables(spark, odd_dir, tmp_path):
    assert jobs.ranking_backfill(spark, odd_dir, "2031-01-01 00:00:00", 3).count() == 0
    assert jobs.compute_station_ranking(spark, odd_dir, "2031-01-01 00:00:00").count() == 0
    read_snapshots(spark, odd_dir).limit(0).write.parquet(str(tmp_path / "station_snapshots.parquet"))
    for job in (jobs.refresh_hourly_stats, jobs.refresh_daily_stats, jobs.latest_station_state, jobs.unify_status_spelling):
        assert job(spark, str(tmp_path)).count() == 0
