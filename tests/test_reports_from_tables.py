"""Reports from stored tables, publishing to the lasting topic, and the audit of what was loaded."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.operators import audit, indicators, ranking
from stationflow.plans.warehouse import Warehouse
from stationflow.session import new_run_folder
from stationflow.sources.tables import  read_snapshots


def test_report_from_tables_equals_the_indicators_over_the_history(spark, odd_dir):
    root = new_run_folder(spark, "report")
    got = {(r.indicator, r.item, r.station_name, r.measure): r.value for r in
           jobs.indicator_report(spark, odd_dir, warehouse=root).collect()}
    wh = Warehouse(spark, root, seed_history=os.path.join(odd_dir, "station_snapshots.parquet"))
    history = wh.history().cache()
    as_of = history.agg(F.max("collected_at")).first()[0].replace(tzinfo=dt.timezone.utc)
    run = ranking.station_ranking(history, as_of)
    hour, day = "%Y-%m-%d %H:%M", "%Y-%m-%d 00:00"
    reports = [
        (indicators.network_overview(history, as_of), [], lambda r: ("", None)),
        (indicators.top_saturated(run), [], lambda r: (r.station_code, r.station_name)),
        (indicators.top_empty(run), [], lambda r: (r.station_code, r.station_name)),
        (indicators.hourly_network_profile(history, as_of), [], lambda r: (r.hour_bucket.strftime(hour), None)),
        (indicators.bike_type_mix(history, as_of), [], lambda r: (r.hour_bucket.strftime(hour), None)),
        (indicators.problem_stations(history, as_of), [], lambda r: (r.station_code, r.station_name)),
        (indicators.daily_network_trend(history, as_of), [], lambda r: (r.day_bucket.strftime(day), None)),
        (indicators.weekly_heatmap(history, as_of), ["day_of_week", "hour_of_day"],
         lambda r: (f"{r.day_of_week}-{r.hour_of_day}", None)),
    ]
    want = {}
    for number, (report, key, name) in enumerate(reports, start=1):
        numeric = [f.name for f in report.schema if f.dataType.typeName() in ("integer", "long", "decimal") and f.name not in key]
        for row in report.collect():
            want |= {(number, *name(row), c): row[c] for c in numeric}
    history.unpersist()
    assert {k[0] for k in want} == set(range(1, 9))
    assert got == want


def test_audit_reads_only_what_the_group_committed(spark, odd_dir):
    got = jobs.audit_topic_against_history(spark, odd_dir)
    assert got.columns == ["station_code", "collected_at", "partition", "offset", "issue", "fields"]
    assert got.groupBy("station_code", "collected_at").count().where("count > 1").isEmpty()
    assert jobs.audit_topic_against_history(spark, odd_dir, "nobody").isEmpty()
    stored = read_snapshots(spark, odd_dir)
    lost = got.where("issue = 'lost'")
    assert lost.join(stored, ["station_code", "collected_at"], "left_semi").isEmpty()
