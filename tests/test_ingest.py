"""The history load checked against a plain-Python load of the same records."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.sources.messages import is_json_object
from tests import bruteforce


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    d = os.path.join(data_root, request.param)
    q, ins, counts = bruteforce.load(os.path.join(d, "station_messages.parquet"),
                                     os.path.join(d, "station_snapshots.parquet"))
    return d, q, ins, counts


def test_quarantine_matches(spark, folder):
    d, q, _, _ = folder
    got = {(r.topic, r.partition, r.offset): list(r.reasons) for r in jobs.quarantine_messages(spark, d).collect()}
    assert got == q


def test_run_counts_match(spark, folder):
    d, _, _, counts = folder
    got = jobs.ingest_run_counts(spark, d).first().asDict()
    assert got == counts
    assert got["received"] == got["inserted"] + got["duplicate"] + got["rejected"]


def test_inserted_rows_match(spark, folder):
    d, _, ins, _ = folder
    rows = jobs.ingest_topic_batch(spark, d).collect()
    got = {(r.station_code, r.collected_at.replace(tzinfo=dt.timezone.utc)): r for r in rows}
    assert set(got) == set(ins)
    for key, want in ins.items():
        r = got[key]
        for c in bruteforce.COUNTS + bruteforce.FLAGS + ["station_name", "latitude", "longitude"]:
            assert getattr(r, c) == want[c], (key, c)
        lr = r.last_reported.replace(tzinfo=dt.timezone.utc) if r.last_reported else None
        assert lr == want["last_reported"]
        assert r.station_status == bruteforce.status(want)
        if want["capacity"] > 0:
            assert r.occupancy_rate == bruteforce.rate(want["bikes_available"], want["capacity"])
        else:
            assert r.occupancy_rate is None


def test_rejection_reasons_hourly(spark, folder):
    d, _, _, _ = folder
    import pyarrow.parquet as pq
    from collections import Counter
    recs = pq.read_table(os.path.join(d, "station_messages.parquet")).to_pylist()
    seen = {}
    for r in recs:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    want = Counter()
    for r in seen.values():
        _, reasons = bruteforce.decode(r["value"])
        hour = r["timestamp"].astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0)
        for reason in reasons:
            want[(hour, reason)] += 1
    got = {(row.hour_bucket.replace(tzinfo=dt.timezone.utc), row.reason): row.records
           for row in jobs.rejection_reasons_hourly(spark, d).collect()}
    assert got == dict(want)


def test_duplicate_message_report(spark, folder):
    import json
    import pyarrow.parquet as pq
    d = folder[0]
    recs = pq.read_table(os.path.join(d, "station_messages.parquet")).to_pylist()
    seen = {}
    for r in recs:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    groups = {}
    for r in seen.values():
        try:
            m = json.loads(r["value"].decode("utf-8")) if r["value"] is not None else None
        except ValueError:
            continue
        if not isinstance(m, dict):
            continue
        code, ca = m.get("station_code"), bruteforce.parse_ts(m.get("collected_at"))
        if not isinstance(code, str) or code == "" or ca is None:
            continue
        lr = m.get("last_reported")
        flags = [m.get(f) if isinstance(m.get(f), bool) else None for f in bruteforce.FLAGS]
        version = (m.get("station_name"), *[bruteforce.as_int(m.get(c)) for c in bruteforce.COUNTS], *flags,
                   m.get("latitude"), m.get("longitude"), None if lr == "" else lr)
        g = groups.setdefault((code, ca), [])
        g.append((version, r["timestamp"].astimezone(dt.timezone.utc)))
    want = {k: (len(v), len({x for x, _ in v}), min(t for _, t in v), max(t for _, t in v))
            for k, v in groups.items() if len(v) >= 2}
    got = {(r.station_code, r.collected_at.replace(tzinfo=dt.timezone.utc)):
           (r.copies, r.distinct_versions, r.first_seen.replace(tzinfo=dt.timezone.utc),
            r.last_seen.replace(tzinfo=dt.timezone.utc))
           for r in jobs.duplicate_message_report(spark, d).collect()}
    assert got == want


def test_values_that_are_not_one_json_object_are_refused(spark):
    from stationflow.sources.messages import INTEGER_TEXT, is_json_object
    values = [b'{"a": 1}', b' {"a": 1}\n', b'{"a": "\xff"}', b'{"a": 1} x', b'{"a": 1}{"b": 2}', b'{"a": 1}, 2', b'{"a": 1}]',
              b'[1]', b'{"a"', b'', None]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v binary").select("i", is_json_object(F.col("v").cast("string")))
    assert [ok for _, ok in sorted(rows.collect())] == [True, True] + [False] * 9
    counts = spark.createDataFrame([("5",), ("5\n",)], "t string").select(F.col("t").rlike(INTEGER_TEXT)).collect()
    assert [r[0] for r in counts] == [True, False]


def test_only_whole_json_objects_are_messages(spark):
    whole = '{"station_code": "1", "x": [1, {"y": "]}"}]}'
    good = [whole, f"  {whole}\n", "{}"]
    bad = [whole + "]}", whole + "]" + whole, whole + "," + whole, whole + ",0]{}", whole + whole, whole + "]", whole[:-1], f"[{whole}]",
           "7", "null", "", None, whole + "x", "{,}"]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_json_object(F.col("t")).alias("ok"))
    assert {r.t for r in df.where("ok").collect()} == set(good)
    assert df.where("ok is null").isEmpty()
