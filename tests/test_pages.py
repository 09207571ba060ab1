"""Page collection and the broker-less load checked against plain Python."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from stationflow import jobs
from tests import bruteforce

INT_TEXT = re.compile(r"^[+-]?[0-9]+$")
COUNT_FIELDS = [("numbikesavailable", "bikes_available"), ("mechanical", "mechanical_bikes"),
                ("ebike", "electric_bikes"), ("numdocksavailable", "docks_available"), ("capacity", "capacity")]


def _count(text):
    if text is None or text == "":
        return 0
    if INT_TEXT.match(text) and -2 ** 31 <= int(text) < 2 ** 31:
        return int(text)
    return None


def _messages(folder):
    pages = pq.read_table(os.path.join(folder, "station_pages.parquet")).to_pylist()
    out = []
    for p in sorted(pages, key=lambda p: (p["collected_at"], p["page_id"])):
        for pos, r in enumerate(p["results"] or []):
            if not r["stationcode"]:
                continue
            geo = r["coordonnees_geo"]
            msg = {"station_code": r["stationcode"], "station_name": r["name"] if r["name"] is not None else ""}
            msg.update({dst: _count(r[src]) for src, dst in COUNT_FIELDS})
            msg.update({f: r[f] == "OUI" for f in ("is_installed", "is_renting", "is_returning")})
            msg.update(latitude=geo["lat"] if geo else None, longitude=geo["lon"] if geo else None,
                       last_reported=r["duedate"] if r["duedate"] is not None else "",
                       collected_at=p["collected_at"].astimezone(dt.timezone.utc))
            out.append(((p["collected_at"], p["page_id"], pos), msg))
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_collected_messages(spark, data_root, name):
    folder = os.path.join(data_root, name)
    want = [m for _, m in _messages(folder)]
    got = jobs.collect_station_pages(spark, folder).collect()
    assert len(got) == len(want)
    key = lambda m: (m["station_code"], m["collected_at"], json.dumps(m, default=str, sort_keys=True))
    got_msgs = []
    for r in got:
        d = r.asDict()
        d["collected_at"] = d["collected_at"].replace(tzinfo=dt.timezone.utc)
        parsed = json.loads(d.pop("value"))
        assert d.pop("key") == d["station_code"]
        assert parsed["station_code"] == d["station_code"] and parsed["bikes_available"] == d["bikes_available"]
        assert bruteforce.parse_ts(parsed["collected_at"]) == d["collected_at"]
        got_msgs.append(d)
    assert sorted(map(key, got_msgs)) == sorted(map(key, want))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_pages_load(spark, data_root, name):
    folder = os.path.join(data_root, name)
    stored = {(s["station_code"], s["collected_at"].astimezone(dt.timezone.utc))
              for s in pq.read_table(os.path.join(folder, "station_snapshots.parquet"),
                                     columns=["station_code", "collected_at"]).to_pylist()}
    firsts = {}
    for _, msg in _messages(folder):
        value = dict(msg, collected_at=msg["collected_at"].isoformat())
        fields, reasons = bruteforce.decode(json.dumps(value).encode())
        if not reasons:
            firsts.setdefault((fields["station_code"], fields["collected_at"]), fields)
    want = {k: v for k, v in firsts.items() if k not in stored}
    got = {(r.station_code, r.collected_at.replace(tzinfo=dt.timezone.utc)): r
           for r in jobs.load_pages_to_history(spark, folder).collect()}
    assert set(got) == set(want)
    for k, f in want.items():
        assert got[k].bikes_available == f["bikes_available"] and got[k].station_name == f["station_name"]
