"""Plain-Python versions of the load rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
INT_TEXT = re.compile(r"^[+-]?[0-9]+$")
COUNTS = ["bikes_available", "mechanical_bikes", "electric_bikes", "docks_available", "capacity"]
FLAGS = ["is_installed", "is_renting", "is_returning"]


def parse_ts(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    t = text.replace("Z", "+00:00")
    m = re.match(r"^(.*\.)(\d+)(.*)$", t)
    if m:
        frac = (m.group(2) + "000000")[:6]
        t = m.group(1) + frac + m.group(3)
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v.astimezone(dt.timezone.utc)


def as_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and INT_TEXT.match(v):
        return int(v)
    return None


def rate(bikes, cap):
    return (Decimal(bikes) / Decimal(cap)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN)


def decode(raw: bytes):
    """(fields dict or None, sorted reasons)."""
    if raw is None:
        return None, ["invalid_json"]
    try:
        d = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None, ["invalid_json"]
    if not isinstance(d, dict):
        return None, ["invalid_json"]
    reasons = set()
    code = d.get("station_code")
    if code is not None and not isinstance(code, str):
        code = json.dumps(code)
    if code is None or code == "":
        reasons.add("missing_code")
    elif len(code) > 10:
        reasons.add("code_too_long")
    counts = {c: as_int(d.get(c)) for c in COUNTS}
    for c, v in counts.items():
        ok = v is not None and 0 <= v <= 32767
        if c == "capacity" and v is not None and v < 0:
            reasons.add("negative_capacity")
        elif not ok:
            reasons.add("bad_count")
    flags = {f: d.get(f) if isinstance(d.get(f), bool) else None for f in FLAGS}
    if any(v is None for v in flags.values()):
        reasons.add("null_flag")
    ca = parse_ts(d.get("collected_at"))
    if ca is None:
        reasons.add("bad_collected_at")
    lr_raw = d.get("last_reported")
    lr = None
    if lr_raw is not None and lr_raw != "":
        lr = parse_ts(lr_raw)
        if lr is None:
            reasons.add("bad_last_reported")
    b, c = counts["bikes_available"], counts["capacity"]
    if b is not None and c is not None and 0 <= b <= 32767 and 0 < c <= 32767 and rate(b, c) >= 10:
        reasons.add("occupancy_overflow")
    name = d.get("station_name")
    fields = dict(station_code=code, station_name="" if name is None else name, **counts, **flags,
                  latitude=d.get("latitude"), longitude=d.get("longitude"),
                  last_reported=lr, collected_at=ca)
    return fields, sorted(reasons)


def status(f):
    if not f["is_installed"]:
        return "hors_service"
    if not f["is_renting"] and not f["is_returning"]:
        return "fermee"
    return "en_service"


def load(messages_path: str, snapshots_path: str):
    """Quarantine rows, inserted rows (dict by key) and counts of one load."""
    recs = pq.read_table(messages_path).to_pylist()
    seen = {}
    for r in recs:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    stored = {(s["station_code"], s["collected_at"].astimezone(dt.timezone.utc))
              for s in pq.read_table(snapshots_path, columns=["station_code", "collected_at"]).to_pylist()}
    quarantine, firsts = {}, {}
    for coord in sorted(seen, key=lambda k: (k[1], k[2], k[0])):
        fields, reasons = decode(seen[coord]["value"])
        if reasons:
            quarantine[coord] = reasons
            continue
        key = (fields["station_code"], fields["collected_at"])
        firsts.setdefault(key, fields)
    inserted = {k: v for k, v in firsts.items() if k not in stored}
    counts = dict(received=len(seen), inserted=len(inserted), rejected=len(quarantine))
    counts["duplicate"] = counts["received"] - counts["inserted"] - counts["rejected"]
    return quarantine, inserted, counts
