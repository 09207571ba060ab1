"""Plain SQL statements of what several reports return, used by the tests.

Each file is a single SELECT over views named after the tables
(``station_snapshots``, ``station_messages``, ...) with the default
parameters written in. Means are computed with integer formulas so that a
different engine gives the same rounding as the Spark jobs.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
