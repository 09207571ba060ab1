"""Warn-only data-quality checks of a cycle.

Both checks read the same window of snapshots in one aggregation and return
rows of (check_name, observed, status); a warning is logged, never raised.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.station import count_where, is_incoherent
from stationflow.functions.timecols import ts_lit

log = logging.getLogger("stationflow.quality")

WINDOW = dt.timedelta(minutes=10)


def data_quality_checks(snapshots: DataFrame, as_of, window: dt.timedelta = WINDOW) -> DataFrame:
    """'bikes_exceed_capacity' and 'recent_data_exists' over rows collected in the window."""
    since = ts_lit(as_of) - F.make_dt_interval(secs=F.lit(window.total_seconds()))
    agg = snapshots.filter(F.col("collected_at") >= since).agg(
        count_where(is_incoherent()).alias("bikes_exceed_capacity"),
        F.count(F.lit(1)).alias("recent_data_exists"))
    checks = F.array(
        F.struct(F.lit("bikes_exceed_capacity").alias("check_name"),
                 F.col("bikes_exceed_capacity").alias("observed"),
                 F.when(F.col("bikes_exceed_capacity") > 0, "warning").otherwise("ok").alias("status")),
        F.struct(F.lit("recent_data_exists").alias("check_name"),
                 F.col("recent_data_exists").alias("observed"),
                 F.when(F.col("recent_data_exists") == 0, "warning").otherwise("ok").alias("status")))
    return agg.select(F.inline(checks))


def log_warnings(results: list) -> None:
    """Log one warning line per failed check (the rows are already collected: two rows)."""
    for r in results:
        if r["status"] == "warning":
            log.warning("quality check %s failed: observed %s", r["check_name"], r["observed"])
