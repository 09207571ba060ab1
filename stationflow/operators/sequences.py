"""Per-station time-series analyses: neighbours, runs, episodes and changes.

All of these need, for each snapshot, the station's previous (or next) row.
A plain ``lag`` over ``Window.partitionBy(station_code)`` would sort a whole
station in one task, and a hub station can hold a third of the table. So
the timeline of a station is cut into time chunks (an hour by default):

1. inside a chunk, ``lag`` / running ``last`` over a window partitioned by
   (station, chunk) -- small sorts bounded by the reporting rate;
2. the same window pass marks each chunk's last row and its tail value; the
   tails are carried into the following chunks by a window over the chunk
   table (one row per station and hour, bounded by the time span, not by
   the row count);
3. the carried value fills the rows that had none inside their chunk.

Runs of equal readings and episodes are identified in one such pass
(``segment_runs``): each row learns the opening row of its run, and runs
are then closed with ordinary group-bys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.rounding import ratio_pct
from stationflow.functions.station import unified_status
from stationflow.functions.timecols import as_utc, hour_bucket, ts_lit, utc_date, whole_seconds
from stationflow.operators.latest import newest_per_key
from stationflow.operators.timegrid import ceil_slot, grid_time

KEY = "station_code"
TS = "collected_at"


def carry_last(df: DataFrame, key: str, chunk: Column, order: list[Column], value: Column,
               out: str, inclusive: bool = False) -> DataFrame:
    """Add `out` = the last non-null `value` before each row (at or before if inclusive).

    Rows are ordered by `order` within `key`; `chunk` must be a
    non-decreasing function of that order (a time bucket of the first order
    column). Works for any number of rows per key.

    One window pass over (key, chunk) gives both the value carried inside
    the chunk and, on each chunk's last row, the chunk's tail; the tails
    (one row per key and chunk) are carried across chunks by a second,
    small window and joined back on (key, chunk).
    """
    order_names = [f"_ord{i}" for i in range(len(order))]
    d = df.withColumn("_chunk", chunk)
    for name, o in zip(order_names, order):
        d = d.withColumn(name, o)
    d = d.withColumn("_val", value)
    w = Window.partitionBy(key, "_chunk").orderBy(*order_names)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    d = (d.withColumn("_tail", F.last("_val", ignorenulls=True).over(upto))
         .withColumn("_last_in_chunk", F.lead(F.lit(1)).over(w).isNull())
         .withColumn("_within", F.col("_tail") if inclusive else F.last("_val", ignorenulls=True).over(before)))
    chunk_w = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (d.filter(F.col("_last_in_chunk"))
               .select(key, "_chunk", F.last("_tail", ignorenulls=True).over(chunk_w).alias("_carry")))
    joined = d.join(carried, [key, "_chunk"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_within"), F.col("_carry")))
            .drop("_chunk", "_val", "_within", "_carry", "_tail", "_last_in_chunk", *order_names))


def with_previous(df: DataFrame, columns: list[str], key: str = KEY, ts: str = TS,
                  tiebreak: str | None = "snapshot_id", prefix: str = "prev_",
                  chunk: str = "hour") -> DataFrame:
    """Add prev_<c> for each column: the values of the station's previous row."""
    order = [F.col(ts)] + ([F.col(tiebreak)] if tiebreak and tiebreak in df.columns else [])
    value = F.struct(*[F.col(c).alias(c) for c in columns])
    out = carry_last(df, key, F.date_trunc(chunk, F.col(ts)), order, value, "_prev")
    return out.select("*", *[F.col("_prev")[c].alias(prefix + c) for c in columns]).drop("_prev")


def with_next(df: DataFrame, columns: list[str], key: str = KEY, ts: str = TS,
              tiebreak: str | None = "snapshot_id", prefix: str = "next_",
              chunk: str = "hour") -> DataFrame:
    """Add next_<c> for each column: the values of the station's next row."""
    # Descending order: negate the chunk so it stays non-decreasing along the order.
    neg_chunk = -F.unix_micros(F.date_trunc(chunk, F.col(ts)))
    order_vals = [-F.unix_micros(F.col(ts))] + (
        [-F.col(tiebreak)] if tiebreak and tiebreak in df.columns else [])
    value = F.struct(*[F.col(c).alias(c) for c in columns])
    out = carry_last(df, key, neg_chunk, order_vals, value, "_next")
    return out.select("*", *[F.col("_next")[c].alias(prefix + c) for c in columns]).drop("_next")


def _order_of(df: DataFrame, ts: str = TS) -> list[Column]:
    return [F.col(ts)] + ([F.col("snapshot_id")] if "snapshot_id" in df.columns else [])


def segment_runs(df: DataFrame, fields: list[str], starts, key: str = KEY, ts: str = TS,
                 chunk: str = "hour") -> DataFrame:
    """Split each station's timeline into runs in one chunked window pass.

    `starts(cur, prev)` gets two structs of `fields` (the row and the
    station's previous row, null for its first row) and says whether the row
    opens a new run. Adds prev_<field> for each field, ``run_start_flag`` and
    ``run_start`` = (collected_at, id) of the opening row of the row's run.

    Inside a chunk, lag and running "last start" come from one window; the
    chunk table (one row per station and chunk) decides whether each chunk's
    first row opens a run -- which needs the previous chunk's last row -- and
    carries the last opening forward, so runs may span any number of chunks.
    """
    tiebreak = ["snapshot_id"] if "snapshot_id" in df.columns else []
    order = [F.col(ts)] + [F.col(c) for c in tiebreak]
    marker = F.struct(*[o.alias(f"m{i}") for i, o in enumerate(order)])
    d = (df.withColumn("_chunk", F.date_trunc(chunk, F.col(ts)))
         .withColumn("_cur", F.struct(*[F.col(f).alias(f) for f in fields]))
         .withColumn("_marker", marker))
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = (d.withColumn("_lag", F.lag("_cur").over(w))
         .withColumn("_is_first", F.lag(F.lit(1)).over(w).isNull())
         .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
         .withColumn("_first_cur", F.first("_cur").over(whole))
         .withColumn("_first_marker", F.first("_marker").over(whole)))
    d = d.withColumn("_s_local", F.when(~F.col("_is_first"),
                                        F.coalesce(starts(F.col("_cur"), F.col("_lag")), F.lit(False))))
    d = d.withColumn("_m_local", F.last(F.when(F.col("_s_local"), F.col("_marker")), ignorenulls=True).over(upto))
    cw = Window.partitionBy(key).orderBy("_chunk")
    chunks = (d.filter(F.col("_is_last"))
              .select(key, "_chunk", "_first_cur", "_first_marker", F.col("_m_local").alias("_tail_local"),
                      F.col("_cur").alias("_last_cur"))
              .withColumn("_carry_prev", F.lag("_last_cur").over(cw))
              .withColumn("_first_start", F.coalesce(starts(F.col("_first_cur"), F.col("_carry_prev")),
                                                     F.lit(False))))
    chunks = (chunks.withColumn("_tail_marker", F.coalesce(
                  F.col("_tail_local"), F.when(F.col("_first_start"), F.col("_first_marker"))))
              .withColumn("_carry_marker", F.last("_tail_marker", ignorenulls=True).over(
                  cw.rowsBetween(Window.unboundedPreceding, -1)))
              .select(key, "_chunk", "_carry_prev", "_first_start", "_carry_marker"))
    j = d.drop("_first_cur").join(chunks, [key, "_chunk"], "left")
    prev = F.when(F.col("_is_first"), F.col("_carry_prev")).otherwise(F.col("_lag"))
    flag = F.when(F.col("_is_first"), F.coalesce(F.col("_first_start"), F.lit(True))).otherwise(F.col("_s_local"))
    start = F.coalesce(F.col("_m_local"), F.when(F.col("_first_start"), F.col("_first_marker")),
                       F.col("_carry_marker"))
    out = (j.withColumn("_prev", prev).withColumn("run_start_flag", flag).withColumn("run_start", start))
    return (out.select("*", *[F.col("_prev")[f].alias("prev_" + f) for f in fields])
            .drop("_chunk", "_cur", "_marker", "_lag", "_is_first", "_is_last", "_first_marker", "_s_local",
                  "_m_local", "_carry_prev", "_first_start", "_carry_marker", "_prev"))


def condition_episodes(snapshots: DataFrame, condition: Column) -> DataFrame:
    """Maximal runs of consecutive rows of a station where `condition` holds.

    One row per run: start_at, end_at, recovered_at (the station's next row
    after the run, null if none), snapshot_count, duration_seconds from
    start to recovery.
    """
    base = snapshots.select(KEY, TS, *(["snapshot_id"] if "snapshot_id" in snapshots.columns else []),
                            F.coalesce(condition, F.lit(False)).alias("cond"))
    runs = segment_runs(base, ["cond"],
                        lambda cur, prev: cur["cond"] & ~F.coalesce(prev["cond"], F.lit(False)))
    episodes = (runs.filter(F.col("cond"))
                .groupBy(KEY, "run_start")
                .agg(F.min(TS).alias("start_at"), F.max(TS).alias("end_at"),
                     F.count(F.lit(1)).alias("snapshot_count")))
    recoveries = (runs.filter(~F.col("cond") & F.coalesce(F.col("prev_cond"), F.lit(False)))
                  .groupBy(KEY, "run_start").agg(F.min(TS).alias("recovered_at")))
    return (episodes.join(recoveries, [KEY, "run_start"], "left")
            .select(KEY, "start_at", "end_at", "recovered_at", "snapshot_count",
                    whole_seconds(F.col("start_at"), F.col("recovered_at")).alias("duration_seconds")))


def empty_episodes(snapshots: DataFrame) -> DataFrame:
    return condition_episodes(snapshots, F.col("bikes_available") == 0)


def saturated_episodes(snapshots: DataFrame) -> DataFrame:
    return condition_episodes(snapshots, F.col("docks_available") == 0)


def status_transitions(snapshots: DataFrame) -> DataFrame:
    """Each change of a station's status between consecutive rows (both closed spellings equal)."""
    base = snapshots.select(KEY, TS, *(["snapshot_id"] if "snapshot_id" in snapshots.columns else []),
                            unified_status().alias("status"))
    prev = with_previous(base, ["status", TS])
    changed = prev.filter(F.col("prev_" + TS).isNotNull() & ~F.col("status").eqNullSafe(F.col("prev_status")))
    return changed.select(KEY, F.col(TS).alias("changed_at"), F.col("prev_" + TS).alias("previous_at"),
                          F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))


def _deltas(snapshots: DataFrame) -> DataFrame:
    base = snapshots.select(KEY, TS, *(["snapshot_id"] if "snapshot_id" in snapshots.columns else []),
                            "bikes_available")
    prev = with_previous(base, ["bikes_available", TS])
    return (prev.filter(F.col("prev_" + TS).isNotNull())
            .withColumn("delta", (F.col("bikes_available") - F.col("prev_bikes_available")).cast("long")))


def _flow_measures():
    return [F.sum(F.when(F.col("delta") > 0, F.col("delta")).otherwise(0)).cast("long").alias("arrivals"),
            F.sum(F.when(F.col("delta") < 0, -F.col("delta")).otherwise(0)).cast("long").alias("departures")]


def station_turnover(snapshots: DataFrame) -> DataFrame:
    """Daily arrivals and departures per station from consecutive bike counts."""
    d = _deltas(snapshots)
    agg = d.groupBy(KEY, utc_date().alias("collected_date")).agg(
        *_flow_measures(), F.count(F.col("delta")).alias("transitions"))
    return agg.select(KEY, "collected_date", "arrivals", "departures",
                      (F.col("arrivals") - F.col("departures")).alias("net_change"), "transitions")


def network_flow_hourly(snapshots: DataFrame) -> DataFrame:
    """Network-wide hourly arrivals and departures from station-level changes."""
    d = _deltas(snapshots)
    agg = d.groupBy(hour_bucket().alias("hour_bucket")).agg(
        *_flow_measures(), F.countDistinct(KEY).alias("stations"))
    return agg.select("hour_bucket", "arrivals", "departures",
                      (F.col("arrivals") - F.col("departures")).alias("net_change"), "stations")


def collection_gaps(snapshots: DataFrame, threshold: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Intervals between consecutive rows of a station longer than `threshold`."""
    base = snapshots.select(KEY, TS, *(["snapshot_id"] if "snapshot_id" in snapshots.columns else []))
    prev = with_previous(base, [TS])
    limit_us = int(threshold / dt.timedelta(microseconds=1))
    gaps = prev.filter(F.col("prev_" + TS).isNotNull() &
                       ((F.unix_micros(F.col(TS)) - F.unix_micros(F.col("prev_" + TS))) > limit_us))
    return gaps.select(KEY, F.col("prev_" + TS).alias("gap_start"), F.col(TS).alias("gap_end"),
                       whole_seconds(F.col("prev_" + TS), F.col(TS)).alias("gap_seconds"))


FROZEN = ["bikes_available", "mechanical_bikes", "electric_bikes", "docks_available", "last_reported"]


def stuck_readings(snapshots: DataFrame, min_duration: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Runs of consecutive rows with identical readings lasting at least `min_duration`."""
    base = snapshots.select(KEY, TS, *(["snapshot_id"] if "snapshot_id" in snapshots.columns else []),
                            *FROZEN)

    def differs(cur, prev):
        same = F.lit(True)
        for f in FROZEN:
            same = same & cur[f].eqNullSafe(prev[f])
        return prev.isNull() | ~same

    runs = segment_runs(base, FROZEN, differs)
    agg = runs.groupBy(KEY, "run_start").agg(
        F.min(TS).alias("run_start_at"), F.max(TS).alias("run_end"),
        F.count(F.lit(1)).alias("snapshot_count"),
        F.first("bikes_available").alias("bikes_available"),
        F.first("docks_available").alias("docks_available"),
        F.first("last_reported").alias("last_reported"))
    span_us = F.unix_micros(F.col("run_end")) - F.unix_micros(F.col("run_start_at"))
    return (agg.filter((F.col("snapshot_count") >= 2) &
                       (span_us >= int(min_duration / dt.timedelta(microseconds=1))))
            .select(KEY, F.col("run_start_at").alias("run_start"), "run_end", "snapshot_count",
                    F.col("bikes_available").cast("int"), F.col("docks_available").cast("int"),
                    "last_reported"))


ATTRIBUTES = ["station_name", "capacity", "latitude", "longitude"]


def station_attribute_history(snapshots: DataFrame) -> DataFrame:
    """Versions of (name, capacity, coordinates) per station with validity intervals.

    Version starts are found in one chunked pass (``segment_runs``); only
    the start rows (one per change) reach the per-station window that
    numbers them and links each to the next.
    """
    base = snapshots.select(KEY, TS, *(["snapshot_id"] if "snapshot_id" in snapshots.columns else []),
                            *ATTRIBUTES)

    def differs(cur, prev):
        same = F.lit(True)
        for f in ATTRIBUTES:
            same = same & cur[f].eqNullSafe(prev[f])
        return prev.isNull() | ~same

    starts = segment_runs(base, ATTRIBUTES, differs).filter(F.col("run_start_flag"))
    order = _order_of(starts)
    w = Window.partitionBy(KEY).orderBy(*order)
    return starts.select(
        KEY, F.row_number().over(w).cast("int").alias("version"),
        F.col(TS).alias("valid_from"), F.lead(TS).over(w).alias("valid_to"), *ATTRIBUTES)


def availability_grid(snapshots: DataFrame, start, end, step: dt.timedelta = dt.timedelta(minutes=5)
                      ) -> DataFrame:
    """Regular availability series per station, last reading carried forward.

    Each row covers the grid times from its own collected_at up to (not
    including) the station's next row; the grid times it covers are
    generated from that interval, so the output is built without joining
    stations to the grid.
    """
    count = int((as_utc(end) - as_utc(start)) / step) + 1
    cols = [KEY, TS, *(["snapshot_id"] if "snapshot_id" in snapshots.columns else []),
            "bikes_available", "docks_available", "station_status"]
    # Before the first grid time only each station's newest row can matter;
    # it is found with a partial aggregation, so older history is never sorted.
    older = snapshots.filter(F.col(TS) < ts_lit(start)).select(*cols)
    order = [F.col(TS)] + ([F.col("snapshot_id")] if "snapshot_id" in cols else [])
    before = newest_per_key(older, [KEY], order, cols[1:]).select(*cols)
    inside = snapshots.filter((F.col(TS) >= ts_lit(start)) & (F.col(TS) <= ts_lit(end))).select(*cols)
    nxt = with_next(before.unionByName(inside), [TS])
    lo = F.greatest(ceil_slot(F.col(TS), start, step), F.lit(0))
    # Grid times strictly before the next row; a next row on the grid owns that time.
    hi_next = ceil_slot(F.col("next_" + TS), start, step) - 1
    hi = F.least(F.coalesce(hi_next, F.lit(count - 1)), F.lit(count - 1))
    covered = nxt.filter(lo <= hi).withColumn("k", F.explode(F.sequence(lo, hi)))
    t = grid_time(start, step, F.col("k"))
    return covered.select(KEY, t.alias("t"), "bikes_available", "docks_available", "station_status",
                          F.col(TS).alias("observed_at"),
                          whole_seconds(F.col(TS), t).alias("age_seconds"))


def time_weighted_availability(snapshots: DataFrame, max_step: dt.timedelta = dt.timedelta(minutes=10)
                               ) -> DataFrame:
    """Per station and UTC date: seconds observed, empty and saturated, weighted by time.

    Each snapshot stands for the time until the station's next snapshot,
    capped at `max_step` (a longer silence counts as unobserved) and zero for
    the station's last snapshot; the time is credited to the snapshot's date.
    Unlike snapshot counts, a sub-minute feed and a five-minute feed weigh
    the same per hour.
    """
    base = snapshots.select(KEY, TS, *(["snapshot_id"] if "snapshot_id" in snapshots.columns else []),
                            "bikes_available", "docks_available")
    nxt = with_next(base, [TS])
    cap_us = int(max_step / dt.timedelta(microseconds=1))
    step_us = F.least(F.unix_micros(F.col("next_" + TS)) - F.unix_micros(F.col(TS)), F.lit(cap_us))
    dur = F.coalesce(step_us, F.lit(0)).cast("long")
    agg = nxt.groupBy(KEY, utc_date().alias("collected_date")).agg(
        F.sum(dur).alias("_obs"),
        F.sum(F.when(F.col("bikes_available") == 0, dur).otherwise(0)).alias("_emp"),
        F.sum(F.when(F.col("docks_available") == 0, dur).otherwise(0)).alias("_sat"))
    return agg.select(KEY, "collected_date",
                      F.floor(F.col("_obs") / 1_000_000).cast("long").alias("observed_seconds"),
                      F.floor(F.col("_emp") / 1_000_000).cast("long").alias("empty_seconds"),
                      F.floor(F.col("_sat") / 1_000_000).cast("long").alias("saturated_seconds"),
                      ratio_pct(F.col("_emp"), F.col("_obs")).alias("empty_pct"),
                      ratio_pct(F.col("_sat"), F.col("_obs")).alias("saturated_pct"))
