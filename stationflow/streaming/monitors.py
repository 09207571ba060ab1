"""Live monitors over the snapshot stream.

Snapshots arrive in load order, not time order, and a row can be days
late. Each micro-batch first appends its rows to the stream's own copy of
the history (keyed by snapshot_id, so a replayed batch adds nothing), then
updates the monitor from stored rows, touching only what the batch can
change:

* hourly rollup -- recomputes only the (hour) buckets the batch touched and
  rewrites their date partitions with the other hours kept;
* latest state -- merges the batch into the current version, publishes a
  new complete version;
* network overview -- one row per batch, from the latest state at the
  newest collection time seen so far;
* freshness alerts -- keeps the set of 10-minute windows holding data;
  alerts are the empty windows between the first and the last;
* saturation events -- recomputes the events of the collection dates from
  the batch's earliest one onward, seeded with each station's last earlier
  row, and overwrites just those date partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators import indicators, loader, rollups, sequences
from stationflow.operators.latest import rows_of_newest_time
from stationflow.plans.warehouse import Warehouse
from stationflow.schemas import SNAPSHOT_COLUMNS

WINDOW = dt.timedelta(minutes=10)


def _store_rows(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Append the batch to the stream's copy of the history, skipping stored rows.

    Only the date partitions the batch touches are read for the check, so a
    batch costs what it touches, not the size of the whole copy.
    """
    rows = (batch.select(*SNAPSHOT_COLUMNS).dropDuplicates(["snapshot_id"])
            .withColumn("collected_date", F.to_date("collected_at"))
            .withColumn("batch_id", F.lit(batch_id).cast("long")))
    existing = wh.table("rows")
    if existing is not None:
        dates = [r[0] for r in rows.select("collected_date").distinct().collect()]
        stored = existing.filter(F.col("collected_date").isin(dates)).select("snapshot_id")
        rows = rows.join(stored, "snapshot_id", "left_anti")
    # Few files per date: a batch of many dates would otherwise write one for each date in every task.
    (rows.hint("rebalance", "collected_date").write.mode("append")
     .partitionBy("collected_date").parquet(wh.path("rows")))


def _rows(wh: Warehouse) -> DataFrame:
    return wh.table("rows")


def _start(batch_fn, stream: DataFrame, checkpoint: str) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# -- hourly rollup -----------------------------------------------------------------

def hourly_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    batch = batch.persist()
    _store_rows(wh, batch, batch_id)
    # Touched hours as epoch seconds and their UTC dates, computed by Spark
    # (no round trip of timestamps through the driver's local time zone).
    hour_s = F.unix_seconds(F.date_trunc("hour", "collected_at"))
    touched_rows = (batch.select(hour_s.alias("h"), F.to_date("collected_at").alias("d"))
                    .distinct().collect())
    if not touched_rows:
        batch.unpersist()
        return
    touched = sorted({r["h"] for r in touched_rows})
    dates = sorted({r["d"] for r in touched_rows})
    rows = _rows(wh).filter(F.col("collected_date").isin(dates))
    in_touched = F.unix_seconds(F.date_trunc("hour", "collected_at")).isin(touched)
    fresh = (rollups.hourly_station_stats(rows.filter(in_touched))
             .withColumn("bucket_date", F.to_date("hour_bucket")))
    existing = wh.table("hourly")
    if existing is not None:
        kept = existing.filter(F.col("bucket_date").isin(dates) &
                               ~F.unix_seconds("hour_bucket").isin(touched))
        fresh = fresh.unionByName(kept.select(*fresh.columns))
    wh.overwrite_partitions("hourly", fresh.checkpoint(eager=True), ["bucket_date"])
    batch.unpersist()


def start_hourly_stream(wh: Warehouse, snapshots: DataFrame, checkpoint: str) -> StreamingQuery:
    return _start(lambda df, i: hourly_batch(wh, df, i), snapshots, checkpoint)


def hourly_result(wh: Warehouse) -> DataFrame:
    return wh.table("hourly").select(*rollups.HOURLY_COLUMNS)


# -- latest state ------------------------------------------------------------------

def latest_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    stamp = F.current_timestamp()
    newest = rows_of_newest_time(batch.select(*SNAPSHOT_COLUMNS), ["station_code"], F.col("collected_at"))
    rows = newest.withColumn("arrival", F.col("snapshot_id"))
    current = wh.latest()
    if current is None:
        current = wh.spark.createDataFrame([], loader.latest_from_history(batch).schema)
    state = loader.merge_latest(current, rows, stamp).checkpoint(eager=True)
    wh.publish_latest(state)


def start_latest_stream(wh: Warehouse, snapshots: DataFrame, checkpoint: str) -> StreamingQuery:
    return _start(lambda df, i: latest_batch(wh, df, i), snapshots, checkpoint)


# -- network overview --------------------------------------------------------------

def overview_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    latest_batch(wh, batch, batch_id)
    state = wh.latest()
    micros = state.agg(F.max(F.unix_micros("collected_at"))).first()[0]
    if micros is None:
        return
    newest = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    row = indicators.network_overview(state, newest).withColumn("batch_id", F.lit(batch_id).cast("long"))
    wh.append("overview", row.withColumn("as_of", F.timestamp_micros(F.lit(micros))), keys=["batch_id"])


def start_overview_stream(wh: Warehouse, snapshots: DataFrame, checkpoint: str) -> StreamingQuery:
    return _start(lambda df, i: overview_batch(wh, df, i), snapshots, checkpoint)


def overview_result(wh: Warehouse) -> DataFrame:
    table = wh.table("overview")
    last = table.agg(F.max("batch_id")).first()[0]
    return table.filter(F.col("batch_id") == last).select(*indicators.OVERVIEW_COLUMNS)


# -- freshness alerts --------------------------------------------------------------

def _window_start(ts):
    step = int(WINDOW.total_seconds())
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / step) * step)


def freshness_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    windows = (batch.select(_window_start(F.col("collected_at")).alias("window_start")).distinct()
               .withColumn("batch_id", F.lit(batch_id).cast("long")))
    wh.append("windows", windows, keys=["window_start"])
    alerts = freshness_result(wh).withColumn("batch_id", F.lit(batch_id).cast("long"))
    # Alerts as they stand after this batch: empty windows that closed before the newest data.
    wh.append("alerts", alerts, keys=["window_start"])


def freshness_result(wh: Warehouse) -> DataFrame:
    """Empty 10-minute windows between the first and the last window holding data.

    The candidate windows are generated day by day (one row per day, then
    that day's windows), so the grid is built in parallel over the days.
    """
    seen = wh.table("windows")
    step = int(WINDOW.total_seconds())
    span = seen.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    days = span.select("lo", "hi", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("day"))
    per_day = 86400 // step
    grid = (days.repartition("day")
            .select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(per_day - 1))).alias("i"), "day")
            .select("lo", "hi", (F.unix_seconds(F.to_timestamp("day")) + F.col("i") * step).alias("s"))
            .select("lo", "hi", F.timestamp_seconds("s").alias("window_start"))
            .filter((F.col("window_start") >= F.col("lo")) & (F.col("window_start") <= F.col("hi")))
            .select("window_start"))
    empty = grid.join(seen.select("window_start"), "window_start", "left_anti")
    return empty.select("window_start",
                        (F.col("window_start") + F.make_dt_interval(secs=F.lit(step))).alias("window_end"))


def start_freshness_stream(wh: Warehouse, snapshots: DataFrame, checkpoint: str) -> StreamingQuery:
    return _start(lambda df, i: freshness_batch(wh, df, i), snapshots, checkpoint)


# -- saturation events -------------------------------------------------------------

def saturation_events(rows: DataFrame, keep=None) -> DataFrame:
    """Events where a station becomes saturated or clears, in collected_at order.

    `keep` optionally limits which rows may produce an event (others only
    serve as previous rows).
    """
    base = rows.select("station_code", "collected_at", "snapshot_id", "bikes_available", "capacity",
                       (F.col("docks_available") == 0).alias("sat"),
                       (keep if keep is not None else F.lit(True)).alias("_keep"))
    prev = sequences.with_previous(base, ["sat", "collected_at"])
    changed = prev.filter(F.col("_keep") & (
        (F.col("prev_collected_at").isNull() & F.col("sat")) |
        (F.col("prev_collected_at").isNotNull() & ~F.col("sat").eqNullSafe(F.col("prev_sat")))))
    return changed.select("station_code", F.col("collected_at").alias("event_at"),
                          F.when(F.col("sat"), "saturated").otherwise("cleared").alias("event"),
                          "bikes_available", "capacity")


def saturation_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Recompute events from the earliest collection date the batch touched onward.

    Events are stored per collection date. A batch can only change events on
    or after its earliest date d0, so only those dates are recomputed: from
    the stored rows of dates >= d0 plus, per station, its last row before d0
    (kept in a small per-(station, date) ``tails`` table). Each recomputed
    date gets a marker row, so a date whose events all disappeared is still
    overwritten. A live batch touches today only and costs one day of rows.
    """
    _store_rows(wh, batch, batch_id)
    d0 = batch.agg(F.min(F.to_date("collected_at"))).first()[0]
    if d0 is None:
        return
    rows = _rows(wh)
    recent = rows.filter(F.col("collected_date") >= F.lit(d0))
    # Per-(station, date) last rows, refreshed for the recomputed dates.
    tails = (recent.groupBy("station_code", "collected_date")
             .agg(F.max(F.struct("collected_at", "snapshot_id", "bikes_available", "capacity",
                                 "docks_available")).alias("t"))
             .select("station_code", "collected_date", "t.*"))
    wh.overwrite_partitions("tails", tails, ["collected_date"])
    stored_tails = wh.table("tails")
    context = (stored_tails.filter(F.col("collected_date") < F.lit(d0))
               .groupBy("station_code")
               .agg(F.max(F.struct("collected_at", "snapshot_id", "bikes_available", "capacity",
                                   "docks_available")).alias("t"))
               .select("station_code", "t.*", F.lit(True).alias("_context")))
    current = recent.select("station_code", "collected_at", "snapshot_id", "bikes_available", "capacity",
                            "docks_available", F.lit(False).alias("_context"))
    timeline = current.unionByName(context)
    events = (saturation_events(timeline, keep=~F.col("_context"))
              .withColumn("collected_date", F.to_date("event_at")))
    dates = recent.select("collected_date").distinct()
    markers = dates.select(F.lit(None).cast("string").alias("station_code"),
                           F.lit(None).cast("timestamp").alias("event_at"),
                           F.lit(None).cast("string").alias("event"),
                           F.lit(None).cast("int").alias("bikes_available"),
                           F.lit(None).cast("int").alias("capacity"), "collected_date")
    wh.overwrite_partitions("events", events.unionByName(markers).checkpoint(eager=True), ["collected_date"])


def start_saturation_stream(wh: Warehouse, snapshots: DataFrame, checkpoint: str) -> StreamingQuery:
    return _start(lambda df, i: saturation_batch(wh, df, i), snapshots, checkpoint)


def saturation_result(wh: Warehouse) -> DataFrame:
    return (wh.table("events").filter(F.col("station_code").isNotNull())
            .select("station_code", "event_at", "event", "bikes_available", "capacity"))
