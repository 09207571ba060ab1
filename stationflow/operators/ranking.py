"""The 24-hour station ranking run and daily saturation ranks.

A ranking run groups the trailing window per (station_code, station_name)
over rows with a known occupancy. ``rank_saturation`` counts the groups with
a strictly greater unrounded mean occupancy, ``rank_availability`` those
with a strictly smaller unrounded mean of bikes, so ties share a rank and
leave a gap, as SQL ``RANK()`` does. Means are exact ratios sum/count; their
doubles order exactly the same way for any realistic row count, and the
reported values are rounded exactly (see ``functions.rounding``).

The rank window sees one row per station and name after a fully
distributed, partially aggregated group-by, so its input is bounded by the
size of the station network, not by the volume of history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.rounding import mean_places, occupancy_units
from stationflow.functions.station import count_where, is_empty, is_saturated
from stationflow.functions.timecols import ts_lit, utc_date
from stationflow.operators.timegrid import ceil_slot, grid_time, on_grid

RANKING_COLUMNS = [
    "computed_at", "station_code", "station_name", "avg_occupancy_rate", "avg_bikes_available",
    "saturation_minutes", "empty_minutes", "rank_saturation", "rank_availability",
]

WINDOW = dt.timedelta(hours=24)


def ranking_groups(rows: DataFrame, keys: list) -> DataFrame:
    """Per-group sums behind a ranking: occupancy and bikes totals and counts."""
    occ = occupancy_units(F.col("occupancy_rate"))
    return (rows.filter(F.col("occupancy_rate").isNotNull())
            .groupBy(*keys)
            .agg(F.sum(occ).alias("_s_occ"), F.count(occ).alias("_n"),
                 F.sum("bikes_available").alias("_s_bikes"),
                 F.count("bikes_available").alias("_n_bikes"),
                 count_where(is_saturated()).cast("int").alias("saturation_minutes"),
                 count_where(is_empty()).cast("int").alias("empty_minutes")))


def rank_groups(groups: DataFrame, partition: list) -> DataFrame:
    """Add both ranks over the groups of each partition (all groups if empty)."""
    occ_mean = F.col("_s_occ") / F.col("_n")
    bikes_mean = F.col("_s_bikes") / F.col("_n_bikes")
    w_sat = Window.partitionBy(*partition).orderBy(occ_mean.desc())
    w_avail = Window.partitionBy(*partition).orderBy(bikes_mean.asc())
    return (groups
            .withColumn("rank_saturation", F.rank().over(w_sat).cast("int"))
            .withColumn("rank_availability", F.rank().over(w_avail).cast("int")))


def _one_group_per_station(ranked: DataFrame, partition: list) -> DataFrame:
    """Per station keep the group with the best saturation rank, then the smaller name."""
    w = (Window.partitionBy(*partition, "station_code")
         .orderBy(F.col("rank_saturation").asc(), F.col("station_name").asc_nulls_last()))
    return ranked.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1)


def station_ranking(snapshots: DataFrame, as_of, window: dt.timedelta = WINDOW) -> DataFrame:
    """One ranking run at `as_of` over rows collected at or after as_of - window."""
    start = ts_lit(as_of) - F.make_dt_interval(secs=F.lit(window.total_seconds()))
    rows = snapshots.filter(F.col("collected_at") >= start)
    groups = ranking_groups(rows, ["station_code", "station_name"])
    ranked = _one_group_per_station(rank_groups(groups, []), [])
    return ranked.select(
        ts_lit(as_of).alias("computed_at"), "station_code", "station_name",
        mean_places(F.col("_s_occ"), F.col("_n"), 4, 5, unit_places=4).alias("avg_occupancy_rate"),
        mean_places(F.col("_s_bikes"), F.col("_n_bikes"), 2, 8).alias("avg_bikes_available"),
        "saturation_minutes", "empty_minutes", "rank_saturation", "rank_availability")


def ranking_runs(snapshots: DataFrame, start, step: dt.timedelta, count: int,
                 window: dt.timedelta = WINDOW) -> DataFrame:
    """Ranking runs at computed_at = start + k * step for k = 0 .. count - 1.

    Run k sees rows with t_k - window <= collected_at <= t_k, so nothing from
    its future. Instead of copying each snapshot into every run that covers
    it, rows are summed per grid slot (slot s holds t_{s-1} < ts <= t_s),
    turned into running totals per station and name over a dense slot
    series, and each run reads P(k) - P(k - w) + G(k - w): the totals up to
    its own slot, minus those before its window, plus the rows lying exactly
    on the window's opening instant. Cost is one pass over the rows plus
    (stations x slots) small rows. `window` must be a whole number of steps.
    """
    w = int(window / step)
    if w * step != window:
        raise ValueError("window must be a whole number of steps")
    lo_slot, hi_slot = -w, count - 1
    keys = ["station_code", "station_name"]
    first = grid_time(start, step, F.lit(lo_slot))
    last = grid_time(start, step, F.lit(hi_slot))
    rows = (snapshots
            .filter((F.col("collected_at") >= first) & (F.col("collected_at") <= last))
            .filter(F.col("occupancy_rate").isNotNull())
            .withColumn("slot", ceil_slot(F.col("collected_at"), start, step))
            .withColumn("edge", on_grid(F.col("collected_at"), start, step)))
    occ = occupancy_units(F.col("occupancy_rate"))
    measures = {
        "s_occ": occ, "n": F.lit(1), "s_bikes": F.col("bikes_available"),
        "n_bikes": F.col("bikes_available").isNotNull().cast("long"),
        "sat": is_saturated().cast("long"), "emp": is_empty().cast("long"),
    }
    aggs = []
    for name, expr in measures.items():
        aggs.append(F.sum(expr.cast("long")).alias(name))
        aggs.append(F.sum(F.when(F.col("edge"), expr.cast("long"))).alias(f"g_{name}"))
    slots = rows.groupBy(*keys, "slot").agg(*aggs)
    # Dense slot series per group: a zero row for every slot, merged by a
    # group-by (which, unlike an equi-join, matches null names).
    zero_cols = [F.lit(0).cast("long").alias(c) for c in slots.columns if c not in keys + ["slot"]]
    zeros = (slots.select(*keys).distinct()
             .withColumn("slot", F.explode(F.sequence(F.lit(lo_slot), F.lit(hi_slot))))
             .select(*keys, "slot", *zero_cols))
    value_cols = [c for c in slots.columns if c not in keys + ["slot"]]
    dense = (slots.unionByName(zeros).groupBy(*keys, "slot")
             .agg(*[F.sum(c).alias(c) for c in value_cols]))
    ordered = Window.partitionBy(*keys).orderBy("slot")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = []
    for name in measures:
        p = F.sum(F.coalesce(F.col(name), F.lit(0))).over(running)
        cols.append(p.alias(f"p_{name}"))
        cols.append(F.coalesce(F.col(f"g_{name}"), F.lit(0)).alias(f"gg_{name}"))
    prefixed = dense.select(*keys, "slot", *cols)
    totals = []
    for name in measures:
        before = F.coalesce(F.lag(f"p_{name}", w).over(ordered), F.lit(0))
        edge = F.coalesce(F.lag(f"gg_{name}", w).over(ordered), F.lit(0))
        totals.append((F.col(f"p_{name}") - before + edge).alias(name))
    per_run = (prefixed.select(*keys, "slot", *totals)
               .filter((F.col("slot") >= 0) & (F.col("n") > 0))
               .select(grid_time(start, step, F.col("slot")).alias("computed_at"), *keys,
                       F.col("s_occ").alias("_s_occ"), F.col("n").alias("_n"),
                       F.col("s_bikes").alias("_s_bikes"), F.col("n_bikes").alias("_n_bikes"),
                       F.col("sat").cast("int").alias("saturation_minutes"),
                       F.col("emp").cast("int").alias("empty_minutes")))
    ranked = _one_group_per_station(rank_groups(per_run, ["computed_at"]), ["computed_at"])
    return ranked.select(
        "computed_at", "station_code", "station_name",
        mean_places(F.col("_s_occ"), F.col("_n"), 4, 5, unit_places=4).alias("avg_occupancy_rate"),
        mean_places(F.col("_s_bikes"), F.col("_n_bikes"), 2, 8).alias("avg_bikes_available"),
        "saturation_minutes", "empty_minutes", "rank_saturation", "rank_availability")


def daily_station_ranks(snapshots: DataFrame) -> DataFrame:
    """Per UTC date and station (all names together): exact mean occupancy and rank.

    rank = 1 + stations that day with a strictly greater unrounded mean.
    """
    rows = snapshots.withColumn("collected_date", utc_date())
    groups = ranking_groups(rows, ["collected_date", "station_code"])
    w = Window.partitionBy("collected_date").orderBy((F.col("_s_occ") / F.col("_n")).desc())
    return groups.withColumn("rank", F.rank().over(w).cast("int"))


def top_list_stability(runs: DataFrame, n: int = 10) -> DataFrame:
    """How the n most saturated stations change from one ranking run to the next.

    Top lists take the n best rank_saturation per run, ties broken by
    station_code. Per run: kept = stations also in the previous run's list,
    entered = stations new to the list, left = stations of the previous list
    no longer in it (all 0-based on the first run, whose entries all count
    as entered). Each station's membership is compared with its own previous
    run by a join on (station, previous run time), so no run is compared
    with all others.
    """
    w = Window.partitionBy("computed_at").orderBy(F.col("rank_saturation"), F.col("station_code"))
    tops = (runs.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= n)
            .select("computed_at", "station_code"))
    times = runs.select("computed_at").distinct()
    order = Window.orderBy("computed_at")  # one row per run time
    links = times.select("computed_at", F.lag("computed_at").over(order).alias("previous_at"))
    current = tops.join(links, "computed_at")
    previous = tops.select(F.col("computed_at").alias("previous_at"), "station_code", F.lit(True).alias("_was"))
    marked = current.join(previous, ["previous_at", "station_code"], "left")
    kept = (marked.groupBy("computed_at", "previous_at")
            .agg(F.count(F.lit(1)).alias("size"), F.count_if(F.coalesce(F.col("_was"), F.lit(False))).alias("kept")))
    prev_size = tops.groupBy(F.col("computed_at").alias("previous_at")).agg(F.count(F.lit(1)).alias("prev_size"))
    return (kept.join(prev_size, "previous_at", "left")
            .select("computed_at", "previous_at", F.col("size").alias("top_size"), "kept",
                    (F.col("size") - F.col("kept")).alias("entered"),
                    (F.coalesce(F.col("prev_size"), F.lit(0)) - F.col("kept")).alias("left")))
