"""Station and network profiles, audits and data-quality reports over snapshots.

All are group-bys over the snapshot history with partial (map-side)
aggregation; distinct counts are exact unless the name says approximate.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.rounding import (
    floor_div, mean_places, occupancy_units, ratio_pct, round_ratio, scaled,
)
from stationflow.functions.station import (
    count_where, is_electric_only, is_empty, is_saturated, occupancy_rate,
    station_status, unified_status,
)
from stationflow.functions.timecols import (
    day_of_week_sunday0, hour_bucket, minute_bucket, ts_lit, utc_date, whole_seconds,
)
from stationflow.operators.ranking import daily_station_ranks
from stationflow.schemas import (
    COUNT_COLUMNS, FLAG_COLUMNS, MAX_CODE_LENGTH, MAX_COUNT, MAX_NAME_LENGTH, STATUS_IN_SERVICE,
)

KEY = "station_code"
TS = "collected_at"


def occupancy_histogram(snapshots: DataFrame) -> DataFrame:
    """Per hour, snapshots and stations per occupancy band of one tenth.

    Band -1 holds unknown occupancy, 10 holds rates above 1; a rate of
    exactly 1 falls in band 9.
    """
    rate = F.col("occupancy_rate")
    band = (F.when(rate.isNull(), F.lit(-1))
            .when(rate > 1, F.lit(10))
            .otherwise(F.least(F.floor(rate * 10).cast("int"), F.lit(9))))
    return (snapshots.groupBy(hour_bucket().alias("hour_bucket"), band.alias("band"))
            .agg(F.count(F.lit(1)).alias("snapshot_count"),
                 F.countDistinct(KEY).alias("station_count")))


def station_service_level(snapshots: DataFrame) -> DataFrame:
    """Daily share of snapshots in which a station could both rent and take back a bike."""
    serviceable = ((F.col("station_status") == STATUS_IN_SERVICE) &
                   (F.col("bikes_available") > 0) & (F.col("docks_available") > 0))
    agg = snapshots.groupBy(KEY, utc_date().alias("collected_date")).agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        count_where(serviceable).alias("serviceable"),
        count_where(is_empty()).alias("empty"),
        count_where(is_saturated()).alias("saturated"))
    return agg.withColumn("service_pct", ratio_pct(F.col("serviceable"), F.col("snapshot_count")))


def electric_share_daily(snapshots: DataFrame) -> DataFrame:
    """Daily mechanical / electric bikes on offer per station."""
    agg = snapshots.groupBy(KEY, utc_date().alias("collected_date")).agg(
        F.sum("mechanical_bikes").cast("long").alias("mechanical"),
        F.sum("electric_bikes").cast("long").alias("electric"),
        count_where(is_electric_only()).alias("electric_only_snapshots"),
        F.count(F.lit(1)).alias("snapshot_count"))
    return agg.select(KEY, "collected_date", "mechanical", "electric",
                      ratio_pct(F.col("electric"), F.col("mechanical") + F.col("electric")).alias("electric_pct"),
                      "electric_only_snapshots", "snapshot_count")


def station_lifecycle(snapshots: DataFrame, as_of, active_within: dt.timedelta = dt.timedelta(days=1)
                      ) -> DataFrame:
    """First and last report, active days, current capacity and activity flag per station."""
    order = [F.col(TS)] + ([F.col("snapshot_id")] if "snapshot_id" in snapshots.columns else [])
    agg = snapshots.groupBy(KEY).agg(
        F.min(TS).alias("first_seen"), F.max(TS).alias("last_seen"),
        F.countDistinct(utc_date()).alias("active_days"),
        F.count(F.lit(1)).alias("snapshot_count"),
        F.max_by(F.col("capacity"), F.struct(*order)).alias("_capacity_now"))
    since = ts_lit(as_of) - F.make_dt_interval(secs=F.lit(active_within.total_seconds()))
    return agg.select(KEY, "first_seen", "last_seen", "active_days", "snapshot_count",
                      F.col("_capacity_now").cast("int").alias("capacity_now"),
                      (F.col("last_seen") >= since).alias("is_active"))


def station_renames(snapshots: DataFrame) -> DataFrame:
    """Codes seen under two or more names (null counts as a name), one row per name."""
    per_name = snapshots.groupBy(KEY, "station_name").agg(
        F.min(TS).alias("first_seen"), F.max(TS).alias("last_seen"),
        F.count(F.lit(1)).alias("snapshot_count"))
    names = per_name.groupBy(KEY).agg(F.count(F.lit(1)).alias("name_count"))
    return (per_name.join(names.filter(F.col("name_count") >= 2), KEY)
            .select(KEY, "station_name", "first_seen", "last_seen", "snapshot_count", "name_count"))


def late_loaded_snapshots(snapshots: DataFrame, threshold: dt.timedelta = dt.timedelta(minutes=15)
                          ) -> DataFrame:
    """Per collection date: rows, rows stored late, rows stored on a later date, worst delay."""
    delay_us = F.unix_micros(F.col("inserted_at")) - F.unix_micros(F.col(TS))
    return snapshots.groupBy(utc_date().alias("collected_date")).agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        count_where(delay_us > int(threshold / dt.timedelta(microseconds=1))).alias("late_count"),
        count_where(F.to_date("inserted_at") > F.to_date(TS)).alias("loaded_later_day_count"),
        F.max(whole_seconds(F.col(TS), F.col("inserted_at"))).alias("max_delay_seconds"))


def cycle_coverage(snapshots: DataFrame) -> DataFrame:
    """Per collection minute: stations reporting against all stations known so far.

    known_stations is a running sum of first appearances. It is computed in
    two levels so no single task walks the whole timeline: a running sum of
    daily totals over the day table (one row per day), then a running sum
    within each day over its minutes, offset by the days before.
    """
    minute = minute_bucket()
    per_minute = snapshots.groupBy(minute.alias("minute")).agg(
        F.countDistinct(KEY).alias("station_count"), F.count(F.lit(1)).alias("snapshot_count"))
    firsts = (snapshots.groupBy(KEY).agg(F.min(minute).alias("minute"))
              .groupBy("minute").agg(F.count(F.lit(1)).alias("new_stations")))
    joined = (per_minute.join(firsts, "minute", "left")
              .withColumn("new_stations", F.coalesce(F.col("new_stations"), F.lit(0)))
              .withColumn("_day", F.to_date("minute")))
    days = joined.groupBy("_day").agg(F.sum("new_stations").alias("_day_new"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("_day", F.coalesce(F.sum("_day_new").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    known = (F.col("_offset") + F.sum("new_stations").over(within)).cast("long")
    return (joined.join(offsets, "_day")
            .withColumn("known_stations", known)
            .select("minute", "station_count", "snapshot_count", "known_stations",
                    ratio_pct(F.col("station_count"), F.col("known_stations")).alias("coverage_pct")))


def report_lag_profile(snapshots: DataFrame) -> DataFrame:
    """Per hour: how old the stations' own reports were at collection time."""
    lag = whole_seconds(F.col("last_reported"), F.col(TS))
    rows = snapshots.select(hour_bucket().alias("hour_bucket"), lag.alias("lag"),
                            F.col("last_reported"))
    return rows.groupBy("hour_bucket").agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        count_where(F.col("last_reported").isNull()).alias("missing_report"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("long").alias("median_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
        count_where(F.col("lag") < 0).alias("negative_lag_count"))


def count_inconsistencies(snapshots: DataFrame) -> DataFrame:
    """Per station and day with a contradictory row: counts of each contradiction."""
    over = F.col("bikes_available") > F.col("capacity")
    split = (F.col("mechanical_bikes") + F.col("electric_bikes")) != F.col("bikes_available")
    overfull = (F.col("bikes_available") + F.col("docks_available")) > F.col("capacity")
    agg = snapshots.groupBy(KEY, utc_date().alias("collected_date")).agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        count_where(over).alias("over_capacity"),
        count_where(split).alias("split_mismatch"),
        count_where(overfull).alias("overfull"),
        count_where(F.col("capacity") == 0).alias("zero_capacity"),
        count_where(over | split | overfull).alias("_bad"))
    return agg.filter(F.col("_bad") > 0).drop("_bad")


def station_hour_heatmap(snapshots: DataFrame, as_of, window: dt.timedelta = dt.timedelta(days=30)
                         ) -> DataFrame:
    """Per station, weekday and hour over the window: occupancy % and mean bikes of snapshots."""
    since = ts_lit(as_of) - F.make_dt_interval(secs=F.lit(window.total_seconds()))
    rows = snapshots.filter(F.col(TS) >= since)
    occ = occupancy_units(F.col("occupancy_rate"))
    agg = rows.groupBy(KEY, day_of_week_sunday0(F.col(TS)).alias("day_of_week"),
                       F.hour(TS).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.sum(occ).alias("_s_o"), F.count(occ).alias("_n_o"),
        F.sum("bikes_available").alias("_s_b"), F.count("bikes_available").alias("_n_b"))
    return agg.select(KEY, "day_of_week", "hour_of_day", "snapshot_count",
                      scaled(round_ratio(F.col("_s_o"), F.col("_n_o"), divisor=10), 1, 6).alias("occupancy_pct"),
                      mean_places(F.col("_s_b"), F.col("_n_b"), 1, 6).alias("avg_bikes"))


def station_peak_hours(snapshots: DataFrame) -> DataFrame:
    """Per station the hour of day with the highest and the lowest mean occupancy.

    Means are compared exactly as fractions (cross-multiplied integers);
    ties go to the smaller hour.
    """
    occ = occupancy_units(F.col("occupancy_rate"))
    hours = (snapshots.filter(F.col("occupancy_rate").isNotNull())
             .groupBy(KEY, F.hour(TS).alias("hour"))
             .agg(F.sum(occ).alias("s"), F.count(occ).alias("n")))
    # Order by the exact mean s / n: a fixed-point key with 18 fraction digits of occupancy units.
    key = floor_div(F.col("s").cast("decimal(38,0)") * F.lit(10 ** 18), F.col("n"))
    ranked = hours.withColumn("_k", key)
    best = ranked.groupBy(KEY).agg(
        F.max(F.struct(F.col("_k"), (-F.col("hour")).alias("neg_hour"), "s", "n")).alias("hi"),
        F.min(F.struct(F.col("_k"), F.col("hour"), "s", "n")).alias("lo"))
    return best.select(
        KEY, (-F.col("hi.neg_hour")).cast("int").alias("fullest_hour"),
        F.col("lo.hour").cast("int").alias("emptiest_hour"),
        mean_places(F.col("hi.s"), F.col("hi.n"), 4, 5, unit_places=4).alias("max_occupancy"),
        mean_places(F.col("lo.s"), F.col("lo.n"), 4, 5, unit_places=4).alias("min_occupancy"))


def daily_top_saturated(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC date the stations ranked 1..n by mean occupancy (ties at the cut all kept)."""
    ranks = daily_station_ranks(snapshots)
    return (ranks.filter(F.col("rank") <= n)
            .select("collected_date", KEY,
                    mean_places(F.col("_s_occ"), F.col("_n"), 4, 5, unit_places=4).alias("avg_occupancy_rate"),
                    F.col("saturation_minutes").cast("long").alias("saturated_count"),
                    F.col("_n").alias("snapshot_count"), "rank"))


def daily_rank_changes(snapshots: DataFrame) -> DataFrame:
    """Day-over-day moves of each station's daily saturation rank."""
    ranks = daily_station_ranks(snapshots).select(KEY, "collected_date", "rank")
    previous = ranks.select(KEY, F.date_add("collected_date", 1).alias("collected_date"),
                            F.col("rank").alias("previous_rank"))
    return (ranks.join(previous, [KEY, "collected_date"], "left")
            .select(KEY, "collected_date", "rank", "previous_rank",
                    (F.col("previous_rank") - F.col("rank")).cast("int").alias("rank_change")))


def history_constraint_violations(snapshots: DataFrame) -> DataFrame:
    """Every stored row that breaks a table rule or a derivation, with sorted reasons."""
    counts_bad = F.lit(False)
    for c in COUNT_COLUMNS:
        counts_bad = counts_bad | F.col(c).isNull() | (F.col(c) < 0) | (F.col(c) > MAX_COUNT)
    flags_bad = F.lit(False)
    for c in FLAG_COLUMNS:
        flags_bad = flags_bad | F.col(c).isNull()
    expected_rate = occupancy_rate()
    rate_bad = (F.when(F.col("capacity") > 0, ~F.col("occupancy_rate").eqNullSafe(expected_rate))
                .otherwise(F.col("occupancy_rate").isNotNull()))
    flags_known = F.col("is_installed").isNotNull() & F.col("is_renting").isNotNull() & F.col("is_returning").isNotNull()
    expected_status = station_status()
    status_bad = F.when(flags_known, ~unified_status().eqNullSafe(expected_status)).otherwise(
        F.col("station_status").isNull())
    dup_keys = (snapshots.groupBy(KEY, TS).agg(F.count(F.lit(1)).alias("_copies"))
                .filter(F.col("_copies") > 1).select(KEY, TS, F.lit(True).alias("_dup")))
    rows = snapshots.join(dup_keys, [KEY, TS], "left")
    code = F.col(KEY)
    checks = [
        ("bad_code", code.isNull() | (F.length(code) == 0) | (F.length(code) > MAX_CODE_LENGTH)),
        ("long_name", F.length("station_name") > MAX_NAME_LENGTH),
        ("bad_count", counts_bad),
        ("null_flag", flags_bad),
        ("null_time", F.col(TS).isNull() | F.col("inserted_at").isNull()),
        ("occupancy_mismatch", rate_bad),
        ("status_mismatch", status_bad),
        ("duplicate_key", F.coalesce(F.col("_dup"), F.lit(False))),
    ]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                        for name, cond in checks]))
    return (rows.select("snapshot_id", KEY, TS, F.array_sort(reasons).alias("reasons"))
            .filter(F.size("reasons") > 0))


def occupancy_anomalies(snapshots: DataFrame, min_cells: int = 3, z_limit: float = 3.0) -> DataFrame:
    """Station-hours whose mean occupancy departs from the same weekday-and-hour baseline.

    A cell's mean m is held as an exact fixed-point integer (1e-12 of a
    rate). The baseline of a cell is the other cells of its station, weekday
    and hour: leave-one-out count, sum and sum of squares come from group
    totals minus the cell, all in exact decimal(38,0) arithmetic, so
    "sigma > 0" and "|m - mu| > z_limit * sigma" are decided exactly. Only the
    reported mu, sigma and z are floating point.
    """
    scale = 10 ** 8  # fixed-point digits beyond the 4 of an occupancy unit
    occ = occupancy_units(F.col("occupancy_rate"))
    cells = (snapshots.filter(F.col("occupancy_rate").isNotNull())
             .groupBy(KEY, hour_bucket().alias("hour_bucket"))
             .agg(F.sum(occ).alias("s"), F.count(occ).alias("n"))
             .withColumn("m", floor_div(F.col("s").cast("decimal(38,0)") * F.lit(scale), F.col("n")))
             .withColumn("dow", day_of_week_sunday0(F.col("hour_bucket")))
             .withColumn("hod", F.hour("hour_bucket")))
    groups = cells.groupBy(KEY, "dow", "hod").agg(
        F.count(F.lit(1)).alias("gn"), F.sum("m").alias("g1"),
        F.sum(F.col("m") * F.col("m")).alias("g2"))
    j = cells.join(groups, [KEY, "dow", "hod"])
    n1 = (F.col("gn") - 1).cast("decimal(38,0)")
    s1 = (F.col("g1") - F.col("m")).cast("decimal(38,0)")
    s2 = (F.col("g2") - F.col("m") * F.col("m")).cast("decimal(38,0)")
    var_num = (n1 * s2 - s1 * s1).cast("decimal(38,0)")          # (n-1)^2 * variance, exact
    dev_num = (n1 * F.col("m") - s1).cast("decimal(38,0)")       # (n-1) * (m - mu), exact
    unit = float(scale) * 10000.0
    mu = s1.cast("double") / n1.cast("double") / unit
    sigma = F.sqrt(var_num.cast("double")) / n1.cast("double") / unit
    mean = F.col("s").cast("double") / F.col("n").cast("double") / 10000.0
    limit = Fraction(str(z_limit)) ** 2
    over, under = (F.lit(n).cast("decimal(38,0)") for n in (limit.numerator, limit.denominator))
    flagged = j.filter((F.col("gn") - 1 >= min_cells) & (var_num > 0) & (under * dev_num * dev_num > over * var_num))
    return flagged.select(KEY, "hour_bucket", mean.alias("mean_occupancy"), mu.alias("baseline_mean"),
                          sigma.alias("baseline_std"), ((mean - mu) / sigma).alias("z"))
