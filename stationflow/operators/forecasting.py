"""One-hour-ahead forecasts per station: available bikes and the risk of being empty.

Labels: the label of a row at time t is the same station's row collected in
[t + 55 min, t + 65 min] closest to t + 60 min, the earlier one on a tie. Each
row takes part twice, as data and as a query point (t + 60 min), in hourly
chunks of its station; data close to a chunk's border is also put into the
neighbouring chunk, so every query point finds its label in its own chunk. The
rows are shuffled once, and no station's rows are paired with each other.

Models blend the present with the station's usual state one hour later.
History statistics per station and hour of day (median bikes, share of empty
snapshots) come only from rows collected before the cutoff, so every
prediction uses rows collected at or before its own row:

* bikes: current + beta * (usual level at the target hour - current),
  clipped to [0, capacity];
* empty risk: a * (currently empty) + (1 - a) * (usual empty share at the
  target hour).

The weight is the one of a fixed grid (0, 0.1, ..., 1) that fits the
training rows best (those whose label was collected before the cutoff), all
grid points scored in one aggregation; weight 0 is the persistence forecast
itself, so the fit never prefers a blend that training shows to be worse.
With no training rows the middle of the grid is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.timecols import ts_lit

HORIZON = dt.timedelta(minutes=60)
TOLERANCE = dt.timedelta(minutes=5)
CHUNK = dt.timedelta(hours=1)


def _secs(delta: dt.timedelta) -> Column:
    return F.make_dt_interval(secs=F.lit(delta.total_seconds()))


def labelled_rows(snapshots: DataFrame, horizon: dt.timedelta = HORIZON,
                  tolerance: dt.timedelta = TOLERANCE) -> DataFrame:
    """Rows with their label row: label_at, label_bikes (rows without a label dropped)."""
    us = dt.timedelta(microseconds=1)
    tol_us = tolerance // us

    def chunk(micros: Column) -> Column:
        return F.floor(micros / F.lit(CHUNK // us)).cast("long")

    at = F.unix_micros("collected_at")
    places = F.concat(
        F.transform(F.sequence(chunk(at - tol_us), chunk(at + tol_us)),
                    lambda c: F.struct(c.alias("chunk"), F.lit(False).alias("query"))),
        F.array(F.struct(chunk(at + horizon // us).alias("chunk"), F.lit(True).alias("query"))))
    timeline = (snapshots.filter(F.col("station_code").isNotNull())
                .select("station_code", "collected_at", "bikes_available", "capacity", "snapshot_id",
                        F.explode(places).alias("_place"))
                .select("*", "_place.*").drop("_place")
                .withColumn("_us", at + F.when(F.col("query"), horizon // us).otherwise(0)))
    reading = F.when(~F.col("query"), F.struct(F.col("collected_at").alias("at"), F.col("bikes_available").alias("bikes")))
    station = Window.partitionBy("station_code", "chunk")
    # At equal times data comes before the query points, whichever way the time runs.
    before = station.orderBy("_us", "query", "snapshot_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = station.orderBy(-F.col("_us"), "query", -F.col("snapshot_id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = timeline.select("*", F.last(reading, ignorenulls=True).over(before).alias("_before"),
                            F.last(reading, ignorenulls=True).over(after).alias("_after")).filter("query")
    d_before = F.col("_us") - F.unix_micros(F.col("_before.at"))
    d_after = F.unix_micros(F.col("_after.at")) - F.col("_us")
    ok_before = F.col("_before").isNotNull() & (d_before <= tol_us)
    ok_after = F.col("_after").isNotNull() & (d_after <= tol_us)
    label = (F.when(ok_before & (~ok_after | (d_before <= d_after)), F.col("_before"))
             .when(ok_after, F.col("_after")))
    return (found.withColumn("_label", label).filter(F.col("_label").isNotNull())
            .select("station_code", "collected_at", "bikes_available", "capacity",
                    F.col("_label.at").alias("label_at"), F.col("_label.bikes").alias("label_bikes")))


GRID = [i / 10 for i in range(11)]
DEFAULT_WEIGHT = 0.5


def _split(labelled: DataFrame, cutoff):
    cut = ts_lit(cutoff)
    train = labelled.filter(F.col("label_at") < cut)
    test = labelled.filter(F.col("collected_at") >= cut)
    return train, test


def usual_state(snapshots: DataFrame, cutoff) -> DataFrame:
    """Per station and hour of day, from rows before the cutoff: median bikes and empty share."""
    past = snapshots.filter(F.col("collected_at") < ts_lit(cutoff))
    return past.groupBy("station_code", F.hour("collected_at").alias("target_hour")).agg(
        F.percentile_approx(F.col("bikes_available").cast("double"), 0.5, 10000).alias("usual_bikes"),
        F.avg((F.col("bikes_available") == 0).cast("double")).alias("usual_empty"))


def _with_usual(snapshots: DataFrame, cutoff) -> DataFrame:
    labelled = labelled_rows(snapshots).withColumn(
        "target_hour", F.hour(F.col("collected_at") + _secs(HORIZON)))
    # At most 24 rows per station, so the labelled rows stay where they are.
    return labelled.join(F.broadcast(usual_state(snapshots, cutoff)), ["station_code", "target_hour"], "left")


def _best_weight(train: DataFrame, loss) -> float:
    """The grid weight with the smallest total training loss (ties to the smaller weight)."""
    row = train.agg(F.count(F.lit(1)).alias("n"),
                    *[F.sum(loss(w)).alias(f"l{i}") for i, w in enumerate(GRID)]).first()
    if not row or not row["n"]:
        return DEFAULT_WEIGHT
    losses = [(row[f"l{i}"], i) for i in range(len(GRID))]
    return GRID[min(losses)[1]]


def forecast_bikes(snapshots: DataFrame, cutoff) -> DataFrame:
    """Predicted bikes one hour ahead for every labelled row collected at or after `cutoff`."""
    rows = _with_usual(snapshots, cutoff).cache()
    train, test = _split(rows, cutoff)
    now = F.col("bikes_available").cast("double")
    usual = F.coalesce(F.col("usual_bikes"), now)
    cap = F.greatest(F.col("capacity"), F.lit(0)).cast("double")

    def predict(beta):
        return F.least(F.greatest(now + F.lit(beta) * (usual - now), F.lit(0.0)), cap)

    beta = _best_weight(train, lambda w: F.abs(predict(w) - F.col("label_bikes")))
    return test.select("station_code", "collected_at", predict(beta).alias("predicted_bikes"),
                       F.col("label_bikes").cast("int").alias("actual_bikes"))


def empty_risk(snapshots: DataFrame, cutoff) -> DataFrame:
    """Probability that each station is empty one hour ahead, for labelled rows after `cutoff`."""
    rows = _with_usual(snapshots, cutoff).cache()
    train, test = _split(rows, cutoff)
    now = (F.col("bikes_available") == 0).cast("double")
    usual = F.coalesce(F.col("usual_empty"), now)
    actual = (F.col("label_bikes") == 0).cast("double")

    def predict(a):
        return F.lit(a) * now + F.lit(1 - a) * usual

    a = _best_weight(train, lambda w: F.pow(predict(w) - actual, 2))
    return test.select("station_code", "collected_at", predict(a).alias("p_empty"),
                       (F.col("label_bikes") == 0).alias("actual_empty"))
