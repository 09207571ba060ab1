"""What riders were denied: demand lost at empty and full stations, and areas without any bike or dock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.station import count_where
from stationflow.functions.timecols import utc_date
from stationflow.operators.geo import pairs_within
from stationflow.operators.latest import newest_per_key
from stationflow.operators.sequences import with_next
from stationflow.schemas import STATUS_IN_SERVICE

HOUR_MICROS = 3_600_000_000
#: Times at which areas are looked at, and how long a reading tells a station's state.
STEP_MICROS = HOUR_MICROS // 12


def unmet_demand(snapshots: DataFrame) -> DataFrame:
    """Rentals and returns lost per station and day while it was empty or full.

    A reading holds until the station's next one; longer than an hour, or out of
    service, it says nothing. At other times the same station loses and gains
    bikes at some rate in each hour of the day, and that rate times the hours
    without bikes (or docks) in the same hour of the day is the loss.

    Readings are summed by station and hour first, in whole microseconds and
    bikes, so that both the rates and the losses come from one small table.
    """
    rows = with_next(snapshots.select("station_code", "collected_at", "snapshot_id", "station_status", "bikes_available",
                                      "docks_available"), ["collected_at", "bikes_available"])
    length = F.unix_micros("next_collected_at") - F.unix_micros("collected_at")
    change = F.col("next_bikes_available") - F.col("bikes_available")
    counted = rows.withColumns({"length": length, "change": change}).where(
        (F.col("length") <= HOUR_MICROS) & (F.col("station_status") == STATUS_IN_SERVICE))

    def total(value: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("long")

    bikes, docks = F.col("bikes_available") > 0, F.col("docks_available") > 0
    hourly = counted.groupBy("station_code", utc_date().alias("service_date"), F.hour("collected_at").alias("hour")).agg(
        total(F.col("length"), F.col("bikes_available") == 0).alias("empty"), total(F.col("length"), bikes).alias("with_bikes"),
        total(-F.col("change"), bikes & (F.col("change") < 0)).alias("rentals"),
        total(F.col("length"), F.col("docks_available") == 0).alias("full"), total(F.col("length"), docks).alias("with_docks"),
        total(F.col("change"), docks & (F.col("change") > 0)).alias("returns"))

    def rate(events: str, exposure: str) -> Column:
        return F.coalesce(F.try_divide(F.sum(events), F.sum(exposure) / HOUR_MICROS), F.lit(0.0))

    rates = hourly.groupBy("station_code", "hour").agg(
        rate("rentals", "with_bikes").alias("rental_rate"), rate("returns", "with_docks").alias("return_rate"))
    return hourly.join(rates, ["station_code", "hour"]).groupBy("station_code", "service_date").agg(
        (F.sum("empty") / HOUR_MICROS).alias("empty_hours"),
        (F.sum(F.col("empty") * F.col("rental_rate")) / HOUR_MICROS).alias("lost_rentals"),
        (F.sum("full") / HOUR_MICROS).alias("full_hours"),
        (F.sum(F.col("full") * F.col("return_rate")) / HOUR_MICROS).alias("lost_returns"))


def state_grid(snapshots: DataFrame) -> DataFrame:
    """Whether each station offers a bike and a dock, every five minutes: rows (station_code, slot, bike, dock).

    Slots count five minutes from the epoch. A reading holds for the slots up to
    the station's next one, an hour at most, so a row makes a dozen at most and a
    busy station no more than any other.
    """
    rows = with_next(snapshots.select("station_code", "collected_at", "snapshot_id", "station_status", "bikes_available",
                                      "docks_available"), ["collected_at"])
    last = snapshots.agg(F.max(F.unix_micros("collected_at"))).first()[0] or 0
    at, following = F.unix_micros("collected_at"), F.unix_micros("next_collected_at")
    end = F.least(at + HOUR_MICROS, following, F.lit(last + 1))  # exclusive; least() passes over a missing next row

    def slot_from(micros: Column) -> Column:
        return F.ceil(micros / STEP_MICROS).cast("long")

    open_ = F.col("station_status") == STATUS_IN_SERVICE
    return (rows.withColumns({"first": slot_from(at), "until": slot_from(end)}).where("first < until")
            .select("station_code", F.explode(F.sequence(F.col("first"), F.col("until") - 1)).alias("slot"),
                    F.coalesce(open_ & (F.col("bikes_available") > 0), F.lit(False)).alias("bike"),
                    F.coalesce(open_ & (F.col("docks_available") > 0), F.lit(False)).alias("dock")))


def area_service_level(snapshots: DataFrame, radius_m: float = 1000.0) -> DataFrame:
    """Per station and day, how often it had no bike or dock, and how often nobody near had one either.

    Only the times at which a station lacks something are looked up at its
    neighbours, station by station and slot by slot.
    """
    grid = state_grid(snapshots).checkpoint(eager=True)
    placed = newest_per_key(snapshots.where("latitude is not null and longitude is not null"), ["station_code"],
                            [F.col("collected_at"), F.col("snapshot_id")], ["latitude", "longitude"])
    near = pairs_within(placed, placed, radius_m).select(
        F.col("l_station_code").alias("station_code"), F.col("r_station_code").alias("neighbour")).checkpoint(eager=True)
    around = grid.select(F.col("station_code").alias("neighbour"), "slot", "bike", "dock").where("bike or dock")
    helped = (grid.where("not (bike and dock)").select("station_code", "slot").join(near, "station_code")
              .join(around, ["neighbour", "slot"]).groupBy("station_code", "slot")
              .agg(F.max("bike").alias("bike_near"), F.max("dock").alias("dock_near")))
    day = F.to_date(F.timestamp_micros(F.col("slot") * STEP_MICROS))
    none_near = {c: ~F.coalesce(F.col(f"{c}_near"), F.lit(False)) for c in ("bike", "dock")}
    levels = grid.join(helped, ["station_code", "slot"], "left").groupBy("station_code", day.alias("service_date")).agg(
        F.count("*").alias("observed"),
        count_where(~F.col("bike")).alias("no_bike"), count_where(~F.col("bike") & none_near["bike"]).alias("no_bike_nearby"),
        count_where(~F.col("dock")).alias("no_dock"), count_where(~F.col("dock") & none_near["dock"]).alias("no_dock_nearby"))
    neighbours = near.groupBy("station_code").agg(F.count("*").cast("int").alias("neighbours"))
    return levels.join(neighbours, "station_code", "left").select(
        "station_code", "service_date", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "observed", "no_bike",
        "no_bike_nearby", "no_dock", "no_dock_nearby")
