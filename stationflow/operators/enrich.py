"""Row-level enrichment of accepted station readings.

Each step adds columns with built-in expressions only, so the whole
enrichment stays inside one whole-stage-codegen span of the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.station import occupancy_rate, station_status
from stationflow.schemas import STATUS_CLOSED


def with_occupancy_rate(df: DataFrame) -> DataFrame:
    """occupancy_rate = bikes / capacity, half to even at 4 places, null when capacity is 0."""
    return df.withColumn("occupancy_rate", occupancy_rate())


def with_station_status(df: DataFrame, closed_label: str = STATUS_CLOSED) -> DataFrame:
    """station_status from the three flags (a null flag counts as false)."""
    return df.withColumn("station_status", station_status(closed_label=closed_label))


def snapshot_id(code: Column, collected_at: Column) -> Column:
    """A stable 64-bit id of the natural key, the same on every rerun."""
    return F.xxhash64(code, F.unix_micros(collected_at))


def with_load_metadata(df: DataFrame, loaded_at: Column) -> DataFrame:
    """snapshot_id (digest of the natural key) and inserted_at (the load time)."""
    return (df.withColumn("snapshot_id", snapshot_id(F.col("station_code"), F.col("collected_at")))
            .withColumn("inserted_at", loaded_at))
