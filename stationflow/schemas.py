"""Column lists and types of the stored tables and of the station message."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a stored snapshot, in table order.
SNAPSHOT_COLUMNS = [
    "snapshot_id", "station_code", "station_name",
    "bikes_available", "mechanical_bikes", "electric_bikes", "docks_available", "capacity",
    "is_installed", "is_renting", "is_returning",
    "occupancy_rate", "station_status", "latitude", "longitude",
    "last_reported", "collected_at", "inserted_at",
]

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("station_code", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("bikes_available", T.IntegerType()),
    T.StructField("mechanical_bikes", T.IntegerType()),
    T.StructField("electric_bikes", T.IntegerType()),
    T.StructField("docks_available", T.IntegerType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("is_installed", T.BooleanType()),
    T.StructField("is_renting", T.BooleanType()),
    T.StructField("is_returning", T.BooleanType()),
    T.StructField("occupancy_rate", T.DecimalType(5, 4)),
    T.StructField("station_status", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("last_reported", T.TimestampType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("inserted_at", T.TimestampType()),
])

# Latest state: a snapshot without its id and load time, plus updated_at.
LATEST_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c not in ("snapshot_id", "inserted_at")]

# The five counts and three flags of a station reading.
COUNT_COLUMNS = ["bikes_available", "mechanical_bikes", "electric_bikes", "docks_available", "capacity"]
FLAG_COLUMNS = ["is_installed", "is_renting", "is_returning"]

# The fourteen fields of a station message, in message order.
MESSAGE_FIELDS = [
    "station_code", "station_name",
    "bikes_available", "mechanical_bikes", "electric_bikes", "docks_available", "capacity",
    "is_installed", "is_renting", "is_returning",
    "latitude", "longitude", "last_reported", "collected_at",
]

# Envelope of a topic record as a stream source delivers it.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One record of an API page; every field is text except the coordinates.
PAGE_RECORD_SCHEMA = T.StructType([
    T.StructField("stationcode", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("numbikesavailable", T.StringType()),
    T.StructField("mechanical", T.StringType()),
    T.StructField("ebike", T.StringType()),
    T.StructField("numdocksavailable", T.StringType()),
    T.StructField("capacity", T.StringType()),
    T.StructField("is_installed", T.StringType()),
    T.StructField("is_renting", T.StringType()),
    T.StructField("is_returning", T.StringType()),
    T.StructField("coordonnees_geo", T.StructType([
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ])),
    T.StructField("duedate", T.StringType()),
])

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("total_count", T.IntegerType()),
    T.StructField("results", T.ArrayType(PAGE_RECORD_SCHEMA)),
])

# Status labels. Two loaders once wrote the closed status with and without
# the accent; both spellings mean the same state.
STATUS_IN_SERVICE = "en_service"
STATUS_CLOSED = "fermee"
STATUS_CLOSED_ACCENTED = "fermée"
STATUS_OUT_OF_SERVICE = "hors_service"

# Storage limits of the snapshot table: counts fit a signed 16-bit integer,
# codes hold at most 10 characters and names at most 200.
MAX_COUNT = 32767
MAX_CODE_LENGTH = 10
MAX_NAME_LENGTH = 200
