"""Maintenance jobs over the snapshot history: layout rewrite, status fix, replay."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.station import unified_status
from stationflow.schemas import MESSAGE_FIELDS, SNAPSHOT_COLUMNS, STATUS_CLOSED_ACCENTED
from stationflow.sources.messages import encode_value

# Rows per output file when rewriting history; bounds file size, not partitioning.
ROWS_PER_FILE = 5_000_000


def with_collected_date(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(*SNAPSHOT_COLUMNS, F.to_date("collected_at").alias("collected_date"))


def rewrite_history(snapshots: DataFrame, target: str) -> None:
    """Write history partitioned by collected_date, few files per date, rows sorted for lookups.

    A range shuffle on (collected_date, station_code, collected_at) puts each
    date into a few contiguous tasks whatever its size (a hot date is split
    across tasks, not funnelled into one); within a task rows are sorted by
    station and time, so Parquet statistics make station lookups skip
    row groups.
    """
    rows = with_collected_date(snapshots)
    (rows.repartitionByRange("collected_date", "station_code", "collected_at")
     .sortWithinPartitions("collected_date", "station_code", "collected_at")
     .write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
     .partitionBy("collected_date").parquet(target))


def unify_status_rows(snapshots: DataFrame) -> DataFrame:
    """Every row once, the accented closed status replaced by the plain spelling."""
    return snapshots.select(*[unified_status().alias(c) if c == "station_status" else F.col(c)
                              for c in SNAPSHOT_COLUMNS])


def accented_rows(status) -> F.Column:
    spellings = sorted({unicodedata.normalize(f, STATUS_CLOSED_ACCENTED) for f in ("NFC", "NFD")})
    return status.isin(*spellings)


def unify_status_in_place(spark, history_path: str) -> list:
    """Rewrite only the date partitions of a partitioned history that hold accented rows.

    The dates to fix are found first (a pruned scan of one column); only
    those partitions are read, fixed and overwritten with dynamic partition
    overwrite, through a checkpoint so no partition is read while it is
    being replaced. Returns the rewritten dates.
    """
    table = spark.read.parquet(history_path)
    dates = [r[0] for r in table.filter(accented_rows(F.col("station_status")))
             .select("collected_date").distinct().collect()]
    if not dates:
        return []
    fixed = (unify_status_rows(table.filter(F.col("collected_date").isin(dates)))
             .withColumn("collected_date", F.to_date("collected_at"))
             .checkpoint(eager=True))
    (fixed.repartitionByRange("collected_date", "station_code", "collected_at")
     .sortWithinPartitions("collected_date", "station_code", "collected_at")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("collected_date").parquet(history_path))
    return dates


# Timestamps in replayed messages: ISO-8601, six fraction digits, numeric offset.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def replay_messages(snapshots: DataFrame) -> DataFrame:
    """Stored snapshots as keyed station messages (key, value, station_code, collected_at).

    last_reported is written as ISO-8601 text (JSON null when unknown), so
    loading the messages back reproduces every stored value.
    """
    fields = []
    for c in MESSAGE_FIELDS:
        if c == "last_reported":
            fields.append(F.date_format(F.col(c), TS_FORMAT).alias(c))
        else:
            fields.append(F.col(c).alias(c))
    return snapshots.select(F.col("station_code").alias("key"), encode_value(F.struct(*fields)).alias("value"),
                            "station_code", "collected_at")
