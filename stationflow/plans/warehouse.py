"""The warehouse: a folder of Parquet tables shared by the load and refresh jobs.

Tables (each a sub-folder of `root`):

* ``history``     -- snapshots, partitioned by ``collected_date``; append-only.
  An optional seed (an existing snapshot table) is read as part of it.
* ``latest``      -- latest state per station, the last few complete versions
  in ``slot=<n>`` partitions. A load replaces the oldest version and readers
  take the newest, so nothing is rewritten under a reader and a read costs
  the same after any number of loads.
* ``quarantine``  -- rejected records with their reasons.
* ``runs``        -- one row of counts per load.
* ``positions``   -- topic, partition and offset of each record read, written only after
  the history write of the same load (so a crash replays, never skips).
* ``pending``     -- collection dates each load touched, kept until the
  rollups have been refreshed for them (``refreshed`` marks done loads).
* ``hourly`` / ``daily`` -- rollups partitioned by ``bucket_date``,
  rewritten date by date with dynamic partition overwrite.
* ``ranking``     -- ranking runs partitioned by ``run_date``.

Every write is idempotent: appends are anti-joined against what is already
stored, and overwrites replace whole partitions with recomputed content.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stationflow.functions.timecols import ts_lit
from stationflow.schemas import LATEST_COLUMNS, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA


def instant(value) -> Column:
    """A timestamp literal from epoch microseconds, a date (UTC midnight) or an aware datetime."""
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value))
    if isinstance(value, dt.datetime):
        return ts_lit(value)
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("timestamp")
    return ts_lit(value)


#: Versions of the latest state kept for readers that began before a newer one was stored.
LATEST_SLOTS = 3


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed_history: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_history = seed_history

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def _read(self, table: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException as error:
            # Only a table that was never written is missing; an unreadable one must not look empty.
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    # -- history -----------------------------------------------------------------
    def own_history(self) -> DataFrame | None:
        return self._read("history")

    def history(self, since=None, until=None) -> DataFrame:
        """All snapshots: the seed table plus the rows loads appended.

        `since` / `until` (datetimes or dates, inclusive / exclusive) cut the
        scan: as predicates on collected_at for the seed (Parquet statistics)
        and also on the collected_date partitions of the appended rows, which
        Spark cannot derive from a collected_at predicate by itself.
        """
        def cut(df: DataFrame, partitioned: bool) -> DataFrame:
            if since is not None:
                df = df.filter(F.col("collected_at") >= instant(since))
                if partitioned:
                    df = df.filter(F.col("collected_date") >= F.to_date(instant(since)))
            if until is not None:
                df = df.filter(F.col("collected_at") < instant(until))
                if partitioned:
                    df = df.filter(F.col("collected_date") <= F.to_date(instant(until)))
            return df.select(*SNAPSHOT_COLUMNS)

        parts = []
        if self.seed_history:
            parts.append(cut(self.spark.read.parquet(self.seed_history), False))
        own = self.own_history()
        if own is not None:
            parts.append(cut(own, True))
        if not parts:
            return self.spark.createDataFrame([], SNAPSHOT_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append_history(self, rows: DataFrame, load_id: int = 0) -> None:
        """Append snapshot rows, few files per date, ordered for station lookups.

        Rows carry the id of the load that stored them, so a load can count
        what it stored even when it is replayed after a crash.
        """
        (rows.select(*SNAPSHOT_COLUMNS).withColumn("load_id", F.lit(load_id).cast("long"))
         .withColumn("collected_date", F.to_date("collected_at"))
         .repartitionByRange("collected_date", "station_code", "collected_at")
         .sortWithinPartitions("collected_date", "station_code", "collected_at")
         .write.mode("append").partitionBy("collected_date").parquet(self.path("history")))

    # -- latest state ----------------------------------------------------------------
    def latest(self) -> DataFrame | None:
        table = self._read("latest")
        if table is None:
            return None
        newest = table.agg(F.max("version")).first()[0]
        return table.filter(F.col("version") == newest).select(*LATEST_COLUMNS, "updated_at")

    def publish_latest(self, state: DataFrame) -> None:
        """Write a complete latest-state version above all earlier ones; readers switch when it is committed."""
        stored = self._read("latest")
        newest = stored.agg(F.max("version")).first()[0] if stored is not None else None
        version = 0 if newest is None else newest + 1
        # repartition, not coalesce: the merge above runs in parallel and only the write is one task.
        (state.withColumns({"version": F.lit(version).cast("long"), "slot": F.lit(version % LATEST_SLOTS)}).repartition(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot").parquet(self.path("latest")))

    # -- intermediate tables -------------------------------------------------------------
    @contextmanager
    def scratch(self, rows: DataFrame) -> Iterator[DataFrame]:
        """The rows as a stored table of their own, which is removed again at the end."""
        path = self.path(f"_scratch/{uuid.uuid4().hex}")
        rows.write.parquet(path)
        try:
            yield self.spark.read.schema(rows.schema).parquet(path)
        finally:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    # -- small tables ---------------------------------------------------------------------
    def table(self, name: str) -> DataFrame | None:
        return self._read(name)

    def append(self, name: str, rows: DataFrame, keys: list[str] | None = None,
               partition_by: list[str] | None = None) -> None:
        """Append rows, skipping those whose keys are already stored."""
        existing = self._read(name)
        if keys and existing is not None:
            rows = rows.join(existing.select(*keys).distinct(), keys, "left_anti")
        writer = rows.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def overwrite_partitions(self, name: str, rows: DataFrame, partition_by: list[str], spread: list[str] | None = None) -> None:
        """Replace the partitions that `rows` has; `spread` names further columns by which a partition is written in parallel."""
        (rows.repartition(*partition_by, *(spread or [])).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))
