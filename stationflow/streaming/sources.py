"""Stream sources: the topic through Kafka, or landed files of records or snapshots."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stationflow.schemas import RECORD_SCHEMA, SNAPSHOT_SCHEMA

#: Size of the snapshot files that one batch takes at most (a single larger file is taken whole).
MAX_BATCH_BYTES = 256 * 1024**2


def kafka_records(spark: SparkSession, bootstrap_servers: str, topic: str,
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Topic records from Kafka, from the earliest offset when no checkpoint exists.

    Needs the Spark Kafka connector on the classpath. The batch size bound is
    ``maxOffsetsPerTrigger``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob.

    The file source lists a directory or a glob; a one-file table is
    turned into a glob that matches exactly that file.
    """
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = file.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(file) and store.getFileStatus(file).isFile():
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def landed_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as Parquet files (same columns as the Kafka source)."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def landed_snapshots(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored snapshots arriving as Parquet files.

    A batch takes the files that have arrived, up to `MAX_BATCH_BYTES` unless a
    number of files is given: each batch has fixed costs, so a backlog of many
    small files must not take a batch per file.
    """
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    return reader.parquet(stream_path(spark, path))
