"""Publishing keyed station messages to the topic.

With a broker, messages go through Spark's Kafka sink with the producer
settings of the collector: acknowledgement by all in-sync replicas, gzip
compression and three retries; each call is one write, so everything a
cycle produced is flushed when the write commits. Without a broker (tests,
backfills to files) the same records are appended as Parquet files in the
landed-topic layout, which the file stream source reads back.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.schemas import RECORD_SCHEMA

PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.compression.type": "gzip",
    "kafka.retries": "3",
}


def kafka_frame(messages: DataFrame) -> DataFrame:
    """key and value as the binary columns the Kafka sink expects."""
    return messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    writer = (kafka_frame(messages).write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
    for key, value in PRODUCER_OPTIONS.items():
        writer = writer.option(key, value)
    writer.save()


def landed_topic(spark: SparkSession, path: str) -> DataFrame | None:
    """The records in a landed topic folder, None before any were published."""
    try:
        return spark.read.schema(RECORD_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish_to_files(messages: DataFrame, path: str, topic: str, partitions: int = 1) -> None:
    """Append messages as landed topic records; the key picks the partition, as a producer does.

    Offsets are unique and above those already in the folder, with gaps.
    """
    landed = landed_topic(messages.sparkSession, path)
    last = None if landed is None else landed.agg(F.max("offset")).first()[0]
    first = 0 if last is None else last + 1
    framed = kafka_frame(messages).select(
        "key", "value", F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + first).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    framed.write.mode("append").option("compression", "gzip").parquet(path)


def numbered_in_order(rows: DataFrame, order: list[str], keys: list[str]) -> DataFrame:
    """Add ``number``: 0, 1, 2 ... without gaps per `keys`, in the given total order, worked out in parallel.

    The rows are sorted into ranges, each range is counted, and a row's number is
    its place in its range after the counts of all ranges before. The ranges are
    checkpointed, as sampling would cut them elsewhere in a second pass.
    """
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranged.groupBy(*keys, "_range").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order)) - 1
    return ranged.withColumn("_place", place).join(starts, [*keys, "_range"]).withColumn(
        "number", F.col("_start") + F.col("_place")).drop("_range", "_start", "_place")


def append_to_topic(messages: DataFrame, path: str, topic: str, order: list[str], held: DataFrame, partitions: int = 1) -> DataFrame:
    """Append messages to a landed topic in the given order and return the new records as read back.

    A station keeps to one partition. Offsets rise by one without gaps from the
    greatest that `held`, the records the topic holds so far, has for that
    partition. The files can be loaded as a batch and as a stream.
    """
    placed = messages.withColumns({"topic": F.lit(topic), "partition": F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")})
    ends = held.where(F.col("topic") == topic).groupBy("partition").agg((F.max("offset") + 1).alias("_next"))
    numbered = numbered_in_order(placed, order, ["topic", "partition"]).join(ends, "partition", "left")
    records = numbered.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic", "partition",
        (F.coalesce("_next", F.lit(0)) + F.col("number")).alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType")).checkpoint(eager=True)
    records.write.mode("append").option("compression", "gzip").parquet(path)
    landed = messages.sparkSession.read.schema(RECORD_SCHEMA).parquet(path)
    return landed.join(records.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_semi").select(
        *RECORD_SCHEMA.names)
