"""The history load as a stream over the topic.

A micro-batch holds everything that has arrived, in files of any order. It is
loaded in slices: runs of records in (partition, offset) order, each of at most
so many records. Every slice runs the batch load (``plans.ingest.ingest``) under
an id made from the stream, the micro-batch and its first record: history rows,
latest state, quarantine, run counts and read positions are written in the batch
job's order, and a replayed slice adds nothing and reports the same counts. Any
split gives the same history, because duplicates are checked against everything
stored before and earlier records are always loaded first.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.plans.ingest import RECORD_COORDS, ingest, unread
from stationflow.plans.warehouse import Warehouse


#: Records loaded at a time unless a stream is told otherwise.
MAX_RECORDS = 4_000_000
#: A slice is made of whole blocks of neighbouring offsets, each this part of the largest slice.
BLOCKS = 8


def plan_slices(records: DataFrame, max_records: int) -> list[tuple[tuple[int, int], tuple[int, int]]]:
    """First and last (partition, offset) of each slice, in order; no slice holds more than `max_records` records of a topic.

    Records are counted by block of offsets, so the driver sees a few numbers per
    slice and never a record.
    """
    size = max(1, max_records // BLOCKS)
    block = F.floor(F.col("offset") / size).cast("long")
    counted = records.groupBy("partition", "offset").agg(F.lit(1).alias("one")).groupBy("partition", block.alias("block")).count()
    slices, room = [], 0
    for partition, number, count in sorted(map(tuple, counted.collect())):
        if count > room:
            slices.append([(partition, number * size), None])
            room = max(max_records, count)
        slices[-1][1] = (partition, (number + 1) * size - 1)
        room -= count
    return [tuple(s) for s in slices]


def within(first: tuple[int, int], last: tuple[int, int]) -> Column:
    """Whether a record lies in a slice; on a table sorted by partition and offset, most of it is never read."""
    partition, offset = F.col("partition"), F.col("offset")
    return (partition.between(first[0], last[0]) & ((partition > first[0]) | (offset >= first[1]))
            & ((partition < last[0]) | (offset <= last[1])))


def load_in_order(warehouse: Warehouse, batch: DataFrame, name: str, max_records: int = MAX_RECORDS) -> int:
    """Load what is unread of a batch, slice by slice; returns the number of slices."""
    ordered = unread(warehouse, batch).repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
    with warehouse.scratch(ordered) as arrived:
        slices = plan_slices(arrived.select(*RECORD_COORDS), max_records)
        for first, last in slices:
            load_id = int(hashlib.sha256(f"{name}:{first}".encode()).hexdigest()[:15], 16)
            ingest(warehouse, arrived.where(within(first, last)), dt.datetime.now(dt.timezone.utc), load_id=load_id)
    return len(slices)


def start_ingest_stream(warehouse: Warehouse, records: DataFrame, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None, max_records: int = MAX_RECORDS) -> StreamingQuery:
    """Start the load, at most `max_records` at a time; with `available_now` it drains the backlog and stops."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # The query id lives as long as the checkpoint, so a new checkpoint never reuses an old load's id.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        load_in_order(warehouse, batch, f"{query}:{batch_id}", max_records)

    writer = records.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_totals(warehouse: Warehouse) -> DataFrame:
    """Running totals of the stream's loads: one row of the four counts."""
    runs = warehouse.table("runs")
    if runs is None:
        return warehouse.spark.createDataFrame([(0, 0, 0, 0)],
                                               "received long, inserted long, duplicate long, rejected long")
    return runs.dropDuplicates(["load_id"]).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("received", "inserted", "duplicate", "rejected")])
