"""Proof that loading lost nothing: committed topic records against the stored history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.operators.loader import KEY, accepted, batch_time_bounds
from stationflow.schemas import MESSAGE_FIELDS

FIELDS = [c for c in MESSAGE_FIELDS if c not in KEY]


def committed_records(records: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """Records a consumer group has read past; none of partitions it never committed."""
    positions = offsets.where(F.col("group_id") == group_id).groupBy("topic", "partition").agg(
        F.max("committed_offset").alias("_end"))
    return records.join(positions, ["topic", "partition"]).where(F.col("offset") < F.col("_end")).drop("_end")


def _comparable(field: str) -> Column:
    return F.coalesce(F.col(field), F.lit("")) if field == "station_name" else F.col(field)


def compare_with_history(decoded: DataFrame, history: DataFrame) -> DataFrame:
    """Accepted records that the history lacks (``lost``) or holds with other values (``changed``).

    Per station and collection time the first arrival is compared with the stored
    row of the smallest snapshot_id, message field by message field; ``fields``
    names those that differ. Nulls equal nulls, and a missing name equals an empty
    one. Rows of one key are reduced before they move, so a station with many
    copies doesn't weigh on one task, and only the keys of the records' own time
    range are looked up in the history.
    """
    sent = accepted(decoded).select(*KEY, "partition", "offset", F.struct(*(_comparable(c).alias(c) for c in FIELDS)).alias("sent"))
    arrival = F.struct("partition", "offset")
    first = sent.groupBy(*KEY).agg(F.min_by(F.struct("partition", "offset", "sent"), arrival).alias("r")).select(*KEY, "r.*")
    low, high = batch_time_bounds(first)
    if low is not None:
        history = history.where(F.col("collected_at").between(F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high))))
    row = F.struct(*(_comparable(c).alias(c) for c in FIELDS))
    stored = history.groupBy(*KEY).agg(F.min_by(row, F.col("snapshot_id")).alias("stored"))
    both = first.join(stored, KEY, "left")
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"sent.{c}").eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in sorted(FIELDS))))
    lost = F.col("stored").isNull()
    return both.select(*KEY, "partition", "offset", F.when(lost, "lost").otherwise("changed").alias("issue"),
                       F.when(lost, F.array().cast("array<string>")).otherwise(differing).alias("fields")).where(
        "issue = 'lost' or size(fields) > 0")
