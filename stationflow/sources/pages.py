"""Landed API pages to station messages, as the collector publishes them.

One row per element of ``results`` (``posexplode`` keeps its position for
the arrival order); pages whose ``results`` is null or empty add nothing and
elements without a code are dropped, as the collector skips them. Counts
are text in the API: an optionally signed integer gives that integer, null
or '' gives 0 and anything else gives null. Flags are true only for exactly
'OUI'. The message value is the JSON of the fourteen fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.schemas import MESSAGE_FIELDS
from stationflow.sources.messages import INTEGER_TEXT, encode_value

# API field -> message field, for the five counts.
COUNT_FIELDS = [
    ("numbikesavailable", "bikes_available"),
    ("mechanical", "mechanical_bikes"),
    ("ebike", "electric_bikes"),
    ("numdocksavailable", "docks_available"),
    ("capacity", "capacity"),
]
FLAG_FIELDS = ["is_installed", "is_renting", "is_returning"]
# The only flag text meaning "true".
FLAG_TRUE = "OUI"

MESSAGE_COLUMNS = ["key", *MESSAGE_FIELDS, "value"]


def count_from_text(text: Column) -> Column:
    return (F.when(text.isNull() | (text == ""), F.lit(0))
            .when(text.rlike(INTEGER_TEXT), text.try_cast("int")))


def explode_pages(pages: DataFrame) -> DataFrame:
    """One row per page element: page columns plus ``pos`` and ``r`` (the element)."""
    return pages.select("page_id", "collected_at", F.posexplode("results").alias("pos", "r"))


def normalize_records(elements: DataFrame) -> DataFrame:
    """Page elements to the fourteen message fields (plus page_id and pos)."""
    r = F.col("r")
    return elements.select(
        "page_id", "pos",
        r["stationcode"].alias("station_code"),
        F.coalesce(r["name"], F.lit("")).alias("station_name"),
        *[count_from_text(r[src]).alias(dst) for src, dst in COUNT_FIELDS],
        *[F.coalesce(r[f] == F.lit(FLAG_TRUE), F.lit(False)).alias(f) for f in FLAG_FIELDS],
        r["coordonnees_geo"]["lat"].alias("latitude"),
        r["coordonnees_geo"]["lon"].alias("longitude"),
        F.coalesce(r["duedate"], F.lit("")).alias("last_reported"),
        F.col("collected_at"))


def drop_keyless(records: DataFrame) -> DataFrame:
    code = F.col("station_code")
    return records.filter(code.isNotNull() & (code != ""))


def with_message(records: DataFrame) -> DataFrame:
    """Add key (the code) and value (JSON of the fourteen fields)."""
    fields = F.struct(*[F.col(c) for c in MESSAGE_FIELDS])
    return records.withColumn("key", F.col("station_code")).withColumn("value", encode_value(fields))


def collect_station_pages(pages: DataFrame, keep_position: bool = False) -> DataFrame:
    """Keyed station messages from landed pages (one stage, no shuffle)."""
    msgs = with_message(drop_keyless(normalize_records(explode_pages(pages))))
    extra = ["page_id", "pos"] if keep_position else []
    return msgs.select(*MESSAGE_COLUMNS, *extra)
