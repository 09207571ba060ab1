"""Station messages: decoding topic records and encoding snapshots as messages.

A message is one UTF-8 JSON object of fourteen fields (see
``schemas.MESSAGE_FIELDS``). Decoding is a single ``from_json`` with a
declared schema: counts, times and texts are read as text (a JSON number
arrives as its literal, so both 7 and "7" read as 7, while "n/a", 7.5 or
true are reported as bad counts instead of being silently turned into null
or 1); flags are read as JSON booleans, and anything else in a flag field is
null. Values that are not one whole JSON object are told apart first.

Every record gets the list of rules it breaks (``reasons``). The loader
quarantines records with reasons and never stops on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.schemas import COUNT_COLUMNS, FLAG_COLUMNS, MAX_CODE_LENGTH, MAX_COUNT, MESSAGE_FIELDS

# ISO-8601 date and time: date, 'T' or blank, hours and minutes, optional
# seconds and fraction, optional 'Z' or numeric offset.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
# An optionally signed base-10 integer written as text.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

REASONS = ["bad_collected_at", "bad_count", "bad_last_reported", "code_too_long", "invalid_json",
           "missing_code", "negative_capacity", "null_flag", "occupancy_overflow"]

# How a message is read: texts (and literals of numbers) for everything but flags and coordinates.
MESSAGE_READ_SCHEMA = T.StructType(
    [T.StructField("station_code", T.StringType()), T.StructField("station_name", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in COUNT_COLUMNS]
    + [T.StructField(c, T.BooleanType()) for c in FLAG_COLUMNS]
    + [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
       T.StructField("last_reported", T.StringType()), T.StructField("collected_at", T.StringType())])


def parse_timestamp_text(text: Column) -> Column:
    """ISO-8601 text with 'Z' or an offset as an instant; null if not ISO-8601."""
    return F.when(text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(text))


def integer_text(text: Column) -> Column:
    """Text of an optionally signed integer as bigint; null for any other text."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def is_json_object(text: Column) -> Column:
    """Whether the text is valid UTF-8 and one JSON object with nothing after it."""
    # Text after the object either adds elements to an array around it or closes the array early, which the 0 shows.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(F.is_valid_utf8(text) & text.rlike(r"^[ \t\r\n]*\{") & alone & followed, F.lit(False))


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is worked out once per row.

    Spark copies the expression of a plain column into every filter and column
    that uses it, and so would parse a message anew for each of its fields. It
    leaves the output of ``explode`` alone.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def decode_values(records: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed message fields, validity checks and ``reasons`` to each record.

    Adds: station_code, station_name ('' if missing or null), the five counts
    (bigint, null when not an integer), the three flags (null when not a
    JSON boolean), latitude, longitude, last_reported (timestamp),
    collected_at (timestamp), raw_value (text) and reasons (sorted array).
    """
    d = with_computed(records.withColumn("raw_value", F.col(value).cast("string")), "_read", F.struct(
        F.from_json(F.col("raw_value"), MESSAGE_READ_SCHEMA).alias("m"), is_json_object(F.col("raw_value")).alias("obj")))
    d = d.withColumns({"_m": F.col("_read.m"), "_obj": F.col("_read.obj")})
    m = F.col("_m")
    cols = {
        "station_code": m["station_code"],
        "station_name": F.coalesce(m["station_name"], F.lit("")),
        "latitude": m["latitude"],
        "longitude": m["longitude"],
        "_lr_text": m["last_reported"],
        "collected_at": parse_timestamp_text(m["collected_at"]),
    }
    for c in COUNT_COLUMNS:
        cols[c] = integer_text(m[c])
    for c in FLAG_COLUMNS:
        cols[c] = m[c]
    d = d.withColumns(cols)
    lr_given = F.col("_lr_text").isNotNull() & (F.col("_lr_text") != "")
    d = d.withColumn("last_reported", F.when(lr_given, parse_timestamp_text(F.col("_lr_text"))))
    return with_computed(d, "reasons", message_reasons()).drop("_read", "_m", "_obj", "_lr_text")


def _count_ok(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) >= 0) & (F.col(c) <= MAX_COUNT)


def message_reasons() -> Column:
    """Sorted rule names a decoded record breaks; only 'invalid_json' for non-objects."""
    code = F.col("station_code")
    cap = F.col("capacity")
    negative_cap = cap.isNotNull() & (cap < 0)
    bad_count = F.lit(False)
    for c in COUNT_COLUMNS:
        if c == "capacity":
            bad_count = bad_count | (~_count_ok(c) & ~negative_cap)
        else:
            bad_count = bad_count | ~_count_ok(c)
    null_flag = F.lit(False)
    for c in FLAG_COLUMNS:
        null_flag = null_flag | F.col(c).isNull()
    lr_given = F.col("_lr_text").isNotNull() & (F.col("_lr_text") != "")
    lr_bad = lr_given & F.col("last_reported").isNull()
    both_ok = _count_ok("bikes_available") & _count_ok("capacity") & (cap > 0)
    rate = F.bround(F.col("bikes_available").cast("decimal(10,0)") / cap.cast("decimal(10,0)"), 4)
    overflow = both_ok & (rate >= 10)
    checks = [
        ("bad_collected_at", F.col("collected_at").isNull()),
        ("bad_count", bad_count),
        ("bad_last_reported", lr_bad),
        ("code_too_long", code.isNotNull() & (F.length(code) > MAX_CODE_LENGTH)),
        ("missing_code", code.isNull() | (code == "")),
        ("negative_capacity", negative_cap),
        ("null_flag", null_flag),
        ("occupancy_overflow", overflow),
    ]
    found = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                      for name, cond in checks]))
    return F.when(~F.col("_obj"), F.array(F.lit("invalid_json"))).otherwise(F.array_sort(found))


def message_struct(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in MESSAGE_FIELDS])


# JSON writer options: keep null fields, six fraction digits and a numeric offset.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}


def encode_value(fields: Column) -> Column:
    """A struct of message fields as one JSON text (non-ASCII written as is)."""
    return F.to_json(fields, JSON_OPTIONS)
