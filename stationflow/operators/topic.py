"""Reports over the landed topic records and the committed consumer positions.

A record delivered twice by the source (same topic, partition and offset)
is one record; ``distinct_records`` drops such copies with a hash
aggregation on the three coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.timecols import minute_bucket, whole_seconds

COORDS = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(COORDS)


def topic_rate_per_minute(records: DataFrame) -> DataFrame:
    """Records, distinct keys and value bytes per topic, partition and publish minute."""
    recs = distinct_records(records)
    return recs.groupBy("topic", "partition", minute_bucket("timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("key").alias("distinct_keys"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long").alias("value_bytes"))


def frequent_message_keys(records: DataFrame, support: float = 0.01) -> DataFrame:
    """Keys sending at least `support` of all records, with their counts.

    Counting per key is a partially aggregated group-by whose size is the
    number of stations, so the counts are exact (zero error is within any
    error bound); N includes records without a key.
    """
    recs = distinct_records(records).select(F.col("key").cast("string").alias("key"))
    counts = recs.groupBy("key").agg(F.count(F.lit(1)).alias("est_count"))
    # N over the per-key table (one row per key, null key included).
    total = F.sum("est_count").over(Window.partitionBy())
    return (counts.withColumn("_n", total)
            .filter(F.col("key").isNotNull() & (F.col("est_count") >= F.lit(support) * F.col("_n")))
            .select("key", "est_count"))


def consumer_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """How far each group's committed position trails the end of each partition."""
    recs = distinct_records(records)
    ends = recs.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"), F.max("timestamp").alias("_last_ts"))
    commits = offsets.dropDuplicates(["group_id", "topic", "partition"]).select(
        "group_id", "topic", "partition", "committed_offset")
    at_commit = (recs.select("topic", "partition", F.col("offset").alias("committed_offset"),
                             F.col("timestamp").alias("_commit_ts"))
                 .join(commits.select("topic", "partition", "committed_offset").distinct(),
                       ["topic", "partition", "committed_offset"], "left_semi"))
    j = (commits.join(ends, ["topic", "partition"], "left")
         .join(at_commit, ["topic", "partition", "committed_offset"], "left"))
    lag_records = (F.col("end_offset") - F.col("committed_offset")).cast("long")
    lag_seconds = (F.when(lag_records == 0, F.lit(0).cast("long"))
                   .otherwise(whole_seconds(F.col("_commit_ts"), F.col("_last_ts"))))
    return j.select("group_id", "topic", "partition", "committed_offset", "end_offset",
                    lag_records.alias("lag_records"), lag_seconds.alias("lag_seconds"))


def rejection_reasons_hourly(decoded: DataFrame) -> DataFrame:
    """Per publish hour and reason: rejected records (a record counts once per reason)."""
    from stationflow.functions.timecols import hour_bucket
    rejected = decoded.filter(F.size("reasons") > 0)
    return (rejected.select(hour_bucket("timestamp").alias("hour_bucket"), F.explode("reasons").alias("reason"))
            .groupBy("hour_bucket", "reason").agg(F.count(F.lit(1)).alias("records")))


def duplicate_message_report(records: DataFrame) -> DataFrame:
    """Keys (station_code, collected_at instant) delivered in two or more records.

    Only records holding a JSON object with a non-empty code and an
    ISO-8601 collected_at are considered; a record read twice counts once.
    distinct_versions counts distinct combinations of the other twelve
    fields as parsed (counts as integers whether sent as numbers or text,
    an empty last_reported equal to a null one).
    """
    from stationflow.sources.messages import MESSAGE_READ_SCHEMA, integer_text, is_json_object, parse_timestamp_text
    from stationflow.schemas import COUNT_COLUMNS, FLAG_COLUMNS
    recs = distinct_records(records)
    text = F.col("value").cast("string")
    m = F.from_json(text, MESSAGE_READ_SCHEMA)
    parsed = recs.select("timestamp", is_json_object(text).alias("_obj"), m.alias("m"))
    lr = F.col("m.last_reported")
    version = F.struct(
        F.col("m.station_name").alias("station_name"),
        *[integer_text(F.col(f"m.{c}")).alias(c) for c in COUNT_COLUMNS],
        *[F.col(f"m.{c}").alias(c) for c in FLAG_COLUMNS],
        F.col("m.latitude").alias("latitude"), F.col("m.longitude").alias("longitude"),
        F.when(lr != "", lr).alias("last_reported"))
    keyed = (parsed.filter("_obj")
             .select(F.col("m.station_code").alias("station_code"),
                     parse_timestamp_text(F.col("m.collected_at")).alias("collected_at"),
                     "timestamp", version.alias("version"))
             .filter((F.col("station_code") != "") & F.col("collected_at").isNotNull()))
    agg = keyed.groupBy("station_code", "collected_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(F.to_json(F.col("version"), {"ignoreNullFields": "false"})).alias("distinct_versions"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    return agg.filter(F.col("copies") >= 2)


def page_fetch_audit(pages: DataFrame) -> DataFrame:
    """Per landed collection cycle: pages, failed and empty pages, records, keyless records, stations."""
    def code(r):
        return r["stationcode"]

    per_page = pages.select(
        "collected_at",
        F.col("results").isNull().alias("failed"),
        (F.size("results") == 0).alias("empty"),
        F.coalesce(F.size("results"), F.lit(0)).alias("n"),
        F.coalesce(F.size(F.filter("results", lambda r: code(r).isNull() | (code(r) == ""))), F.lit(0))
        .alias("keyless"))
    counts = per_page.groupBy("collected_at").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("failed")).alias("failed_pages"),
        F.count_if(F.coalesce(F.col("empty"), F.lit(False))).alias("empty_pages"),
        F.sum("n").cast("long").alias("records"),
        F.sum("keyless").cast("long").alias("keyless_records"))
    codes = (pages.select("collected_at", F.explode("results.stationcode").alias("code"))
             .filter(F.col("code").isNotNull() & (F.col("code") != ""))
             .groupBy("collected_at").agg(F.countDistinct("code").alias("distinct_codes")))
    return (counts.join(codes, "collected_at", "left")
            .select("collected_at", "pages", "failed_pages", "empty_pages", "records", "keyless_records",
                    F.coalesce(F.col("distinct_codes"), F.lit(0)).alias("distinct_codes")))
