"""Enrichment of readings with the device's current features, its JSON message form, the
first-in first-out backlog read, and the hourly-refreshed feature cache."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.numeric import ratio
from tidewell.functions.time import truncate_to
from tidewell.operators.ordered import OrderedGroups
from tidewell.sinks.staging import stage

ENRICHED_COLUMNS = ["device_id", "original_reading", "normalized_reading", "avg_reading"]
ARRIVAL_ORDER = ["msg_ts", "partition", "offset"]


def enrich_readings(readings: DataFrame, features: DataFrame, places: int = 4) -> DataFrame:
    """Each reading with the device's current average and a normalised reading
    (reading / current maximum, rounded half-even; null when the maximum is null or 0).

    The feature view is joined by device id; Spark broadcasts it only when its measured size is
    under the broadcast threshold (adaptive execution), otherwise both sides are shuffled.
    """
    f = features.select("device_id", F.col("avg_reading").alias("_avg"), F.col("max_reading").alias("_max"))
    return readings.join(f, "device_id", "left").select(
        "partition", "offset", "msg_ts", "device_id",
        F.col("reading_value").alias("original_reading"),
        ratio(F.col("reading_value"), F.col("_max"), places).alias("normalized_reading"),
        F.col("_avg").alias("avg_reading"),
    )


def to_json_messages(enriched: DataFrame) -> DataFrame:
    """The message text published per record: a JSON object with keys in fixed order, nulls kept.

    Spark writes NaN and infinities as quoted strings; every field here is numeric, so they are
    written as the bare tokens the producers use, and parse back as numbers."""
    body = F.to_json(F.struct(*ENRICHED_COLUMNS), {"ignoreNullFields": "false"})
    body = F.regexp_replace(body, r':"(NaN|Infinity|-Infinity)"', ":$1")
    return enriched.select("partition", "offset", body.alias("value"))


def backlog_read(records: DataFrame, cursor: int = 0, n: int = 1) -> DataFrame:
    """The oldest ``n`` records after ``cursor`` in arrival order, with the backlog depth.

    Records are counted per minute of arrival; only the minutes that hold the requested positions
    are read again and ranked, so a deep backlog is never sorted.
    """
    minutes = records.groupBy(truncate_to("msg_ts", 60).alias("_minute")).agg(F.count(F.lit(1)).alias("_n"))
    counted = OrderedGroups(minutes, [], ["_minute"]).running("_n", "sum", "_upto").result()
    before = F.col("_upto") - F.col("_n")
    asked = (F.col("_upto") > cursor) & (before < cursor + n)
    at = F.when(asked, F.unix_micros("_minute"))
    total, skipped, first, last = counted.agg(F.max("_upto"), F.min(F.when(asked, before)), F.min(at), F.max(at)).first()
    if first is None:  # nothing is unread
        first, last, skipped = 0, -60_000_000, 0
    near = records.where(
        (F.col("msg_ts") >= F.timestamp_micros(F.lit(first))) & (F.col("msg_ts") < F.timestamp_micros(F.lit(last + 60_000_000)))
    )
    ranked = OrderedGroups(near, [], ARRIVAL_ORDER, stage_input=False).rank("_rank").result()
    return (
        ranked.withColumn("seq", F.col("_rank") + F.lit(skipped))
        .where((F.col("seq") > cursor) & (F.col("seq") <= cursor + n))
        .select("seq", (F.lit(total or 0).cast("bigint") - cursor).alias("backlog"), *ENRICHED_COLUMNS)
    )


def above_stored_max(enriched: DataFrame) -> DataFrame:
    nr = F.col("normalized_reading")
    return (
        enriched.where(nr.isNotNull() & ~F.isnan(nr) & (nr > 1))
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("records"), F.max(nr).alias("max_normalized"))
    )


def cached_enrichment(readings: DataFrame, feature_rows: DataFrame, ttl_seconds: int = 3600, places: int = 4) -> DataFrame:
    """Enrich readings through a per-device cache refreshed at most once per ``ttl_seconds``
    window of broker time.

    A device's cache entry is loaded by its first message in each window and holds the feature
    version that was newest in the store at that moment (greatest ``timestamp``, then
    ``created_ts``, among versions written by then). Every message of the window uses it. The
    as-of lookup is a skew-safe ordered scan over loads and store writes, not a pairing.
    """
    bucket = F.floor(F.unix_micros("msg_ts") / F.lit(ttl_seconds * 1_000_000)).cast("bigint")
    # Readings feed both the cache loads and the final join: staged once, decoded once.
    r = stage(readings.select("partition", "offset", "msg_ts", "device_id", "reading_value").withColumn("_bucket", bucket), "cache-readings")
    loads = r.groupBy("device_id", "_bucket").agg(F.min("msg_ts").alias("_load_ts"))
    writes = feature_rows.select(
        "device_id", F.col("created_ts").alias("_t"), F.lit(0).alias("_kind"),
        F.struct(
            F.col("timestamp").alias("ts"), F.col("created_ts").alias("cts"),
            F.col("avg_reading").cast("double").alias("avg"), F.col("max_reading").cast("double").alias("max"),
        ).alias("_v"),
        F.lit(None).cast("bigint").alias("_bucket"),
    )
    asks = loads.select(
        "device_id", F.col("_load_ts").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<ts:bigint,cts:timestamp,avg:double,max:double>").alias("_v"), "_bucket",
    )
    scan = OrderedGroups(
        writes.unionByName(asks), ["device_id"], ["_t", "_kind", F.col("_v.ts"), F.col("_v.avg"), F.col("_v.max"), "_bucket"],
        stage_input=False,
    )
    # Newest version written so far: running maximum of (timestamp, created_ts, values).
    seen = scan.running("_v", "max", "_cur").result().where(F.col("_kind") == 1)
    cache = seen.select("device_id", "_bucket", F.col("_t").alias("cache_loaded_at"), F.col("_cur.avg").alias("_avg"), F.col("_cur.max").alias("_max"))
    return r.join(cache, ["device_id", "_bucket"], "left").select(
        "partition", "offset", "device_id",
        F.col("reading_value").alias("original_reading"),
        ratio(F.col("reading_value"), F.col("_max"), places).alias("normalized_reading"),
        F.col("_avg").alias("avg_reading"),
        "cache_loaded_at",
    )
