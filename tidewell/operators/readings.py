"""Analytics over decoded readings: per-device/day statistics, anomaly rankings, quantiles,
distinct devices, sessions, silence, lateness and delivery repeats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.time import event_day, event_time, floor_seconds, truncate_to, utc_day
from tidewell.operators.ordered import OrderedGroups
from tidewell.operators.sensor import ANOMALY_THRESHOLD, is_complete
from tidewell.sinks.staging import stage


def device_daily_stats(valid: DataFrame) -> DataFrame:
    return valid.groupBy("device_id", event_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("reading_value").alias("avg_reading"),
        F.min("reading_value").alias("min_reading"),
        F.max("reading_value").alias("max_reading"),
    )


def anomaly_counts_by_device_day(valid: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    return (
        valid.groupBy("device_id", event_day("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.col("reading_value") > threshold).alias("anomalies"))
        .withColumn("share", F.col("anomalies") / F.col("readings"))
    )


def top_anomalous_devices(counts: DataFrame, k: int = 10) -> DataFrame:
    """Per day the k devices with the most anomalies (ties by device id). The rank filter is
    applied per partition before the shuffle (window group limit), so each day ships at most k
    rows per task."""
    w = Window.partitionBy("day").orderBy(F.col("anomalies").desc(), F.col("device_id").asc())
    return (
        counts.where(F.col("anomalies") >= 1)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "device_id", "anomalies")
    )


def device_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median/p95 per device (mergeable sketches: a hot device is
    summarised on every executor, then merged)."""
    q = F.percentile_approx("reading_value", [0.5, 0.95], accuracy)
    return valid.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "device_id", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def distinct_devices_per_day(valid: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct reporting devices and readings per event day.

    By default the distinct count is exact through a two-level aggregation ((day, device) pairs,
    then days), which stays small; ``approximate=True`` uses HyperLogLog++ sketches instead.
    """
    day = event_day("timestamp").alias("day")
    if approximate:
        return valid.groupBy(day).agg(
            F.approx_count_distinct("device_id", rsd).alias("devices"), F.count(F.lit(1)).alias("readings")
        )
    pairs = valid.groupBy(day, "device_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("devices"), F.sum("n").cast("bigint").alias("readings"))


def hot_devices(decoded: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Devices sending at least ``min_share`` of all messages that carry a device id."""
    # One row per device, staged: the total and the filter then read it instead of decoding twice.
    per_device = stage(
        decoded.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(F.count(F.lit(1)).alias("messages")),
        "device-counts",
    )
    total = per_device.agg(F.sum("messages")).first()[0] or 0
    return (
        per_device.withColumn("share", F.col("messages") / F.lit(float(total) if total else None))
        .where(F.col("share") >= min_share)
    )


def message_throughput(messages: DataFrame) -> DataFrame:
    return messages.groupBy("topic", "partition", truncate_to("msg_ts", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("bytes"),
    )


def late_event_report(decoded: DataFrame) -> DataFrame:
    # a timestamp may be any 64-bit integer, so the difference needs more digits
    lateness = floor_seconds("msg_ts").cast("decimal(20,0)") - F.col("timestamp").cast("decimal(20,0)")
    return (
        decoded.where(is_complete())
        .select(utc_day("msg_ts").alias("day"), lateness.alias("lateness"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("lateness") > 600).alias("late_10m"),
            F.count_if(F.col("lateness") > 86400).alias("late_1d"),
            F.count_if(F.col("lateness") < 0).alias("ahead"),
            F.max("lateness").try_cast("bigint").alias("max_lateness"),
        )
    )


def repeated_event_ids(decoded: DataFrame) -> DataFrame:
    """Event ids delivered more than once: deliveries, first/last broker time, distinct payloads.

    ``decoded`` keeps the raw ``value``. Deliveries are pre-aggregated per payload, identified by
    its SHA-256 digest, so the shuffle carries 64 bytes per message instead of the payload."""
    per_payload = (
        decoded.where(F.col("event_id").isNotNull())
        .select("event_id", "msg_ts", F.sha2(F.col("value"), 256).alias("_digest"))
        .groupBy("event_id", "_digest")
        .agg(F.count(F.lit(1)).alias("n"), F.min("msg_ts").alias("first"), F.max("msg_ts").alias("last"))
    )
    return (
        per_payload.groupBy("event_id")
        .agg(
            F.sum("n").cast("bigint").alias("deliveries"),
            F.min("first").alias("first_msg_ts"),
            F.max("last").alias("last_msg_ts"),
            F.count(F.lit(1)).alias("distinct_payloads"),
        )
        .where(F.col("deliveries") > 1)
    )


def silent_devices(valid: DataFrame, as_of: dt.datetime, window_hours: int = 24) -> DataFrame:
    """Devices with valid readings before the last day but none during it."""
    et = event_time("timestamp")
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr(f"INTERVAL {int(window_hours)} HOURS")
    return (
        valid.select("device_id", et.alias("et"))
        .groupBy("device_id")
        .agg(
            F.max(F.when(F.col("et") < start, F.col("et"))).alias("last_seen"),
            F.count_if((F.col("et") >= start) & (F.col("et") < end)).alias("_recent"),
        )
        .where(F.col("last_seen").isNotNull() & (F.col("_recent") == 0))
        .select("device_id", "last_seen")
    )


def reading_sessions(valid: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions per device: a new session starts after a gap longer than ``gap_seconds``.

    Readings are first summed up per device and block of ``gap_seconds``: no session can end inside
    a block. Only the blocks are put in order, by scans that spread a busy device over many tasks.
    """
    block = F.expr(f"timestamp DIV {int(gap_seconds)}")
    blocks = valid.groupBy("device_id", block.alias("_block"), (F.col("timestamp") < 0).alias("_early")).agg(
        F.min("timestamp").alias("_s"), F.max("timestamp").alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    scan = OrderedGroups(blocks.select("device_id", "_s", "_e", "_n"), ["device_id"], ["_s"]).lag("_e", "_prev")
    scan.df = scan.df.withColumn("_start", F.when(F.col("_prev").isNull() | ((F.col("_s") - F.col("_prev")) > gap_seconds), F.col("_s")))
    scan.running("_start", "max", "_session")
    return (
        scan.result()
        .groupBy("device_id", "_session")
        .agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("readings"))
        .select("device_id", event_time("_s").alias("session_start"), event_time("_e").alias("session_end"), "readings")
    )


def anomaly_episodes(valid: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Runs of consecutive anomalous readings per device in event-time order (ties by message
    position): start and end time, readings and peak value of each run.

    Consecutive anomalies share the running count of normal readings before them, so the run key
    is a skew-safe running sum; no device is gathered in one task.
    """
    rows = valid.select("device_id", "timestamp", "partition", "offset", "reading_value").withColumn(
        "_normal", F.when(F.col("reading_value") > threshold, 0).otherwise(1)
    )
    scan = OrderedGroups(rows, ["device_id"], ["timestamp", "partition", "offset"]).running("_normal", "sum", "_run")
    return (
        scan.result()
        .where(F.col("_normal") == 0)
        .groupBy("device_id", "_run")
        .agg(
            F.min("timestamp").alias("_s"), F.max("timestamp").alias("_e"),
            F.count(F.lit(1)).alias("readings"), F.max("reading_value").alias("peak_reading"),
        )
        .select("device_id", event_time("_s").alias("episode_start"), event_time("_e").alias("episode_end"), "readings", "peak_reading")
    )


def quarantine_by_rule_day(quarantined: DataFrame) -> DataFrame:
    """Quarantined readings per failed rule and UTC broker day."""
    return quarantined.groupBy("failed_rule", utc_day("msg_ts").alias("day")).agg(F.count(F.lit(1)).alias("readings"))
