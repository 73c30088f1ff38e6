"""Stateful streams: hourly per-device statistics, hourly data quality and first-delivery deduplication.

Each micro-batch writes a delta folder named by the batch id, and a replay overwrites its own.
The statistics are counts, sums, minima and maxima that merge in any order, so they need no state
and no watermark: a reading counts however late or early its event time is. Deduplication is a
streaming aggregation whose deltas hold the changed rows, the newest of which stands. Every
``COMPACT_EVERY`` batches the deltas so far are merged into a snapshot, so readers never scan an
unbounded number of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions.time import event_time, truncate_to
from tidewell.operators.sensor import ANOMALY_THRESHOLD, READING_COLUMNS, decode_messages, is_complete, is_valid
from tidewell.sinks import fs
from tidewell.streaming.runner import batch_sink

COMPACT_EVERY = 20


def delta_writer(root: str, merged: Callable[[SparkSession, int], DataFrame], compact_every: int = COMPACT_EVERY):
    """A function of (batch, batch id) that writes a delta, and every so often a snapshot: ``merged(spark, batch id)``."""

    def _write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{root}/deltas/batch_id={batch_id}"
        )
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            merged(batch.sparkSession, batch_id).write.mode("overwrite").parquet(f"{root}/compacted/upto={batch_id}")

    return _write


def _newest_snapshot(spark: SparkSession, root: str, upto: int | None) -> int | None:
    best = None
    for name in fs.list_names(spark, f"{root}/compacted"):
        if name.startswith("upto=") and fs.exists(spark, f"{root}/compacted/{name}/_SUCCESS"):
            value = int(name[len("upto="):])
            if (upto is None or value <= upto) and (best is None or value > best):
                best = value
    return best


def written(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """The rows of the newest compacted snapshot and of later deltas."""
    base = _newest_snapshot(spark, root, upto)
    deltas = spark.read.parquet(f"{root}/deltas")
    if base is not None:
        deltas = deltas.where(F.col("batch_id") > base)
    if upto is not None:
        deltas = deltas.where(F.col("batch_id") <= upto)
    rows = deltas.drop("batch_id")
    if base is not None:
        rows = spark.read.parquet(f"{root}/compacted/upto={base}").unionByName(rows)
    return rows


def latest_per_key(spark: SparkSession, root: str, keys: list[str], upto: int | None = None, keep_batch: bool = False) -> DataFrame:
    """Newest row per key (by batch id)."""
    rows = written(spark, root, upto)
    cols = [c for c in rows.columns if c not in keys and c != "_batch"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols, "_batch"), F.col("_batch")).alias("_r"))
    return newest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols + (["_batch"] if keep_batch else [])])


def start_hourly_stats(source: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    valid = decode_messages(source).where(is_valid()).select("device_id", "reading_value", event_time("timestamp").alias("event_time"))
    out = out_dir.rstrip("/")
    write = delta_writer(out, lambda spark, upto: _merged_hours(spark, out, upto).withColumn("_batch", F.lit(upto).cast("bigint")))

    def _write(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy("device_id", F.window("event_time", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("readings"), F.sum("reading_value").alias("total"),
            F.min("reading_value").alias("min_reading"), F.max("reading_value").alias("max_reading"),
        )
        write(hours.select("device_id", F.col("w.start").alias("window_start"), "readings", "total", "min_reading", "max_reading"), batch_id)

    return batch_sink(valid, _write, f"{out}/_checkpoints/hourly", trigger)


def _merged_hours(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    return written(spark, root, upto).groupBy("device_id", "window_start").agg(
        F.sum("readings").alias("readings"), F.sum("total").alias("total"),
        F.min("min_reading").alias("min_reading"), F.max("max_reading").alias("max_reading"),
    )


def hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics per device and hour over everything that the stream has written."""
    return _merged_hours(spark, root).select(
        "device_id", "window_start", "readings", (F.col("total") / F.col("readings")).alias("avg_reading"), "min_reading", "max_reading"
    )


def start_quality_monitor(source: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Message counts per broker hour and event id; incomplete messages have none."""
    valid = is_valid()
    checked = decode_messages(source).select(
        truncate_to("msg_ts", 3600).alias("hour"), F.when(is_complete(), F.col("event_id")).alias("event_id"),
        valid.alias("valid"), (valid & (F.col("reading_value") > ANOMALY_THRESHOLD)).alias("anomaly"),
    )
    out = out_dir.rstrip("/")
    write = delta_writer(out, lambda spark, upto: _merged_events(spark, out, upto).withColumn("_batch", F.lit(upto).cast("bigint")))

    def _write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hour", "event_id").agg(
            F.count(F.lit(1)).alias("messages"), F.count_if("valid").alias("valid"), F.count_if("anomaly").alias("anomalies")
        )
        write(counts, batch_id)

    return batch_sink(checked, _write, f"{out}/_checkpoints/quality", trigger)


def _merged_events(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    return written(spark, root, upto).groupBy("hour", "event_id").agg(
        *[F.sum(c).alias(c) for c in ("messages", "valid", "anomalies")]
    )


def hourly_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per broker hour: messages, and how many are incomplete, invalid, valid, anomalous or repeated.

    An event id's first message lies in the earliest of its hours; all its others are repeats.
    """
    events = _merged_events(spark, root)
    hours = events.groupBy("hour").agg(
        F.sum("messages").alias("messages"), F.sum(F.when(F.col("event_id").isNull(), F.col("messages")).otherwise(0)).alias("incomplete"),
        F.sum("valid").alias("valid"), F.sum("anomalies").alias("anomalies"),
    )
    firsts = (
        events.where("event_id IS NOT NULL").groupBy("event_id").agg(F.min("hour").alias("hour"))
        .groupBy("hour").agg(F.count(F.lit(1)).alias("firsts"))
    )
    complete = F.col("messages") - F.col("incomplete")
    return hours.join(firsts, "hour", "left").select(
        "hour", "messages", "incomplete", (complete - F.col("valid")).alias("invalid"), "valid", "anomalies",
        (complete - F.coalesce("firsts", F.lit(0))).alias("repeated"),
    )


def start_event_dedup(source: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Per event id keep the first delivery by (msg_ts, partition, offset), even when a later
    micro-batch holds an earlier delivery; the answer does not depend on batch boundaries."""
    complete = decode_messages(source).where(is_complete())
    first = complete.groupBy("event_id").agg(
        F.min_by(F.struct(*[c for c in READING_COLUMNS if c != "event_id"]), F.struct("msg_ts", "partition", "offset")).alias("_r")
    ).select("event_id", "_r.*")
    out = out_dir.rstrip("/")
    writer = delta_writer(out, lambda spark, upto: latest_per_key(spark, out, ["event_id"], upto, keep_batch=True))
    return batch_sink(first, writer, f"{out}/_checkpoints/dedup", trigger, output_mode="update")
