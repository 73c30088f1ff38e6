"""Storage hand-off streams: readings as documents and as time-series points.

Both keep messages with a device id and a reading (zero and NaN readings kept); a missing event
time becomes the run time ``now_s``. Documents carry the store's own id (the message position)
and drop ``event_id``; points are ``(measurement, device tag as text, field, value, time)``,
stored partitioned by UTC date so time-range reads prune whole days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions.time import event_day, event_time
from tidewell.operators.sensor import decode_messages, has_device_and_reading
from tidewell.streaming.runner import file_sink

MEASUREMENT = "sensor_readings"
DOCUMENT_SCHEMA = "_id string, device_id bigint, reading_value double, timestamp bigint"


def to_documents(decoded: DataFrame, now_s: int) -> DataFrame:
    return decoded.where(has_device_and_reading()).select(
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("_id"),
        "device_id", "reading_value",
        F.coalesce("timestamp", F.lit(int(now_s))).cast("bigint").alias("timestamp"),
    )


def to_points(decoded: DataFrame, now_s: int, measurement: str = MEASUREMENT) -> DataFrame:
    """One point per kept message; ``msg_ts`` is kept to resolve repeated points (last write wins)."""
    seconds = F.coalesce("timestamp", F.lit(int(now_s)))
    t = event_time(seconds)
    return decoded.where(has_device_and_reading()).select(
        "partition", "offset",
        F.lit(measurement).alias("measurement"),
        F.col("device_id").cast("string").alias("device_id"),
        F.lit("reading_value").alias("field"),
        F.col("reading_value").alias("value"),
        t.alias("time"),
        "msg_ts",
        event_day(seconds).alias("date"),
    )


def start_document_stream(source: DataFrame, store_dir: str, checkpoint: str, now_s: int, trigger: dict | None = None) -> StreamingQuery:
    return file_sink(to_documents(decode_messages(source), now_s), store_dir, checkpoint, trigger, fmt="json")


def start_point_stream(source: DataFrame, store_dir: str, checkpoint: str, now_s: int, trigger: dict | None = None) -> StreamingQuery:
    return file_sink(to_points(decode_messages(source), now_s), store_dir, checkpoint, trigger, partition_by=["date"])
