"""Operators of the sensor message log: decoding, completeness, validation, quarantine and
anomalies, plus payload profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.payload import READING_FIELDS, decode_reading, is_null_or_empty, object_keys, repair_reading
from tidewell.operators.quality import SENSOR, first_failed_rule

ANOMALY_THRESHOLD = 70.0
POSITION = ["partition", "offset"]
READING_COLUMNS = POSITION + READING_FIELDS
ROW_RULES = SENSOR.rules[1:]
MALFORMED_REASONS = [
    "null_or_empty", "unparsable", "missing_event_id", "missing_timestamp",
    "missing_device_id", "missing_reading_value", "complete",
]


def decode_messages(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """One row per message: its position, the four typed reading fields and the broker time
    (and the raw payload with ``keep_value``)."""
    r = decode_reading(F.col("value"))
    return messages.select(
        "partition", "offset",
        *[r[f].alias(f) for f in READING_FIELDS],
        "msg_ts",
        *(["value"] if keep_value else []),
    )


def is_complete() -> Column:
    """All four fields present (NaN is a value here)."""
    return reduce_and([F.col(f).isNotNull() for f in READING_FIELDS])


def is_valid() -> Column:
    """Complete, timestamp >= 1, device_id >= 1 and reading in [0, 100], not NaN."""
    rv = F.col("reading_value")
    return (
        is_complete()
        & (F.col("timestamp") >= 1)
        & (F.col("device_id") >= 1)
        & ~F.isnan(rv)
        & (rv >= 0.0)
        & (rv <= 100.0)
    )


def reduce_and(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def has_device_and_reading() -> Column:
    """The looser filter of the storage consumers: device and reading present (0 and NaN kept)."""
    return F.col("device_id").isNotNull() & F.col("reading_value").isNotNull()


def valid_readings(decoded: DataFrame) -> DataFrame:
    return decoded.where(is_valid())


def anomalies(valid: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Readings strictly above the threshold (70.0 is normal, 70.01 is an anomaly)."""
    return valid.where(F.col("reading_value") > threshold)


def quarantine(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete readings that fail the sensor suite, with the first rule they fail (plus the
    ``keep`` columns of ``decoded``)."""
    complete = decoded.where(is_complete())
    return (
        complete.withColumn("failed_rule", first_failed_rule(complete, ROW_RULES))
        .where(F.col("failed_rule").isNotNull())
        .select(*READING_COLUMNS, "failed_rule", *keep)
    )


def repaired_dead_letters(messages: DataFrame) -> DataFrame:
    """Incomplete messages with their fields as far as they can be repaired, the payload as sent,
    and the first rule that a reading made complete fails."""
    dead = decode_messages(messages, keep_value=True).where(~is_complete()).select(*POSITION, "msg_ts", "value")
    repaired = dead.withColumn("_r", repair_reading(F.col("value"))).select(*POSITION, "_r.*", "msg_ts", "value")
    return repaired.withColumn("failed_rule", F.when(is_complete(), first_failed_rule(repaired, ROW_RULES)))


def malformed_reason(messages: DataFrame) -> DataFrame:
    """Each message with the first reason it cannot become a complete reading."""
    decoded = messages.select("value", decode_reading(F.col("value")).alias("r"))
    reason = (
        F.when(is_null_or_empty(F.col("value")), "null_or_empty")
        .when(object_keys(F.col("value")).isNull(), "unparsable")
        .when(F.col("r.event_id").isNull(), "missing_event_id")
        .when(F.col("r.timestamp").isNull(), "missing_timestamp")
        .when(F.col("r.device_id").isNull(), "missing_device_id")
        .when(F.col("r.reading_value").isNull(), "missing_reading_value")
        .otherwise("complete")
    )
    return decoded.select(reason.alias("reason"))


def malformed_message_counts(messages: DataFrame) -> DataFrame:
    """Message count per reason, every reason present; one aggregation, no join."""
    reasons = malformed_reason(messages)
    counts = reasons.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in MALFORMED_REASONS])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(f"`{r}`").alias("messages")) for r in MALFORMED_REASONS]))
    )


def payload_key_sets(messages: DataFrame) -> DataFrame:
    """Messages per set of top-level JSON keys (sorted by code point, no repeats)."""
    keys = F.array_sort(F.array_distinct(object_keys(F.col("value"))))
    return messages.select(keys.alias("keys")).groupBy("keys").agg(F.count(F.lit(1)).alias("messages"))
