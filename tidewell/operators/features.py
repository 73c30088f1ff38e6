"""Per-device feature operators: the current feature view, upserts, lookups, point-in-time
attachment, audits and the halving-average features computed from readings.

The halving average folds readings in order: ``avg = (avg + x) / 2`` from 0. The reading k places
from the end so weighs 2^-k, and the average is the weighted sum of all readings: a plain
aggregate, however many readings a device has. Infinite readings are exact by presence: one sign
keeps the average at that infinity for good, both signs make it NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.operators.ordered import OrderedGroups

FEATURE_COLUMNS = ["device_id", "avg_reading", "max_reading", "timestamp"]


def current_features(feature_rows: DataFrame) -> DataFrame:
    """Newest version per device: greatest ``timestamp``, then greatest ``created_ts``. Values
    are returned as stored (a newer null hides an older value), widened to double."""
    version = F.struct("timestamp", "created_ts")
    values = F.struct(F.col("avg_reading").cast("double").alias("a"), F.col("max_reading").cast("double").alias("m"), "timestamp")
    return feature_rows.groupBy("device_id").agg(F.max_by(values, version).alias("_v")).select(
        "device_id", F.col("_v.a").alias("avg_reading"), F.col("_v.m").alias("max_reading"), F.col("_v.timestamp").alias("timestamp")
    )


def upsert_features(current: DataFrame | None, updates: DataFrame, version_cols: list[str]) -> DataFrame:
    """Merge new feature rows into a feature view: per device the row with the greatest version
    wins (partial aggregation, no per-device gathering)."""
    merged = updates if current is None else current.unionByName(updates, allowMissingColumns=True)
    keep = [c for c in merged.columns if c != "device_id"]
    order = F.struct(*version_cols)
    return merged.groupBy("device_id").agg(F.max_by(F.struct(*keep), order).alias("_r")).select(
        "device_id", *[F.col(f"_r.{c}").alias(c) for c in keep]
    )


def lookup_features(entities: DataFrame, features: DataFrame) -> DataFrame:
    """One row per requested device; unknown devices get nulls."""
    return entities.select("device_id").join(features, "device_id", "left").select(*FEATURE_COLUMNS)


def point_in_time_features(readings: DataFrame, feature_rows: DataFrame) -> DataFrame:
    """Attach to each reading the feature version current at its event time: the version with the
    greatest ``timestamp`` <= the reading's, then the greatest ``created_ts``.

    Readings and versions of a device are merged into one time-ordered sequence (versions first
    at equal times) and the last version seen is carried forward by a skew-safe ordered scan, so
    no reading is paired with every version of its device.
    """
    versions = feature_rows.select(
        "device_id", F.col("timestamp").alias("_t"), F.lit(0).alias("_kind"), "created_ts",
        F.struct(
            F.col("timestamp").alias("feature_timestamp"),
            F.col("avg_reading").cast("double").alias("avg_reading"),
            F.col("max_reading").cast("double").alias("max_reading"),
        ).alias("_f"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
    )
    reads = readings.select(
        "device_id", F.col("timestamp").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp").alias("created_ts"),
        F.lit(None).cast("struct<feature_timestamp:bigint,avg_reading:double,max_reading:double>").alias("_f"),
        "partition", "offset",
    )
    merged = versions.unionByName(reads)
    scan = OrderedGroups(
        merged, ["device_id"],
        ["_t", "_kind", "created_ts", F.col("_f.avg_reading"), F.col("_f.max_reading"), "partition", "offset"],
    )
    seen = scan.running("_f", "last", "_cur").result().where(F.col("_kind") == 1)
    return seen.select(
        "partition", "offset", "device_id", F.col("_t").alias("timestamp"),
        F.col("_cur.feature_timestamp").alias("feature_timestamp"),
        F.col("_cur.avg_reading").alias("avg_reading"),
        F.col("_cur.max_reading").alias("max_reading"),
    )


def stale_devices(current: DataFrame, valid: DataFrame, max_age_seconds: int = 3600) -> DataFrame:
    last = valid.groupBy("device_id").agg(F.max("timestamp").alias("last_reading"))
    return (
        current.select("device_id", F.col("timestamp").alias("feature_timestamp"))
        .join(last, "device_id")
        .withColumn("staleness", F.col("last_reading") - F.col("feature_timestamp"))
        .where(F.col("staleness") > max_age_seconds)
        .select("device_id", "feature_timestamp", "last_reading", "staleness")
    )


def feature_version_audit(feature_rows: DataFrame) -> DataFrame:
    """Per device: versions, exact repeats, timestamp ties, late arrivals and null values."""
    cols = ["device_id", "avg_reading", "max_reading", "timestamp", "created_ts"]
    per_row = feature_rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_ts = per_row.groupBy("device_id", "timestamp").agg(F.min("created_ts").alias("_min_created"))
    # Smallest created_ts among versions with a strictly greater timestamp: a running minimum in
    # descending timestamp order, shifted by one.
    scan = OrderedGroups(per_ts, ["device_id"], [F.col("timestamp").desc()], stage_input=False)
    scan.running("_min_created", "min", "_run_min")
    newer = scan.lag("_run_min", "_newer_min").result().select("device_id", "timestamp", "_newer_min")
    rows = per_row.join(newer, ["device_id", "timestamp"], "left")
    return rows.groupBy("device_id").agg(
        F.sum("_n").cast("bigint").alias("versions"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        (F.count(F.lit(1)) - F.count_distinct("timestamp")).cast("bigint").alias("tied_timestamps"),
        F.count_if(F.col("created_ts") > F.col("_newer_min")).alias("out_of_order"),
        F.sum(F.when(F.col("avg_reading").isNull() | F.col("max_reading").isNull(), F.col("_n")).otherwise(0))
        .cast("bigint").alias("null_values"),
    )


def halved(value: Column, times: Column) -> Column:
    """``value / 2^times``; in two steps, as 2^-times alone may be too small for a double."""
    half = F.floor(times / 2)
    return value * F.pow(F.lit(2.0), -half) * F.pow(F.lit(2.0), half - times)


def folded_readings(from_end: str = "_from_end", column: str = "reading_value") -> Column:
    """Aggregate: the halving average of a group's finite readings, from 0."""
    x = F.col(column)
    finite = ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.sum(F.when(finite, halved(x, F.col(from_end)))), F.lit(0.0))


def infinity_flags(column: str = "reading_value") -> list[Column]:
    c = F.col(column)
    return [
        F.max(c == F.lit(float("inf"))).alias("_pos_inf"),
        F.max(c == F.lit(float("-inf"))).alias("_neg_inf"),
    ]


def with_infinities(folded: Column, pos_inf: Column, neg_inf: Column) -> Column:
    """The fold's value once infinite readings are accounted for."""
    return (
        F.when(pos_inf & neg_inf, F.lit(float("nan")))
        .when(pos_inf, F.lit(float("inf")))
        .when(neg_inf, F.lit(float("-inf")))
        .otherwise(folded)
    )


def device_features(readings: DataFrame, order_cols: list[Column | str], timestamp_col: Column) -> DataFrame:
    """Halving average, running maximum floored at 0, last timestamp and count per device, with
    readings folded in ``order_cols`` order (a total order within a device).

    Every reading enters; all of it is partial aggregates over the ranked readings.
    """
    base = readings.withColumn("_ts", timestamp_col)
    ranked = OrderedGroups(base, ["device_id"], order_cols).rank("_from_end", from_end=True).result()
    stats = ranked.groupBy("device_id").agg(
        folded_readings().alias("_folded"),
        F.greatest(F.max("reading_value"), F.lit(0.0)).alias("max_reading"),
        F.max_by("_ts", -F.col("_from_end")).alias("timestamp"),
        F.count(F.lit(1)).alias("readings"),
        *infinity_flags(),
    )
    return stats.select(
        "device_id", with_infinities(F.col("_folded"), F.col("_pos_inf"), F.col("_neg_inf")).alias("avg_reading"),
        "max_reading", "timestamp", "readings",
    )
