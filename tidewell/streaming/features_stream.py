"""Streaming device features: a running halving average and running maximum per device,
upserted into a versioned feature table.

The feature table itself is the state. Each micro-batch folds its readings (arrival order
``msg_ts, partition, offset``) into the previous version and writes version ``batch_id``;
replaying a batch rewrites that version from the same predecessor, so restarts neither lose
nor double-apply readings. The fold is a weighted sum (see ``operators.features``), so a hot device
is never gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.functions.numeric import present
from tidewell.operators.features import folded_readings, halved, infinity_flags, with_infinities
from tidewell.operators.ordered import OrderedGroups
from tidewell.operators.sensor import decode_messages
from tidewell.sinks.versioned import latest_version, version_path, write_version
from tidewell.streaming.runner import batch_sink

ARRIVAL_ORDER = ["msg_ts", "partition", "offset"]
FEATURE_SCHEMA = "device_id bigint, avg_reading double, max_reading double, timestamp bigint"


def fold_batch(batch: DataFrame, previous: DataFrame | None) -> tuple[DataFrame, OrderedGroups]:
    """New feature rows of the devices seen in ``batch``, continuing from ``previous`` (and the
    ordered scan whose staged copy can be released once the rows are written).

    A device's previous average is halved once for each of its readings in the batch.
    """
    spark = batch.sparkSession
    rows = batch.select("device_id", "reading_value", F.coalesce("timestamp", F.lit(0)).alias("_ts"), *ARRIVAL_ORDER)
    scan = OrderedGroups(rows, ["device_id"], ARRIVAL_ORDER)
    prev = (previous if previous is not None else spark.createDataFrame([], FEATURE_SCHEMA)).select(
        "device_id", F.col("avg_reading").alias("_pavg"), F.col("max_reading").alias("_pmax")
    )
    ranked = scan.rank("_from_end", from_end=True).result()
    stats = ranked.groupBy("device_id").agg(
        F.max("reading_value").alias("_bmax"),
        F.max_by("_ts", -F.col("_from_end")).alias("timestamp"),
        F.count(F.lit(1)).alias("_n"),
        *infinity_flags(),
        folded_readings().alias("_folded"),
    )
    joined = stats.join(prev, "device_id", "left")
    pavg = F.col("_pavg")
    prev_finite = pavg.isNotNull() & ~F.isnan(pavg) & (F.abs(pavg) < F.lit(float("inf")))
    folded = F.col("_folded") + F.when(prev_finite, halved(pavg, F.col("_n"))).otherwise(F.lit(0.0))
    pos = F.col("_pos_inf") | F.coalesce(pavg == F.lit(float("inf")), F.lit(False))
    neg = F.col("_neg_inf") | F.coalesce(pavg == F.lit(float("-inf")), F.lit(False))
    avg = F.when(pavg.isNotNull() & F.isnan(pavg), F.lit(float("nan"))).otherwise(with_infinities(folded, pos, neg))
    updates = joined.select(
        "device_id",
        avg.alias("avg_reading"),
        F.greatest(F.lit(0.0), F.col("_bmax"), F.col("_pmax")).alias("max_reading"),
        F.col("timestamp").cast("bigint"),
    )
    return updates, scan


def apply_batch(table_root: str):
    """Fold a batch into the next version of the feature table."""

    def _apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = latest_version(spark, table_root, below=batch_id)
        previous = spark.read.schema(FEATURE_SCHEMA).parquet(version_path(table_root, before)) if before is not None else None
        updates, scan = fold_batch(batch, previous)
        merged = updates if previous is None else previous.join(updates.select("device_id"), "device_id", "left_anti").unionByName(updates)
        write_version(merged, table_root, batch_id)
        scan.release()

    return _apply


def start_feature_stream(source: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    decoded = decode_messages(source)
    usable = decoded.where(F.col("device_id").isNotNull() & present(F.col("reading_value")))
    return batch_sink(usable, apply_batch(table_root), checkpoint, trigger)
