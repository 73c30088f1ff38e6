"""Pairs of devices whose anomalies fall into the same hours."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.session import ship_package
from tidewell.sinks.staging import stage

# Devices are compared in blocks of about this many on either side, by tables of so many devices and hours.
BLOCK_DEVICES = 8_192
TABLE_SIDE = 1_024


def failing_together(anomalies: DataFrame, *, least_shared: int = 3, least_percent: int = 10) -> DataFrame:
    """Pairs with at least ``least_shared`` common anomaly hours that are ``least_percent`` % of the hours of either.

    In a large fleet most pairs have an anomaly hour in common, so looking for partners by hour would find each
    pair many times. Instead devices are dealt to blocks, and for two blocks the common hours of
    all pairs are counted at once, as the product of two tables of devices and hours. Devices with too few
    hours are left out.
    """
    spark = anomalies.sparkSession
    ship_package(spark)
    hour = F.floor(F.col("timestamp") / 3600).alias("hour")
    hours = anomalies.select("device_id", hour).distinct()
    sets = stage(hours.groupBy("device_id").agg(F.collect_list("hour").alias("hours")).where(F.size("hours") >= least_shared), "anomaly-hours")
    blocks = max(math.ceil(sets.count() / BLOCK_DEVICES), math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism)))
    dealt = (
        sets.withColumn("block", F.pmod(F.xxhash64("device_id"), F.lit(blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
        .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("other")
    )
    return dealt.groupBy("i", "j").applyInArrow(
        lambda rows: _pairs(rows, least_shared, least_percent), "device_a long, device_b long, shared_hours long, similarity double"
    )


def _pairs(rows: pa.Table, least_shared: int, least_percent: int) -> pa.Table:
    """The pairs between the two blocks of a group, or within its only one."""
    device, block = rows["device_id"].to_numpy(), rows["block"].to_numpy()
    lists = rows["hours"].combine_chunks()
    size = lists.value_lengths().to_numpy(zero_copy_only=False).astype("int64")
    row = np.repeat(np.arange(len(device)), size)
    hours, hour = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    within = rows["i"][0] == rows["j"][0]
    left = np.flatnonzero(block == rows["i"][0].as_py())
    right = np.flatnonzero(block == rows["j"][0].as_py())

    def table(devices: np.ndarray, begin: int) -> np.ndarray:
        """1 where a device has an anomaly in an hour, for TABLE_SIDE hours."""
        place = np.full(len(device), -1)
        place[devices] = np.arange(len(devices))
        here = (place[row] >= 0) & (hour >= begin) & (hour < begin + TABLE_SIDE)
        found = np.zeros((len(devices), min(TABLE_SIDE, len(hours) - begin)), "float32")
        found[place[row[here]], hour[here] - begin] = 1
        return found

    found = [(np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0))]
    for at in range(0, len(left), TABLE_SIDE):
        some = left[at : at + TABLE_SIDE]
        shared = np.zeros((len(some), len(right)), "float32")
        for begin in range(0, len(hours), TABLE_SIDE):
            shared += table(some, begin) @ table(right, begin).T
        a, b = np.nonzero(shared >= least_shared)
        common = shared[a, b].astype("int64")
        a, b = some[a], right[b]
        either = size[a] + size[b] - common
        good = (100 * common >= least_percent * either) & ((device[a] < device[b]) if within else True)
        a, b, common, either = a[good], b[good], common[good], either[good]
        found.append((np.minimum(device[a], device[b]), np.maximum(device[a], device[b]), common, common / either))
    return pa.table([np.concatenate(c) for c in zip(*found)], names=["device_a", "device_b", "shared_hours", "similarity"])
