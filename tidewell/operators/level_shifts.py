"""Lasting shifts of a device's level: the best cut of its hourly means into segments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.session import ship_package


def level_shifts(valid: DataFrame) -> DataFrame:
    """Per device, the start of every segment but the first, with the mean level before and after it.

    Of all cuts of a device's hourly means into neighbouring segments, the best has the least sum of
    squared distances from the segments' means and a penalty for every shift, three times the noise of
    successive hours times the logarithm of their number. Readings are averaged before they are gathered, so
    a device brings at most one row for each hour of the history, however much it sends.
    """
    ship_package(valid.sparkSession)
    hours = valid.groupBy("device_id", F.floor(F.col("timestamp") / 3600).alias("hour")).agg(F.avg("reading_value").alias("level"))
    return hours.groupBy("device_id").applyInArrow(_shifts, "device_id long, shift_start long, level_before double, level_after double")


def _shifts(device: pa.Table) -> pa.Table:
    device = device.sort_by("hour")
    levels = device["level"].to_numpy()
    cuts = best_cuts(levels)
    bounds = [0, *cuts, len(levels)]
    means = np.array([levels[a:b].mean() for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    starts = device["hour"].to_numpy()[cuts] * 3600
    return pa.table(
        {"device_id": device["device_id"].slice(0, len(cuts)), "shift_start": pa.array(starts, pa.int64()), "level_before": means[:-1], "level_after": means[1:]}
    )


def best_cuts(levels: np.ndarray) -> np.ndarray:
    """Where the segments after the first begin, for the least total; the fewest segments if several are best.

    The best cut of the first t hours ends with a segment that begins at some s, after the best cut of
    the first s. A start that is already worse at t without the penalty can't be best later and is dropped.
    """
    n = len(levels)
    noise = np.mean(np.diff(levels) ** 2) / 2 if n > 1 else 0.0
    if noise == 0:
        return np.zeros(0, np.int64)
    penalty = 3 * noise * np.log(n)
    centred = levels - levels.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    total, segments, begins = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    total[0] = -penalty
    starts = np.zeros(1, np.int64)
    for t in range(1, n + 1):
        without = total[starts] + squares[t] - squares[starts] - (sums[t] - sums[starts]) ** 2 / (t - starts)
        least = without.min()
        equal = np.flatnonzero(without <= least + 1e-12 * squares[-1])
        best = equal[segments[starts[equal]].argmin()]
        total[t], segments[t], begins[t] = without[best] + penalty, segments[starts[best]] + 1, starts[best]
        starts = np.append(starts[without <= total[t]], t)
    cuts, t = [], begins[n]
    while t:
        cuts.append(t)
        t = begins[t]
    return np.array(cuts[::-1], np.int64)
