"""Time-series reads: trailing time range and pivot of points into field columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trailing_range(points: DataFrame, as_of: dt.datetime, hours: int = 24, measurement: str | None = None) -> DataFrame:
    """Points with ``as_of - hours <= time < as_of``; the date bounds prune whole partitions."""
    end = as_of.astimezone(dt.timezone.utc) if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    start = end - dt.timedelta(hours=hours)
    cond = (F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end))
    if "date" in points.columns:
        cond = cond & (F.col("date") >= F.lit(start.date())) & (F.col("date") <= F.lit(end.date()))
    if measurement is not None:
        cond = cond & (F.col("measurement") == measurement)
    return points.where(cond)


def pivot_points(points: DataFrame, fields: list[str]) -> DataFrame:
    """One row per (measurement, device, time) with one column per field; a point written
    again replaces the earlier one (greatest broker time, then position)."""
    last = F.max_by("value", F.struct("msg_ts", "partition", "offset"))
    return points.groupBy("measurement", "device_id", "time").pivot("field", fields).agg(last)
