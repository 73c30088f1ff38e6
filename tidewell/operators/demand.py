"""Demand forecasts: exponential smoothing of seasonally adjusted monthly units."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.sinks.staging import stage

SMOOTHING = [i / 10 for i in range(1, 10)]


def _month(number: int) -> dt.date:
    return dt.date(number // 12, number % 12 + 1, 1)


def _seasons(totals: dict[int, float], first: int, end: int) -> list[float]:
    """Mean units of January, February ... relative to the mean month; 1 where that is 0 or unknown."""
    usual = sum(totals.values()) / (end - first)
    seasons = []
    for of_year in range(12):
        months = [m for m in range(first, end) if m % 12 == of_year]
        mean = sum(totals.get(m, 0.0) for m in months) / len(months) if months else 0.0
        seasons.append(mean / usual if mean and usual else 1.0)
    return seasons


def _smoothed(values: Column, alpha: float) -> Column:
    """Squared error of the one-step forecasts of ``values``, ``alpha`` and the last level."""
    start = F.struct(F.lit(0.0).alias("error"), F.lit(alpha).alias("alpha"), values[0].alias("level"))

    def step(state: Column, value: Column) -> Column:
        miss = value - state["level"]
        return F.struct((state["error"] + miss * miss).alias("error"), state["alpha"].alias("alpha"), (state["level"] + state["alpha"] * miss).alias("level"))

    return F.aggregate(values, start, step)


def demand_forecast(sales: DataFrame, order_dates: DataFrame, *, months_ahead: int = 3) -> DataFrame:
    """``(item, month, forecast, alpha)`` for the months after the last complete one.

    ``sales`` has ``(item, date, units)``; rows without an item or date are left out, and units that are null
    or not finite count as 0. ``order_dates`` has the column ``date`` and says which months the history
    spans: from its earliest month to the one before its latest. Without a complete month there are no rows.

    Each item has its own smoothing constant, the one whose one-step forecasts would have missed least.
    Sales are summed up by month first, so an item is one short array whatever its sales.
    """
    spark = sales.sparkSession
    number = F.year("date") * 12 + F.month("date") - 1
    first, end = order_dates.agg(F.min(number), F.max(number)).first()
    if first is None or first == end:
        return spark.createDataFrame([], sales.select("item").schema.add("month", "date").add("forecast", "double").add("alpha", "double"))
    units = F.col("units").cast("double")
    finite = F.when(F.abs(units) < float("inf"), units).otherwise(0.0)
    monthly = stage(
        sales.where(F.col("item").isNotNull()).groupBy("item", number.alias("m")).agg(F.sum(finite).alias("units")).where(F.col("m").between(first, end - 1)),
        "monthly-units",
    )
    seasons = _seasons(dict(monthly.groupBy("m").agg(F.sum("units")).collect()), first, end)
    season = F.array(*[F.lit(s) for s in seasons])

    series = monthly.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("m", (F.col("units") / season[F.col("m") % 12]).alias("value")))).alias("sold"))
    sold = F.col("sold")

    def after_gap(month: Column, i: Column) -> Column:
        before = F.when(i == 0, first - 1).otherwise(F.get(sold, i - 1)["m"])
        return F.concat(F.array_repeat(F.lit(0.0), month["m"] - before - 1), F.array(month["value"]))

    rest = F.array_repeat(F.lit(0.0), F.lit(end - 1) - F.element_at(sold, -1)["m"])
    values = series.select("item", F.concat(F.flatten(F.transform(sold, after_gap)), rest).alias("values"))
    best = values.select("item", F.array_min(F.array(*[_smoothed(F.col("values"), a) for a in SMOOTHING])).alias("best"))
    ahead = F.array(*[F.struct(F.lit(_month(m)).alias("month"), F.lit(seasons[m % 12]).alias("season")) for m in range(end, end + months_ahead)])
    return best.select("item", "best", F.explode(ahead).alias("next")).select(
        "item", "next.month", (F.col("best.level") * F.col("next.season")).alias("forecast"), "best.alpha"
    )
