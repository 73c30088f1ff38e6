"""How likely a device is to show an anomaly tomorrow, learnt from all its past days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.time import event_day
from tidewell.operators.sensor import ANOMALY_THRESHOLD

DAY_FEATURES = ["readings", "avg_reading", "max_reading", "anomaly_share"]


def device_days(valid: DataFrame, as_of: dt.date) -> DataFrame:
    """Features of each device and UTC day up to ``as_of``. ``target`` says whether the next day has an
    anomaly (1.0 or 0.0); it is null if the device has no valid reading then."""
    hot = F.count_if(F.col("reading_value") > ANOMALY_THRESHOLD)
    days = (
        valid.withColumn("day", event_day("timestamp")).where(F.col("day") <= F.lit(as_of)).groupBy("device_id", "day")
        .agg(
            F.count("*").alias("readings"), F.avg("reading_value").alias("avg_reading"),
            F.max("reading_value").alias("max_reading"), (hot / F.count("*")).alias("anomaly_share"),
        )
    )
    # One row a day by now, so a device's window is as short as the calendar.
    following = Window.partitionBy("device_id").orderBy("day")
    after = F.lead(F.struct("day", "anomaly_share")).over(following)
    return days.withColumn("_next", after).select(
        "device_id", "day", *DAY_FEATURES,
        F.when(F.col("_next.day") == F.date_add("day", 1), (F.col("_next.anomaly_share") > 0).cast("double")).alias("target"),
    )


def feature_scales(rows: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature."""
    found = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in DAY_FEATURES for f in (F.avg, F.stddev_pop)]).first()
    return {c: (found[2 * i], found[2 * i + 1]) for i, c in enumerate(DAY_FEATURES)}


def scaled(rows: DataFrame, scales: dict[str, tuple[float, float]]) -> DataFrame:
    """Adds ``features``, each with mean 0 and deviation 1; a constant feature is 0."""
    columns = {f"_{c}": (F.col(c) - mean) / deviation if deviation else F.lit(0.0) for c, (mean, deviation) in scales.items()}
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(rows.withColumns(columns)).drop(*columns)


def fit_risk(rows: DataFrame, penalty: float) -> LogisticRegressionModel:
    """Logistic regression of ``target`` that minimises mean log loss plus half the penalty times the sum
    of squared coefficients. The limits on steps and change let it reach the minimum."""
    return LogisticRegression(
        labelCol="target", regParam=penalty, elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-12
    ).fit(rows)
