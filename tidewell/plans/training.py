"""The device regression job and its named queries."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import anomaly_risk as risk
from tidewell.operators import regression as ops
from tidewell.operators.quality import require_non_empty
from tidewell.plans.features import current
from tidewell.plans.sensor import valid
from tidewell.session import run_dir
from tidewell.sinks import fs
from tidewell.sinks.staging import stage
from tidewell.sources.tables import read_table


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.training_rows(current(spark, data_dir), read_table(spark, data_dir, "device_labels"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.assign_split(training_set(spark, data_dir)).select("device_id", "split")


def _fit(spark: SparkSession, data_dir: str):
    rows = ops.assign_split(training_set(spark, data_dir))
    train = rows.where(F.col("split") == "train").drop("split")
    test = rows.where(F.col("split") == "test").drop("split")
    return train, test, ops.fit_linear(train)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    _train, test, model = _fit(spark, data_dir)
    return ops.predict_linear(model, test)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, model = _fit(spark, data_dir)
    return ops.regression_metrics(model, train, ops.predict_linear(model, test))


def run_training(spark: SparkSession, rows: DataFrame, runs_dir: str, experiment: str = "device_regression") -> DataFrame:
    """Split, fit, score and record a run: parameters and metrics appended to the run table,
    the fitted model saved beside it. Fails, recording nothing, on an empty training set."""
    require_non_empty(rows, "training_set")
    split = ops.assign_split(rows)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = ops.fit_linear(train)
    metrics = ops.regression_metrics(model, train, ops.predict_linear(model, test)).first()
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    model_path = f"{runs_dir}/{experiment}/models/{run_id}"
    model.write().overwrite().save(model_path)
    run = spark.createDataFrame(
        [(experiment, run_id, "LinearRegression", metrics["mse"], metrics["r2"], metrics["train_rows"], metrics["test_rows"], model_path)],
        "experiment string, run_id string, model_type string, mse double, r2_score double, train_rows bigint, test_rows bigint, model_path string",
    )
    run.write.mode("append").parquet(f"{runs_dir}/{experiment}/runs")
    fs.write_text(spark, f"{runs_dir}/{experiment}/params/{run_id}.json", json.dumps({"model_type": "LinearRegression"}))
    return run.select("model_type", "mse", "r2_score", "train_rows", "test_rows")


def train_device_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_training(spark, training_set(spark, data_dir), run_dir(spark, "training"))


def device_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on every labelled device, save the model, and score the devices without a label with
    the saved one."""
    rows = training_set(spark, data_dir)
    require_non_empty(rows, "training_set")
    path = f"{run_dir(spark, 'scoring')}/model"
    ops.fit_linear(rows).write().save(path)
    return ops.score_unlabelled(LinearRegressionModel.load(path), current(spark, data_dir), read_table(spark, data_dir, "device_labels"))


def run_risk_training(days: DataFrame, runs_dir: str, *, penalty: float = 0.01) -> DataFrame:
    """Fit the risk of an anomaly on the next day and record the run: parameters, training rows and log
    loss appended to the run table, the model saved beside it. Returns the recorded run.

    Fails, recording nothing, without training rows or if all of them have the same outcome.
    """
    spark = days.sparkSession
    known = days.where(F.col("target").isNotNull())
    rows, hits = known.agg(F.count("*"), F.sum("target")).first()
    if not rows or hits in (0, rows):
        raise ValueError(f"can't learn the risk of anomalies: {int(hits or 0)} of {rows} training rows are followed by one")
    scales = risk.feature_scales(known)
    train = risk.scaled(known, scales)
    model = risk.fit_risk(train, penalty)
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    model_path = f"{runs_dir}/device_anomaly_risk/models/{run_id}"
    model.write().save(model_path)
    # The saved model scores: a fitted one holds its session, which can't go to the executors once it has observed metrics.
    chance = vector_to_array("probability")[F.col("target").cast("int")]
    log_loss = LogisticRegressionModel.load(model_path).transform(train).agg(F.avg(-F.log(chance))).first()[0]
    parameters = json.dumps({"model_type": "LogisticRegression", "penalty": penalty, "scales": scales})
    run = spark.createDataFrame([(run_id, parameters, rows, log_loss, model_path)], "run_id string, parameters string, train_rows bigint, log_loss double, model_path string")
    run.write.mode("append").parquet(f"{runs_dir}/device_anomaly_risk/runs")
    return run


def device_anomaly_risk(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 3, 30)) -> DataFrame:
    """The risk of an anomaly tomorrow for every device that reported on ``as_of``, by the saved model."""
    days = stage(risk.device_days(valid(spark, data_dir), as_of), "device-days")
    run = run_risk_training(days, run_dir(spark, "risk")).first()
    today = risk.scaled(days.where(F.col("day") == F.lit(as_of)), json.loads(run["parameters"])["scales"])
    scored = LogisticRegressionModel.load(run["model_path"]).transform(today)
    return scored.select("device_id", "readings", vector_to_array("probability")[1].alias("risk"))


# Reference SQL (DuckDB), used by the tests.

TRAINING_SET_SQL = """
WITH f AS (
  SELECT device_id, CAST(r.a AS DOUBLE) AS avg_reading, CAST(r.m AS DOUBLE) AS max_reading FROM (
    SELECT device_id, arg_max(struct_pack(a := avg_reading, m := max_reading), ("timestamp", created_ts)) AS r
    FROM feature_rows GROUP BY device_id
  ) AS x
)
SELECT l.device_id, f.avg_reading, f.max_reading, l.label
FROM device_labels l JOIN f ON f.device_id = l.device_id
WHERE l.label IS NOT NULL AND NOT isnan(l.label) AND f.avg_reading IS NOT NULL AND NOT isnan(f.avg_reading)
  AND f.max_reading IS NOT NULL AND NOT isnan(f.max_reading)
"""

# Least squares through the covariances of the two predictors.
DEVICE_MODEL_SCORING_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
s AS (
  SELECT avg(label) AS my, avg(avg_reading) AS m1, avg(max_reading) AS m2, var_pop(avg_reading) AS v1, var_pop(max_reading) AS v2,
         covar_pop(avg_reading, max_reading) AS c12, covar_pop(avg_reading, label) AS c1, covar_pop(max_reading, label) AS c2
  FROM t
), b AS (
  SELECT *, (c1 * v2 - c2 * c12) / (v1 * v2 - c12 * c12) AS b1, (c2 * v1 - c1 * c12) / (v1 * v2 - c12 * c12) AS b2 FROM s
), f AS (
  SELECT device_id, CAST(r.a AS DOUBLE) AS avg_reading, CAST(r.m AS DOUBLE) AS max_reading FROM (
    SELECT device_id, arg_max(struct_pack(a := avg_reading, m := max_reading), ("timestamp", created_ts)) AS r
    FROM feature_rows GROUP BY device_id
  ) AS x
)
SELECT f.device_id, avg_reading, max_reading, my + b1 * (avg_reading - m1) + b2 * (max_reading - m2) AS prediction
FROM f, b
WHERE avg_reading IS NOT NULL AND NOT isnan(avg_reading) AND max_reading IS NOT NULL AND NOT isnan(max_reading)
  AND device_id NOT IN (SELECT device_id FROM device_labels WHERE label IS NOT NULL AND NOT isnan(label) AND device_id IS NOT NULL)
"""
