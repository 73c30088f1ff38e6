"""Device regression: training rows, a reproducible split, least-squares fit, scoring, metrics."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.numeric import present

PREDICTORS = ["avg_reading", "max_reading"]
SPLIT_SEED = 42
TEST_PERCENT = 20


def tidy_feature_columns(features: DataFrame, prefix: str = "", drop: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Drop bookkeeping columns of a feature view and strip a view-name prefix from the rest."""
    kept = [c for c in features.columns if c not in drop]
    return features.select(*[F.col(c).alias(c[len(prefix):] if prefix and c.startswith(prefix) else c) for c in kept])


def training_rows(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Current features with the label; rows with a missing label or predictor are dropped.
    Predictors are exactly ``PREDICTORS``; the device id only identifies the row."""
    tidy = tidy_feature_columns(features)
    rows = labels.select("device_id", "label").join(tidy.select("device_id", *PREDICTORS), "device_id", "left")
    keep = present(F.col("label"))
    for c in PREDICTORS:
        keep = keep & present(F.col(c))
    return rows.where(keep).select("device_id", *PREDICTORS, "label")


def assign_split(rows: DataFrame, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    """'train' or 'test' from a seeded hash of the device id alone: the same across runs,
    partitionings and table sizes."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("device_id")), F.lit(100))
    return rows.withColumn("split", F.when(bucket < test_percent, "test").otherwise("train"))


def fit_linear(train: DataFrame) -> LinearRegressionModel:
    """Ordinary least squares with intercept and no penalty (normal equations, aggregated on
    the executors; only the 3x3 system reaches the driver)."""
    assembled = VectorAssembler(inputCols=PREDICTORS, outputCol="features").transform(train)
    lr = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False)
    return lr.fit(assembled)


def _prediction(model: LinearRegressionModel) -> Column:
    """The fitted coefficients as a plain expression."""
    b0 = float(model.intercept)
    b1, b2 = (float(v) for v in model.coefficients)
    return F.lit(b0) + F.lit(b1) * F.col("avg_reading") + F.lit(b2) * F.col("max_reading")


def predict_linear(model: LinearRegressionModel, rows: DataFrame) -> DataFrame:
    """label and prediction per row."""
    return rows.select("device_id", "label", _prediction(model).alias("prediction"))


def score_unlabelled(model: LinearRegressionModel, features: DataFrame, labels: DataFrame) -> DataFrame:
    """A predicted label for each device that has both predictors but no label."""
    labelled = labels.where(present(F.col("label"))).select("device_id")
    return (
        features.where(present(F.col("avg_reading")) & present(F.col("max_reading")))
        .join(labelled, "device_id", "left_anti")
        .select("device_id", *PREDICTORS, _prediction(model).alias("prediction"))
    )


def regression_metrics(model: LinearRegressionModel, train: DataFrame, scored: DataFrame) -> DataFrame:
    """Coefficients, row counts, held-out MSE and R^2 in one aggregation of the scored rows. R^2 is
    null where the labels do not vary."""
    b0 = float(model.intercept)
    b1, b2 = (float(v) for v in model.coefficients)
    train_rows = train.count()
    err = F.col("label") - F.col("prediction")
    agg = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        F.lit(b0).alias("intercept"), F.lit(b1).alias("coef_avg"), F.lit(b2).alias("coef_max"),
        F.lit(train_rows).cast("bigint").alias("train_rows"), F.col("test_rows").cast("bigint"),
        "mse", (F.lit(1.0) - F.try_divide("_sse", "_sst")).alias("r2"),
    )
