"""Recommendations, forecasts, unusual orders and anomaly risk on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tidewell.operators.anomaly_risk import DAY_FEATURES, device_days
from tidewell.operators.demand import demand_forecast
from tidewell.operators.unusual_orders import unusual_orders
from tidewell.plans.training import run_risk_training
from tidewell.session import run_dir


def test_forecast_of_steady_and_single_sales(spark):
    day = dt.date
    steady = [(1, day(2020 + m // 12, m % 12 + 1, 3), 10.0) for m in range(25)]
    odd = [(2, day(2020, 5, 1), None), (2, day(2020, 6, 1), float("nan")), (2, day(2020, 6, 1), float("inf")), (None, day(2020, 7, 1), 5.0), (3, day(2022, 1, 9), 4.0), (4, None, 4.0)]
    sales = spark.createDataFrame(steady + odd, "item long, date date, units double")
    found = {(r["item"], r["month"]): (r["forecast"], r["alpha"]) for r in demand_forecast(sales, sales).collect()}
    months = [day(2022, m, 1) for m in (1, 2, 3)]
    assert found == {(1, m): (pytest.approx(10.0), 0.1) for m in months} | {(2, m): (0.0, 0.1) for m in months}


def test_forecast_needs_a_complete_month(spark):
    sales = spark.createDataFrame([(1, dt.date(2020, 5, 1), 3.0)], "item long, date date, units double")
    assert demand_forecast(sales, sales).count() == 0
    assert demand_forecast(sales.limit(0), sales.limit(0)).columns == ["item", "month", "forecast", "alpha"]


def test_unusual_orders_need_five_earlier_ones(spark):
    def order(number, at, amount, customer=1):
        return (number, customer, amount, f"2026-01-01 {at}")

    rows = [order(n, f"0{n}:00:00", 100.1) for n in range(1, 6)]
    same_time = [order(6, "06:00:00", 100.1), order(7, "06:00:00", 100.12), order(8, "06:00:00", 900.0)]
    others = [order(9, "07:00:00", 5000.0, customer=2), order(10, "07:30:00", None), (11, 1, 7000.0, "yesterday"), order(8, "05:00:00", 950.0)]
    typed = spark.createDataFrame(rows + same_time + others + rows, "order_id long, customer_id long, amount double, order_date string")
    found = {r["order_id"]: (r["earlier_orders"], r["usual_amount"], r["deviation"]) for r in unusual_orders(typed).collect()}
    assert found == {7: (5, pytest.approx(100.1), 0.0), 8: (5, pytest.approx(100.1), 0.0)}


def made_up_days(spark):
    """Readings of 40 invented devices over 12 days."""
    rng = random.Random(1)
    rows = [
        (device, day * 86400 + rng.randrange(86400), min(100.0, max(0.0, rng.gauss(40 + device % 4 * 10, 12))))
        for device in range(1, 41) for day in range(12) if rng.random() < 0.8 for _ in range(rng.randint(1, 5))
    ]
    return device_days(spark.createDataFrame(rows, "device_id long, timestamp long, reading_value double"), dt.date(1970, 1, 11))


def test_risk_is_the_minimum_of_the_penalised_loss(spark):
    days = made_up_days(spark)
    rows = days.where("target IS NOT NULL").select(*DAY_FEATURES, "target").toPandas().to_numpy(float)
    x, y = rows[:, :-1], rows[:, -1]
    x = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)])
    penalty = np.diag([0, 0.01, 0.01, 0.01, 0.01])
    b = np.zeros(5)
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + penalty, x.T @ (p - y) / len(x) + penalty @ b)
    p = 1 / (1 + np.exp(-x @ b))
    out = run_dir(spark, "risk-test")
    run = run_risk_training(days, out).first()
    assert run["log_loss"] == pytest.approx(-np.mean(np.log(np.where(y == 1, p, 1 - p))), rel=1e-6)
    assert run["train_rows"] == len(y) and json.loads(run["parameters"])["penalty"] == 0.01
    assert spark.read.parquet(f"{out}/device_anomaly_risk/runs").count() == 1


def test_risk_is_learnt_in_a_session_that_has_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    assert run_risk_training(made_up_days(spark), run_dir(spark, "risk-observed")).count() == 1


def test_days_after_the_last_one_are_ignored(spark):
    days = made_up_days(spark)
    assert days.where("day > '1970-01-11' OR day = '1970-01-11' AND target IS NOT NULL").count() == 0


def test_risk_needs_both_outcomes(spark):
    days = made_up_days(spark)
    for rows in (days.limit(0), days.where("target = 1")):
        with pytest.raises(ValueError, match="can't learn"):
            run_risk_training(rows, run_dir(spark, "risk-test"))
