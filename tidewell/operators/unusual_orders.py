"""Orders whose amount is far above what their customer had spent per order before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.customers import order_time
from tidewell.operators.orders import dedup_by_key


def unusual_orders(typed: DataFrame, *, least_earlier: int = 5, deviations: float = 3.0, least_gap: float = 0.01) -> DataFrame:
    """Orders at least ``least_gap`` above mean plus ``deviations`` standard deviations of the
    customer's earlier amounts, for customers with ``least_earlier`` earlier orders or more.

    Rows without an id, customer, amount or proper time are left out, and of several versions of an
    order the one with the smallest amount counts. Orders at the same time don't count for each other.

    A customer's orders are summed up by the hour. Only these sums are put in order over the whole
    history; single orders are compared within their hour, so a busy customer is spread over many tasks.
    Amounts are taken relative to the customer's first one, which keeps the sums of squares accurate.
    """
    columns = ["amount", "order_time", "customer_id"]
    timed = typed.withColumn("order_time", order_time(F.col("order_date"))).dropna(subset=["order_id", *columns])
    orders = dedup_by_key(timed, "order_id", columns).withColumn("_at", F.unix_micros("order_time"))
    first = orders.groupBy("customer_id").agg(F.min(F.struct("_at", "amount"))["amount"].alias("_first"))
    gap = F.col("amount") - F.col("_first")
    orders = orders.join(first, "customer_id").select("*", F.expr("_at DIV 3600000000").alias("_hour"), gap.alias("_d"), (gap * gap).alias("_dd"))

    hours = orders.groupBy("customer_id", "_hour").agg(F.count("*").alias("_n"), F.sum("_d").alias("_s"), F.sum("_dd").alias("_ss"))
    past = Window.partitionBy("customer_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("customer_id", "_hour", *[F.sum(c).over(past).alias(f"{c}_past") for c in ("_n", "_s", "_ss")])

    same_hour = Window.partitionBy("customer_id", "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    seen = orders.select(
        "*", F.count("*").over(same_hour).alias("_n"), F.sum("_d").over(same_hour).alias("_s"), F.sum("_dd").over(same_hour).alias("_ss")
    ).join(hours, ["customer_id", "_hour"])
    n, s, ss = (F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_past", F.lit(0)) for c in ("_n", "_s", "_ss"))
    compared = seen.withColumn("earlier_orders", n).where(F.col("earlier_orders") >= least_earlier).select(
        "order_id", "customer_id", "order_time", "amount", "earlier_orders",
        (F.col("_first") + s / n).alias("usual_amount"),
        F.sqrt(F.greatest(ss / n - (s / n) * (s / n), F.lit(0.0))).alias("deviation"),
    )
    above = F.col("amount") - F.col("usual_amount") - F.lit(deviations) * F.col("deviation")
    return compared.where(~F.isnan(above) & (F.round(above, 9) >= least_gap))
