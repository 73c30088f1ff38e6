"""Operators of the orders batch: typed casts, cleaning, totals and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.casting import date_prefix, decimal_from_text, integer_from_text

ORDER_TEXT_COLUMNS = ["order_id", "customer_id", "amount", "order_date"]
# Money is summed exactly as decimals, then reported as double.
MONEY_SUM_TYPE = "decimal(38,10)"


def cast_order_columns(extract: DataFrame) -> DataFrame:
    """Text extract -> order_id bigint, customer_id bigint, amount double, order_date text.

    Bad text becomes null; nothing fails. Repeated rows are kept.
    """
    return extract.select(
        integer_from_text("order_id").alias("order_id"),
        integer_from_text("customer_id").alias("customer_id"),
        decimal_from_text("amount").alias("amount"),
        F.col("order_date").cast("string").alias("order_date"),
    )


def dedup_by_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key, every column taken from one input row.

    The survivor is the smallest row by its own values, so the result does not depend on the
    partitioning. ``min(struct)`` aggregates partially on each executor, so a key repeated many
    times never gathers in one task.
    """
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(*columns)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])
    )


def clean_orders(typed: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Dedup order ids, fill a missing amount with 0.0, stamp the run time (fixed per run)."""
    deduped = dedup_by_key(typed, "order_id", ["customer_id", "amount", "order_date"])
    return deduped.fillna({"amount": 0.0}).withColumn(
        "processed_timestamp", F.lit(run_ts).cast("timestamp")
    )


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum; where amounts or their sum are too large for it, a sum of doubles."""
    col = F.col(c) if isinstance(c, str) else c
    exact = col.try_cast(MONEY_SUM_TYPE)
    fits = F.count(col) == F.count(exact)
    return F.coalesce(F.when(fits, F.try_sum(exact).cast("double")), F.sum(col))


def customer_totals(clean: DataFrame) -> DataFrame:
    """Total spent and order count per customer (null customer ids form one group)."""
    return clean.groupBy("customer_id").agg(
        money_sum("amount").alias("total_spent"), F.count(F.lit(1)).alias("order_count")
    )


def daily_order_revenue(clean: DataFrame) -> DataFrame:
    return (
        clean.withColumn("order_day", date_prefix("order_date"))
        .groupBy("order_day")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("revenue"))
    )


def customer_spend_summary(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Totals with the customer's name and join date; customers missing from the dimension keep
    null attributes."""
    dim = customers.select("customer_id", "customer_name", "join_date")
    return (
        totals.where(F.col("customer_id").isNotNull())
        .join(dim, "customer_id", "left")
        .select("customer_id", "customer_name", "join_date", "total_spent", "order_count")
    )


def orphan_orders(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders naming a customer id the dimension does not have."""
    return (
        clean.where(F.col("customer_id").isNotNull())
        .join(customers.select("customer_id"), "customer_id", "left_anti")
        .select("order_id", "customer_id")
    )


def amount_quantiles_by_month(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Order count and approximate p50/p90/p99 of amounts per order month (GK sketch per group,
    merged across executors)."""
    month = F.trunc(date_prefix("order_date"), "month").alias("order_month")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.groupBy(month)
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "order_month", "orders",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def order_count_audit(typed: DataFrame) -> DataFrame:
    """Row counts of the extract: all rows, rows without id, distinct ids, repeats, null amounts."""
    per_id = typed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("amount").isNull()).alias("null_amounts")
    )
    return per_id.agg(
        F.sum("rows").alias("extracted_rows"),
        F.sum(F.when(F.col("order_id").isNull(), F.col("rows")).otherwise(0)).alias("null_order_id_rows"),
        F.count("order_id").alias("distinct_orders"),
        F.sum("null_amounts").alias("null_amount_rows"),
    ).select(
        F.coalesce("extracted_rows", F.lit(0)).cast("bigint").alias("extracted_rows"),
        F.coalesce("null_order_id_rows", F.lit(0)).cast("bigint").alias("null_order_id_rows"),
        F.col("distinct_orders").cast("bigint").alias("distinct_orders"),
        (F.coalesce("extracted_rows", F.lit(0)) - F.coalesce("null_order_id_rows", F.lit(0)) - F.col("distinct_orders"))
        .cast("bigint").alias("repeated_rows"),
        F.coalesce("null_amount_rows", F.lit(0)).cast("bigint").alias("null_amount_rows"),
    )


def duplicate_order_ids(typed: DataFrame) -> DataFrame:
    """Order ids on more than one row, with rows and distinct versions (nulls equal)."""
    versions = (
        typed.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "customer_id", "amount", "order_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("order_id")
        .agg(F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("row_count") > 1)
    )


def conform_warehouse(clean: DataFrame) -> DataFrame:
    """The warehouse shape: four columns, amount as decimal(10,2) rounded half-up. An amount that
    does not fit stops the job."""
    fitted = F.round("amount", 2).try_cast("decimal(10,2)")
    too_large = F.raise_error(F.concat(F.lit("amount does not fit the warehouse: "), F.col("amount").cast("string")))
    return clean.select(
        "order_id", "customer_id",
        F.when(F.col("amount").isNotNull() & fitted.isNull(), too_large.cast("decimal(10,2)")).otherwise(fitted).alias("amount"),
        "processed_timestamp",
    )


def bi_extract(warehouse: DataFrame) -> DataFrame:
    """Typed rows for dashboards: 64-bit ids, double amount, processing time."""
    return warehouse.select(
        F.col("order_id").cast("bigint"), F.col("customer_id").cast("bigint"),
        F.col("amount").cast("double"), F.col("processed_timestamp").cast("timestamp"),
    )
