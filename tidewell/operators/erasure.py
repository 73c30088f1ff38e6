"""Erasing customers: who was removed for good, and rows without what identifies them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.casting import integer_from_text


def removed_for_good(changes: DataFrame) -> DataFrame:
    """``(customer_id, removed_ts, change_rows)`` of customers whose last change is a removal. All rows
    count, copies of a change too."""
    last = F.max_by(F.struct("deleted", "changed_ts"), F.struct("changed_ts", "change_id"))
    per_customer = changes.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(last.alias("last"), F.count("*").alias("change_rows"))
    return per_customer.where("last.deleted").select("customer_id", F.col("last.changed_ts").alias("removed_ts"), "change_rows")


def without_values(rows: DataFrame, erased: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with nulls in ``columns`` where ``customer_id``, text or number, is an erased customer."""
    marks = erased.select(F.col("customer_id").alias("_erased"))
    matched = rows.join(marks, integer_from_text(F.col("customer_id").cast("string")) == F.col("_erased"), "left")
    return matched.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns])


def erasure_report(erased: DataFrame, orders: DataFrame) -> DataFrame:
    """Each erased customer with its rows in the change log and in the order extract."""
    rows = orders.groupBy(integer_from_text("customer_id").alias("customer_id")).agg(F.count("*").alias("order_rows"))
    return erased.join(rows, "customer_id", "left").select(
        "customer_id", "removed_ts", "change_rows", F.coalesce("order_rows", F.lit(0)).cast("bigint").alias("order_rows")
    )
