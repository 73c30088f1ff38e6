"""History of the customer dimension: versions from its change log, and the version that held
when an order was placed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.operators.ordered import OrderedGroups

HISTORY_COLUMNS = ["customer_id", "customer_name", "city", "valid_from", "valid_to"]


def customer_history(changes: DataFrame) -> DataFrame:
    """One row per version of a customer with the time span in which it held.

    Changes delivered twice count once, and of changes at the same time the one with the greatest
    ``change_id`` stands. A change that alters neither name nor city continues the version, and a
    removal ends it. ``valid_to`` is null while a version is open.

    Changes are scanned from the newest back, so each knows the next one; the nearest later change
    to other values is where its version ends, and changes with the same end are one version.
    """
    values = F.when(~F.col("deleted"), F.struct("customer_name", "city"))
    at_once = changes.groupBy("customer_id", "changed_ts").agg(
        F.max_by(F.struct(values.alias("values")), F.col("change_id")).alias("state")
    )
    scan = OrderedGroups(at_once.withColumn("_at", F.struct("changed_ts", "state")), ["customer_id"], [F.col("changed_ts").desc()])
    scan.lag("_at", "_next")
    ends = F.when(~F.col("_next.state").eqNullSafe(F.col("state")), F.col("_next.changed_ts"))
    spans = scan.running(ends, "min", "valid_to").result()
    return (
        spans.where(F.col("state.values").isNotNull())
        .groupBy("customer_id", F.col("state.values").alias("_v"), "valid_to")
        .agg(F.min("changed_ts").alias("valid_from"))
        .select("customer_id", "_v.customer_name", "_v.city", "valid_from", "valid_to")
    )


def order_time(text: Column) -> Column:
    """UTC time of ``yyyy-MM-dd HH:mm:ss`` with a space or a T between; null for any other text."""
    proper = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(proper, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def orders_at_version(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the customer version that held at its time, nulls where none did.

    Versions and orders of a customer are merged into one sequence in time order and the newest
    version so far is carried forward, so no order is paired with all versions of its customer.
    """
    version = F.struct("valid_from", "valid_to", "customer_name", "city")
    starts = history.select("customer_id", F.col("valid_from").alias("_t"), F.lit(0).alias("_kind"), version.alias("_v"), F.lit(None).cast("bigint").alias("order_id"))
    placed = orders.select(
        "customer_id", order_time(F.col("order_date")).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(starts.schema["_v"].dataType).alias("_v"), "order_id",
    )
    scan = OrderedGroups(starts.unionByName(placed), ["customer_id"], ["_t", "_kind", "order_id"])
    seen = scan.running("_v", "last", "_cur").result().where("_kind = 1")
    holds = F.col("_cur.valid_to").isNull() | (F.col("_t") < F.col("_cur.valid_to"))
    return seen.withColumn("_cur", F.when(F.col("customer_id").isNotNull() & holds, F.col("_cur"))).select(
        "order_id", "customer_id", F.col("_t").alias("order_time"), "_cur.customer_name", "_cur.city", "_cur.valid_from"
    )
