"""Reports that compare or check the results of several jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import sensor as ops
from tidewell.operators.features import device_features
from tidewell.plans import features, orders, sensor, streams
from tidewell.sinks.staging import stage

RULE_COLUMNS = ["dataset", "rule", "success", "element_count", "unexpected_count", "missing_count"]


def promised_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules that orders and readings promise but no gate checks: unique ids, no missing values.

    Copies of an id all count as unexpected, the first included; nulls break only not-null rules.
    """
    typed = orders.typed_orders(spark, data_dir)
    complete = sensor.decoded(spark, data_dir).where(ops.is_complete())
    missing = typed.agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in ("customer_id", "amount")]
    ).select("n", F.expr("stack(2, 'customer_id_not_null', customer_id, 'amount_not_null', amount) AS (rule, missing)"))
    return (
        _unique(typed, "orders", "order_id")
        .unionByName(missing.select(*_row(F.lit("orders"), F.col("rule"), F.col("n"), F.col("missing"), F.col("missing"))))
        .unionByName(_unique(complete, "sensor", "event_id"))
    )


def _row(dataset: Column, rule: Column, n: Column, unexpected: Column, missing: Column) -> list[Column]:
    counts = [F.coalesce(c, F.lit(0)).cast("bigint") for c in (n, unexpected, missing)]
    return [c.alias(name) for c, name in zip([dataset, rule, counts[1] == 0, *counts], RULE_COLUMNS, strict=True)]


def _unique(df: DataFrame, dataset: str, column: str) -> DataFrame:
    of_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    null = F.col(column).isNull()
    counts = of_value.agg(
        F.sum("n").alias("n"), F.sum(F.when(~null & (F.col("n") > 1), F.col("n"))).alias("repeated"), F.sum(F.when(null, F.col("n"))).alias("missing")
    )
    return counts.select(*_row(F.lit(dataset), F.lit(f"{column}_unique"), F.col("n"), F.col("repeated"), F.col("missing")))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's streamed features beside the event-time backfill, with their differences.

    The stream also folds readings that are not valid, so ``order_diff`` compares the backfill with
    the same valid readings in arrival order: what is left is the effect of late arrival alone.
    """
    streamed = streams.device_feature_stream(spark, data_dir).alias("s")
    ordered_by = dict.fromkeys([*features.EVENT_ORDER, *features.ARRIVAL_ORDER])
    readings = stage(sensor.valid(spark, data_dir).select("device_id", "reading_value", *ordered_by), "valid-readings")
    backfill = device_features(readings, features.EVENT_ORDER, F.col("timestamp")).alias("b")
    arrival = device_features(readings, features.ARRIVAL_ORDER, F.col("timestamp")).alias("a")
    seconds = F.col("s.timestamp").cast("decimal(20,0)") - F.col("b.timestamp").cast("decimal(20,0)")
    return (
        streamed.join(backfill, F.col("s.device_id") == F.col("b.device_id"), "left")
        .join(arrival, F.col("s.device_id") == F.col("a.device_id"), "left")
        .select(
            "s.device_id", F.col("s.avg_reading").alias("stream_avg"), F.col("b.avg_reading").alias("backfill_avg"),
            _difference("s.avg_reading", "b.avg_reading", 1e-6).alias("avg_diff"),
            _difference("a.avg_reading", "b.avg_reading", 1e-6).alias("order_diff"),
            F.col("s.max_reading").alias("stream_max"), F.col("b.max_reading").alias("backfill_max"),
            _difference("s.max_reading", "b.max_reading").alias("max_diff"),
            F.abs(seconds).try_cast("bigint").alias("timestamp_diff"),
        )
    )


def _difference(a: str, b: str, least: float = 0.0) -> Column:
    """Absolute difference; 0 where the values are equal (infinite ones too) or closer than ``least``."""
    gap = F.abs(F.col(a) - F.col(b))
    return F.when((F.col(a) == F.col(b)) | (gap < least), F.lit(0.0)).otherwise(gap)


PROMISED_RULES_REPORT_SQL = f"""
WITH o AS ({orders.TYPED_ORDERS_SQL}),
s AS (SELECT event_id FROM ({sensor.DECODE_SENSOR_MESSAGES_SQL})
      WHERE event_id IS NOT NULL AND timestamp IS NOT NULL AND device_id IS NOT NULL AND reading_value IS NOT NULL),
r AS (
  SELECT 'orders' AS dataset, 'order_id_unique' AS rule, (SELECT count(*) FROM o) AS element_count,
    (SELECT count(*) FROM o WHERE order_id IN (SELECT order_id FROM o GROUP BY order_id HAVING count(*) > 1)) AS unexpected_count,
    (SELECT count(*) FROM o WHERE order_id IS NULL) AS missing_count
  UNION ALL SELECT 'orders', 'customer_id_not_null', count(*), count(*) - count(customer_id), count(*) - count(customer_id) FROM o
  UNION ALL SELECT 'orders', 'amount_not_null', count(*), count(*) - count(amount), count(*) - count(amount) FROM o
  UNION ALL SELECT 'sensor', 'event_id_unique', (SELECT count(*) FROM s),
    (SELECT count(*) FROM s WHERE event_id IN (SELECT event_id FROM s GROUP BY event_id HAVING count(*) > 1)), 0)
SELECT dataset, rule, unexpected_count = 0 AS success, element_count, unexpected_count, missing_count FROM r
"""
