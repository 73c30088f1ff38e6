"""The customer history job and the named queries of the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import customers as ops
from tidewell.plans.orders import CLEAN_ORDERS_SQL, cleaned_orders
from tidewell.session import run_dir
from tidewell.sinks.staging import stage
from tidewell.sinks.versioned import read_latest, upsert_version
from tidewell.sources.tables import read_table


def refresh_history(spark: SparkSession, changes: DataFrame, table: str) -> DataFrame:
    """Bring the history table up to date with the change log and return it.

    The table gets a new version only if its rows change, so a second run leaves it as it is.
    """
    history = stage(ops.customer_history(changes), "customer-history")
    before = read_latest(spark, table)
    if before is None or _content(before) != _content(history):
        upsert_version(spark, table, lambda _previous, new: new, history)
    return read_latest(spark, table)


def _content(rows: DataFrame) -> tuple:
    """Row count and a sum of row hashes, the same for equal rows in any order."""
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*ops.HISTORY_COLUMNS).cast("decimal(38,0)"))).first())


def customer_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_history(spark, read_table(spark, data_dir, "customer_changes"), f"{run_dir(spark, 'customer_history')}/table")


def orders_at_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders with the name and city that the customer had when it placed them."""
    return ops.orders_at_version(cleaned_orders(spark, data_dir), customer_dimension_history(spark, data_dir))


# Reference SQL (DuckDB), used by the tests.

CUSTOMER_DIMENSION_HISTORY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, changed_ts ORDER BY change_id DESC) AS r FROM customer_changes
), steps AS (
  SELECT *, lag(deleted) OVER w AS was_deleted, lag(customer_name) OVER w AS old_name, lag(city) OVER w AS old_city
  FROM ranked WHERE r = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY changed_ts)
), bounds AS (
  SELECT *, lead(changed_ts) OVER (PARTITION BY customer_id ORDER BY changed_ts) AS valid_to FROM steps
  WHERE deleted OR coalesce(was_deleted, true) OR old_name IS DISTINCT FROM customer_name OR old_city IS DISTINCT FROM city
)
SELECT customer_id, customer_name, city, changed_ts AS valid_from, valid_to FROM bounds WHERE NOT deleted
"""

ORDERS_AT_CUSTOMER_VERSION_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL}), history AS ({CUSTOMER_DIMENSION_HISTORY_SQL}),
timed AS (
  SELECT order_id, customer_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(replace(order_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_time
  FROM clean
)
SELECT o.order_id, o.customer_id, o.order_time, h.customer_name, h.city, h.valid_from
FROM timed o LEFT JOIN history h
  ON h.customer_id = o.customer_id AND h.valid_from <= o.order_time AND (h.valid_to IS NULL OR o.order_time < h.valid_to)
"""
