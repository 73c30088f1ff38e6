"""Named queries of the orders domain, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import orders as ops
from tidewell.operators import unusual_orders as unusual
from tidewell.operators.quality import (
    ORDERS_EXTRACT, ORDERS_RAW, ORDERS_TYPED, ValidationError, suites_report, validation_gate,
)
from tidewell.plans import DEFAULT_RUN_TS
from tidewell.plans.orders_etl import read_snapshot, run_orders_etl, run_snapshot_ingest, snapshot_source
from tidewell.session import run_dir
from tidewell.sinks.files import write_csv
from tidewell.sinks.warehouse import Warehouse
from tidewell.sources.tables import read_table

CLEAN_SCHEMA = "order_id bigint, customer_id bigint, amount double, order_date string, processed_timestamp timestamp"


def order_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_extract").select(*ops.ORDER_TEXT_COLUMNS)


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cast_order_columns(order_extract(spark, data_dir))


def cleaned_orders(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The rows the orders batch produces; no rows when its typed gate refuses the extract."""
    typed = typed_orders(spark, data_dir)
    try:
        validation_gate(typed, ORDERS_TYPED)
    except ValidationError:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return ops.clean_orders(typed, run_ts)


def cast_order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_orders(spark, data_dir)


def orders_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return suites_report(typed_orders(spark, data_dir), [ORDERS_EXTRACT, ORDERS_RAW, ORDERS_TYPED])


def order_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_count_audit(typed_orders(spark, data_dir))


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_order_ids(typed_orders(spark, data_dir))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_totals(cleaned_orders(spark, data_dir))


def daily_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_order_revenue(cleaned_orders(spark, data_dir))


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = ops.customer_totals(cleaned_orders(spark, data_dir))
    return ops.customer_spend_summary(totals, read_table(spark, data_dir, "customers"))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orphan_orders(cleaned_orders(spark, data_dir), read_table(spark, data_dir, "customers"))


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.amount_quantiles_by_month(cleaned_orders(spark, data_dir))


def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders to screen for fraud: far above what the customer had spent per order before."""
    return unusual.unusual_orders(typed_orders(spark, data_dir))


def orders_etl(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Run the whole batch into a fresh run folder and return the loaded rows."""
    run = run_orders_etl(spark, order_extract(spark, data_dir), run_ts, run_dir(spark, "orders_etl"))
    return run.clean


def bi_orders_extract(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Warehouse rows of a batch run as typed dashboard rows, exported as CSV with header and read
    back from the export."""
    out = run_dir(spark, "bi_orders_extract")
    warehouse = Warehouse(path=f"{out}/warehouse")
    try:
        run_orders_etl(spark, order_extract(spark, data_dir), run_ts, f"{out}/batch", warehouse)
    except ValidationError:
        return spark.createDataFrame([], "order_id bigint, customer_id bigint, amount double, processed_timestamp timestamp")
    rows = ops.bi_extract(warehouse.read(spark, "orders_transformed"))
    # A CSV folder with header, written by every partition: the extract grows with the orders.
    write_csv(rows, f"{out}/dashboards/orders_extract")
    return spark.read.schema(rows.schema).option("header", "true").csv(f"{out}/dashboards/orders_extract")


def snapshot_ingest(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    out = run_dir(spark, "snapshot_ingest")
    report, _run, _err = run_snapshot_ingest(
        spark, order_extract(spark, data_dir), run_ts, f"{out}/landing", f"{out}/batch"
    )
    return report


def snapshot_readback(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    zone = f"{run_dir(spark, 'snapshot_readback')}/landing"
    source = order_extract(spark, data_dir)
    snapshot_source(source, zone, run_ts)
    return read_snapshot(spark, zone, "orders", run_ts, source.columns)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names), used by the tests to
# check the queries above. Casting rules spelled out in SQL: trim spaces/tabs, integers as an
# optional sign and digits with a dropped fraction, amounts as plain decimals.
# ---------------------------------------------------------------------------------------------

TYPED_ORDERS_SQL = r"""
SELECT
  CASE WHEN regexp_matches(t_id, '^[+-]?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(t_id, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS order_id,
  CASE WHEN regexp_matches(t_cu, '^[+-]?[0-9]+(\.[0-9]*)?$') THEN TRY_CAST(regexp_extract(t_cu, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS customer_id,
  CASE WHEN regexp_matches(t_am, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(t_am AS DOUBLE) END AS amount,
  order_date
FROM (
  SELECT regexp_replace(order_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t_id,
         regexp_replace(customer_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t_cu,
         regexp_replace(amount, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t_am,
         order_date
  FROM order_extract
) AS x
"""

CLEAN_ORDERS_SQL = f"""
WITH typed AS ({TYPED_ORDERS_SQL}),
gate AS (
  SELECT count_if(order_id IS NULL) = 0 AND count_if(customer_id < 1) = 0 AND count_if(amount < 0.01) = 0 AS ok FROM typed
),
survivor AS (
  SELECT order_id,
         first(struct_pack(customer_id := customer_id, amount := amount, order_date := order_date)
               ORDER BY customer_id NULLS FIRST, amount NULLS FIRST, order_date NULLS FIRST) AS r
  FROM typed GROUP BY order_id
)
SELECT order_id, r.customer_id AS customer_id, coalesce(r.amount, 0.0) AS amount, r.order_date AS order_date,
       TIMESTAMP '2026-04-01 00:00:00' AS processed_timestamp
FROM survivor, gate WHERE gate.ok
"""

CAST_ORDER_COLUMNS_SQL = TYPED_ORDERS_SQL

ORDERS_ETL_SQL = CLEAN_ORDERS_SQL

CUSTOMER_TOTALS_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL})
SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total_spent, count(*) AS order_count
FROM clean GROUP BY customer_id
"""

DAILY_ORDER_REVENUE_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL})
SELECT CASE WHEN regexp_matches(substr(order_date, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN TRY_CAST(substr(order_date, 1, 10) AS DATE) END AS order_day,
       count(*) AS orders, CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM clean GROUP BY 1
"""

CUSTOMER_SPEND_SUMMARY_SQL = f"""
WITH totals AS ({CUSTOMER_TOTALS_SQL})
SELECT t.customer_id, c.customer_name, c.join_date, t.total_spent, t.order_count
FROM totals t LEFT JOIN customers c ON c.customer_id = t.customer_id
WHERE t.customer_id IS NOT NULL
"""

ORPHAN_ORDERS_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL})
SELECT order_id, customer_id FROM clean
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
"""

ORDER_COUNT_AUDIT_SQL = f"""
WITH typed AS ({TYPED_ORDERS_SQL})
SELECT count(*) AS extracted_rows,
       count_if(order_id IS NULL) AS null_order_id_rows,
       count(DISTINCT order_id) AS distinct_orders,
       count(*) - count_if(order_id IS NULL) - count(DISTINCT order_id) AS repeated_rows,
       count_if(amount IS NULL) AS null_amount_rows
FROM typed
"""

DUPLICATE_ORDER_IDS_SQL = f"""
WITH typed AS ({TYPED_ORDERS_SQL}),
versions AS (
  SELECT order_id, customer_id, amount, order_date, count(*) AS n
  FROM typed WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_versions
FROM versions GROUP BY order_id HAVING sum(n) > 1
"""

ORDERS_SUITE_REPORT_SQL = f"""
WITH typed AS ({TYPED_ORDERS_SQL}),
c AS (
  SELECT count(*) AS n,
         count_if(order_id IS NULL) AS id_null,
         count_if(amount IS NULL OR isnan(amount)) AS am_null,
         count_if(customer_id IS NULL) AS cu_null,
         count_if(amount IS NOT NULL AND NOT isnan(amount) AND (amount < 0.01 OR amount > 9999999)) AS am_out,
         count_if(customer_id IS NOT NULL AND (customer_id < 1 OR customer_id > 9999999)) AS cu_out,
         count_if(customer_id IS NOT NULL AND customer_id < 1) AS cu_low,
         count_if(amount IS NOT NULL AND NOT isnan(amount) AND amount < 0.01) AS am_low
  FROM typed
)
SELECT * FROM (
  SELECT 'orders_extract' AS suite, 1 AS rule_order, 'order_id_not_null' AS rule, id_null = 0 AS success, n AS element_count, id_null AS unexpected_count, id_null AS missing_count FROM c
  UNION ALL SELECT 'orders_extract', 2, 'amount_between', am_out = 0, n, am_out, am_null FROM c
  UNION ALL SELECT 'orders_raw', 1, 'order_id_not_null', id_null = 0, n, id_null, id_null FROM c
  UNION ALL SELECT 'orders_raw', 2, 'amount_between', am_out = 0, n, am_out, am_null FROM c
  UNION ALL SELECT 'orders_raw', 3, 'customer_id_between', cu_out = 0, n, cu_out, cu_null FROM c
  UNION ALL SELECT 'orders_typed', 1, 'order_id_not_null', id_null = 0, n, id_null, id_null FROM c
  UNION ALL SELECT 'orders_typed', 2, 'customer_id_min', cu_low = 0, n, cu_low, cu_null FROM c
  UNION ALL SELECT 'orders_typed', 3, 'amount_min', am_low = 0, n, am_low, am_null FROM c
) AS r
"""

SNAPSHOT_INGEST_SQL = f"""
SELECT rule_order, rule, success, element_count, unexpected_count, missing_count
FROM ({ORDERS_SUITE_REPORT_SQL}) AS r WHERE suite = 'orders_raw'
"""

SNAPSHOT_READBACK_SQL = "SELECT order_id, customer_id, amount, order_date FROM order_extract"

BI_ORDERS_EXTRACT_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL})
SELECT order_id, customer_id, CAST(CAST(round(amount, 2) AS DECIMAL(10,2)) AS DOUBLE) AS amount, processed_timestamp
FROM clean
"""

UNUSUAL_ORDERS_SQL = f"""
WITH timed AS (
  SELECT order_id, customer_id, amount,
         CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(replace(order_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_time
  FROM ({TYPED_ORDERS_SQL})
), one AS (
  SELECT * FROM timed WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL AND order_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY amount, order_time, customer_id) = 1
), seen AS (
  SELECT order_id, customer_id, order_time, amount, count(*) OVER w AS earlier_orders, avg(amount) OVER w AS usual_amount, stddev_pop(amount) OVER w AS deviation
  FROM one WINDOW w AS (PARTITION BY customer_id ORDER BY order_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT * FROM seen WHERE earlier_orders >= 5 AND round(amount - usual_amount - 3 * deviation, 9) >= 0.01
"""
