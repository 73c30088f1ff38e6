"""Erase removed customers from everything that the orders jobs keep.

A stored copy is rewritten in two steps: its new rows go to a folder beside it, then replace it. A run
that stops between them leaves the new rows there, and the next run goes on from them. Every step
can be repeated, so a stopped run is simply started again.

Temporary copies under the work folder are not covered: clear old run folders there after an erasure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators.erasure import erasure_report, removed_for_good, without_values
from tidewell.operators.customers import customer_history
from tidewell.operators.orders import ORDER_TEXT_COLUMNS
from tidewell.plans import DEFAULT_RUN_TS
from tidewell.plans.customers import refresh_history
from tidewell.plans.orders import CLEAN_SCHEMA, TYPED_ORDERS_SQL, order_extract
from tidewell.plans.orders_etl import clean_path, raw_path, run_snapshot_ingest, write_outputs
from tidewell.session import run_dir
from tidewell.sinks import fs
from tidewell.sinks.files import land_table
from tidewell.sinks.staging import stage
from tidewell.sinks.versioned import replace_all_versions
from tidewell.sinks.warehouse import Warehouse
from tidewell.sources.files import read_csv_text, read_json_snapshot
from tidewell.sources.tables import read_table, table_path

_BESIDE = ".rewriting"


def rewrite(spark: SparkSession, path: str, read: Callable[[str], DataFrame], change: Callable[[DataFrame], DataFrame], write: Callable[[DataFrame, str], None]) -> None:
    """Replace the stored rows at ``path`` by ``change`` of them. Nothing happens if nothing is stored."""
    beside = path + _BESIDE
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        if not fs.exists(spark, f"{beside}/_SUCCESS"):
            return
        write(read(beside), path)  # an earlier run stopped while it replaced the rows
    write(change(read(path)), beside)
    write(read(beside), path)
    fs.remove_own(spark, beside)


def erase_customers(
    spark: SparkSession, changes: DataFrame, orders: DataFrame, out_dir: str, *,
    batch_dir: str, zone: str, history_table: str, warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write ``changes`` and ``orders`` without removed customers to ``out_dir``, rewrite what the jobs keep,
    and return one row per erased customer.

    Names and cities become null in the change log, customer ids in the orders; no row is deleted. The jobs
    keep JSON snapshots in ``zone``, the raw copy and the outputs of the batch in ``batch_dir``, the warehouse table,
    and all versions of ``history_table``.
    """
    erased = stage(removed_for_good(changes), "erased-customers")
    report = stage(erasure_report(erased, orders), "erasure-report")

    def anonymous(rows: DataFrame) -> DataFrame:
        return without_values(rows, erased, ["customer_id"])

    def write_parquet(rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").parquet(path)

    write_parquet(without_values(changes, erased, ["customer_name", "city"]), table_path(out_dir, "customer_changes"))
    write_parquet(anonymous(orders), table_path(out_dir, "order_extract"))

    text = ", ".join(f"{c} string" for c in ORDER_TEXT_COLUMNS)
    snapshots = {name.removesuffix(_BESIDE) for name in fs.list_names(spark, f"{zone}/orders")}
    for name in sorted(snapshots):
        rewrite(spark, f"{zone}/orders/{name}", lambda p: read_json_snapshot(spark, p, text), anonymous, lambda rows, p: rows.write.mode("overwrite").json(p))
    rewrite(spark, raw_path(batch_dir), lambda p: read_csv_text(spark, p, ORDER_TEXT_COLUMNS), anonymous, land_table)

    clean = clean_path(batch_dir)
    rewrite(spark, clean, lambda p: spark.read.schema(CLEAN_SCHEMA).parquet(p), anonymous, write_parquet)
    if fs.exists(spark, clean):
        write_outputs(spark.read.parquet(clean), batch_dir, warehouse)

    history = customer_history(read_table(spark, out_dir, "customer_changes"))
    replace_all_versions(stage(history, "erased-history"), history_table)
    return report


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the jobs that keep customers' data, then erase those who were removed for good."""
    out = run_dir(spark, "customer_erasure")
    changes, orders = read_table(spark, data_dir, "customer_changes"), order_extract(spark, data_dir)
    run_snapshot_ingest(spark, orders, DEFAULT_RUN_TS, f"{out}/landing", f"{out}/batch")
    refresh_history(spark, changes, f"{out}/history")
    return erase_customers(spark, changes, orders, f"{out}/tables", batch_dir=f"{out}/batch", zone=f"{out}/landing", history_table=f"{out}/history")


# Reference SQL (DuckDB), used by the tests.

CUSTOMER_ERASURE_SQL = f"""
WITH last AS (
  SELECT customer_id, arg_max(struct_pack(deleted := deleted, ts := changed_ts), (changed_ts, change_id)) AS l, count(*) AS change_rows
  FROM customer_changes GROUP BY customer_id
), o AS (SELECT customer_id, count(*) AS order_rows FROM ({TYPED_ORDERS_SQL}) GROUP BY customer_id)
SELECT customer_id, l.ts AS removed_ts, change_rows, coalesce(order_rows, 0) AS order_rows FROM last LEFT JOIN o USING (customer_id) WHERE l.deleted
"""
