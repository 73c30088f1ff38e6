"""The daily orders batch and the snapshot-then-batch ingest.

``run_orders_etl`` reads the text extract, fails on an empty extract, casts, gates on the typed
suite before writing anything, lands an unchanged copy of the extract, deduplicates order ids,
fills missing amounts, stamps the run time and writes: a CSV folder, one named CSV file and the
warehouse table ``orders_transformed``. Row counts before and after cleaning go to a run log.

Run it as ``python -m tidewell.plans.orders_etl --extract PATH --out DIR``; any failure exits
with a non-zero status.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.orders import cast_order_columns, clean_orders, conform_warehouse
from tidewell.operators.quality import ORDERS_RAW, ORDERS_TYPED, ValidationError, require_non_empty, suite_report, validation_gate
from tidewell.sinks import fs
from tidewell.sinks.files import archive_json_snapshot, export_single_csv, land_table, stamp, write_csv
from tidewell.sinks.warehouse import Warehouse

WAREHOUSE_TABLE = "orders_transformed"


@dataclass
class OrdersRun:
    clean: DataFrame
    raw_copy: str
    csv_folder: str
    single_csv: str
    rows_extracted: int
    rows_loaded: int


def raw_path(out_dir: str) -> str:
    return f"{out_dir}/raw/orders"


def clean_path(out_dir: str) -> str:
    return f"{out_dir}/staging/orders_clean"


def write_outputs(clean: DataFrame, out_dir: str, warehouse: Warehouse | None = None) -> tuple[str, str, int]:
    """Write the cleaned rows as a CSV folder, one CSV file and the warehouse table. Returns the paths of
    the first two and the number of rows."""
    loaded = Observation("orders_loaded")
    csv_folder = f"{out_dir}/processed/{WAREHOUSE_TABLE}"
    write_csv(clean.observe(loaded, F.count(F.lit(1)).alias("rows")), csv_folder)
    single_csv = export_single_csv(clean, f"{out_dir}/processed/{WAREHOUSE_TABLE}.csv", replace=True)
    (warehouse or Warehouse(path=f"{out_dir}/warehouse")).refresh(conform_warehouse(clean), WAREHOUSE_TABLE)
    return csv_folder, single_csv, int(loaded.get["rows"])


def run_orders_etl(
    spark: SparkSession,
    extract: DataFrame,
    run_ts: dt.datetime,
    out_dir: str,
    warehouse: Warehouse | None = None,
) -> OrdersRun:
    out_dir = out_dir.rstrip("/")
    require_non_empty(extract, "order_extract")
    typed = cast_order_columns(extract)
    gate = validation_gate(typed, ORDERS_TYPED)
    rows_extracted = int(gate[0]["element_count"])

    raw_copy = raw_path(out_dir)
    land_table(extract, raw_copy)

    # One materialised copy of the cleaned rows feeds every output: the run time and the
    # dedup survivor are decided once, and the lineage is cut.
    staged_path = clean_path(out_dir)
    clean_orders(typed, run_ts).write.mode("overwrite").parquet(staged_path)
    clean = spark.read.parquet(staged_path)
    csv_folder, single_csv, rows_loaded = write_outputs(clean, out_dir, warehouse)
    fs.write_text(
        spark,
        f"{out_dir}/run_log.json",
        json.dumps({"run_ts": run_ts.isoformat(), "rows_extracted": rows_extracted, "rows_loaded": rows_loaded}),
    )
    return OrdersRun(clean, raw_copy, csv_folder, single_csv, rows_extracted, rows_loaded)


def snapshot_source(source: DataFrame, zone: str, run_ts: dt.datetime, table: str = "orders") -> str:
    """Land every source row as ``<zone>/<table>/<yyyyMMddHHmmss>.json``."""
    return archive_json_snapshot(source, zone, table, run_ts)


def snapshot_path(zone: str, table: str, run_ts: dt.datetime) -> str:
    return f"{zone.rstrip('/')}/{table}/{stamp(run_ts, '%Y%m%d%H%M%S')}.json"


def read_snapshot(spark: SparkSession, zone: str, table: str, run_ts: dt.datetime, columns: list[str]) -> DataFrame:
    """Read a landed snapshot back by its table name and time stamp; text columns stay as sent."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).json(snapshot_path(zone, table, run_ts))


def run_snapshot_ingest(
    spark: SparkSession,
    source: DataFrame,
    run_ts: dt.datetime,
    zone: str,
    out_dir: str,
    warehouse: Warehouse | None = None,
) -> tuple[DataFrame, OrdersRun | None, Exception | None]:
    """Snapshot the source, report the raw suite on the snapshot, then start the orders batch
    whatever the report says. The report is returned, never raised; a failure of the batch is
    returned beside it."""
    snapshot_source(source, zone, run_ts)
    landed = read_snapshot(spark, zone, "orders", run_ts, source.columns)
    report = suite_report(cast_order_columns(landed), ORDERS_RAW).drop("suite")
    report = spark.createDataFrame(report.collect(), report.schema)
    try:
        run = run_orders_etl(spark, landed, run_ts, out_dir, warehouse)
        return report, run, None
    except ValidationError as err:
        return report, None, err


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Daily orders batch")
    parser.add_argument("--extract", required=True, help="extract path (CSV with header or Parquet)")
    parser.add_argument("--format", default="csv", choices=["csv", "parquet"])
    parser.add_argument("--out", required=True, help="output folder of this run")
    parser.add_argument("--run-ts", default=None, help="ISO time of the run (default: now, UTC)")
    parser.add_argument("--jdbc-url", default=None, help="warehouse JDBC URL (default: Parquet under --out)")
    args = parser.parse_args(argv)

    from tidewell.session import command_session
    from tidewell.sources.files import read_csv_text
    from tidewell.operators.orders import ORDER_TEXT_COLUMNS

    run_ts = dt.datetime.fromisoformat(args.run_ts) if args.run_ts else dt.datetime.now(dt.timezone.utc)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    spark = command_session("orders_etl")
    try:
        if args.format == "csv":
            extract = read_csv_text(spark, args.extract, ORDER_TEXT_COLUMNS)
        else:
            extract = spark.read.parquet(args.extract).select(*[F.col(c).cast("string") for c in ORDER_TEXT_COLUMNS])
        warehouse = Warehouse(jdbc_url=args.jdbc_url) if args.jdbc_url else None
        run = run_orders_etl(spark, extract, run_ts, args.out, warehouse)
        print(json.dumps({"rows_extracted": run.rows_extracted, "rows_loaded": run.rows_loaded}))
        return 0
    except Exception as err:  # every failure ends the run with a non-zero status
        print(f"orders batch failed: {err}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
