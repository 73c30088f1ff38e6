"""Erasing removed customers from stored orders and histories. Customers are made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest

from tidewell.plans import erasure
from tidewell.plans.customers import refresh_history
from tidewell.plans.orders_etl import run_snapshot_ingest
from tidewell.session import run_dir
from tidewell.sources.tables import read_table

DAY = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]
CHANGES = [
    (1, 4711, "Goneaway Ann", "Lostville", False, DAY[0]), (2, 4711, "Goneaway Ann", "Lostville", True, DAY[3]), (2, 4711, "Goneaway Ann", "Lostville", True, DAY[3]),
    (3, 5822, "Back Bob", "Hometown", True, DAY[1]), (4, 5822, "Back Bob", "Hometown", False, DAY[1]),
    (5, 6933, "Goneaway Cy", None, True, DAY[2]),
]
ORDERS = [("1", " 4711", "5.00", "2026-01-01 10:00:00"), ("2", "4711.0", "6.00", "2026-01-02 10:00:00"), ("3", "5822", "7.00", None), ("4", None, "8.00", "2026-01-02 10:00:00")]


@pytest.fixture
def store(spark):
    """What the jobs keep after a run, the tables they read, and a function that erases."""
    out = run_dir(spark, "erasure-test")
    changes = spark.createDataFrame(CHANGES, "change_id long, customer_id long, customer_name string, city string, deleted boolean, changed_ts timestamp")
    orders = spark.createDataFrame(ORDERS, "order_id string, customer_id string, amount string, order_date string")
    run_snapshot_ingest(spark, orders, DAY[5], f"{out}/zone", f"{out}/batch")
    run_snapshot_ingest(spark, orders, DAY[6], f"{out}/zone", f"{out}/batch")
    for some in (changes.where("change_id = 1"), changes.where("change_id < 4"), changes):
        refresh_history(spark, some, f"{out}/history")

    def erase(changes, orders, to):
        found = erasure.erase_customers(spark, changes, orders, f"{out}/{to}", batch_dir=f"{out}/batch", zone=f"{out}/zone", history_table=f"{out}/history")
        return sorted((r["customer_id"], r["change_rows"], r["order_rows"]) for r in found.collect())

    return out, changes, orders, erase


def kept_values(out):
    """Every value in every file below ``out``, as text."""
    found = []
    for path in glob.glob(f"{out}/**/*", recursive=True):
        if path.endswith(".parquet") and os.path.isfile(path):
            found += [str(v) for row in pq.read_table(path).to_pylist() for v in row.values()]
        elif os.path.isfile(path):
            with open(path, encoding="utf-8", errors="replace") as file:
                found.append(file.read())
    return "\n".join(found)


def test_no_file_keeps_an_erased_value(spark, store):
    out, changes, orders, erase = store
    assert "4711" in kept_values(out) and "Goneaway" in kept_values(out)
    assert erase(changes, orders, "first") == [(4711, 3, 2), (6933, 1, 0)]
    rows = read_table(spark, f"{out}/first", "order_extract")
    assert sorted(tuple(r) for r in rows.select("order_id", "customer_id", "amount").collect()) == [("1", None, "5.00"), ("2", None, "6.00"), ("3", "5822", "7.00"), ("4", None, "8.00")]
    log = read_table(spark, f"{out}/first", "customer_changes")
    assert log.count() == len(CHANGES) and log.where("customer_name IS NULL AND city IS NULL").count() == 4
    kept = kept_values(f"{out}/batch") + kept_values(f"{out}/zone")
    assert "4711" not in kept and "5822" in kept
    assert "Goneaway" not in kept_values(out) and "Lostville" not in kept_values(out) and "Back Bob" in kept_values(f"{out}/history")
    assert spark.read.parquet(f"{out}/batch/warehouse/orders_transformed").count() == 4

    again = erase(log, rows, "second")
    assert again == [(4711, 3, 0), (6933, 1, 0)]
    for name in ("order_extract", "customer_changes"):
        first, second = (read_table(spark, f"{out}/{run}", name) for run in ("first", "second"))
        assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0


def test_a_stopped_run_can_be_repeated(spark, store, monkeypatch):
    out, changes, orders, erase = store
    write, calls = erasure.land_table, []

    def stops_while_replacing(rows, path):
        calls.append(path)
        if len(calls) == 2:
            rows.limit(0).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(path)
            raise OSError("stopped")
        write(rows, path)

    monkeypatch.setattr(erasure, "land_table", stops_while_replacing)
    with pytest.raises(OSError, match="stopped"):
        erase(changes, orders, "tables")
    monkeypatch.setattr(erasure, "land_table", write)
    assert erase(changes, orders, "tables") == [(4711, 3, 2), (6933, 1, 0)]
    assert erasure.read_csv_text(spark, f"{out}/batch/raw/orders", erasure.ORDER_TEXT_COLUMNS).count() == 4
    assert "4711" not in kept_values(f"{out}/batch") and not glob.glob(f"{out}/**/*.rewriting", recursive=True)
