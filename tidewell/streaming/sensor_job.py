"""The sensor stream job: decode, drop incomplete messages, quarantine invalid readings, and
deliver valid readings and anomalies (readings above 70) to their sinks.

Sinks, each a separate checkpointed query: ``clean`` (Parquet, every valid reading),
``anomalies`` (Parquet), ``quarantine`` (Parquet, invalid complete readings with the first
failed rule) and ``warehouse`` (table ``anomalies_stream`` tagged with the micro-batch id; a
replayed batch replaces its own rows). With ``on_invalid="report"`` a suite report per
micro-batch is written as well; with ``"fail"`` the job stops on the first failing rule.
With ``shared_decode=True`` one query feeds every sink, decoding each micro-batch once instead
of once per sink; its sinks are folders keyed by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql import functions as F

from tidewell.operators.quality import SENSOR, validation_gate, suite_report
from tidewell.operators.sensor import READING_COLUMNS, anomalies, decode_messages, is_complete, is_valid, quarantine
from tidewell.sinks.warehouse import Warehouse
from tidewell.streaming.runner import batch_sink, file_sink

SINKS = ("clean", "anomalies", "quarantine", "warehouse")
# What the job does with complete readings that fail the sensor suite: keep them out of the
# valid sinks and write them to the quarantine sink, also write a per-batch suite report, or
# stop the job on the first failing rule.
ON_INVALID = ("quarantine", "report", "fail")
WAREHOUSE_TABLE = "anomalies_stream"


def start_sensor_job(
    source: DataFrame,
    out_dir: str,
    sinks: tuple[str, ...] = SINKS,
    warehouse: Warehouse | None = None,
    trigger: dict | None = None,
    on_invalid: str = "quarantine",
    shared_decode: bool = False,
) -> list[StreamingQuery]:
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}")
    out = out_dir.rstrip("/")
    if shared_decode:
        return [_start_shared(source, out, sinks, warehouse, trigger, on_invalid)]
    decoded = decode_messages(source)
    valid = decoded.where(is_valid()).select(*READING_COLUMNS)
    queries = []
    if "clean" in sinks:
        queries.append(file_sink(valid, f"{out}/clean", f"{out}/_checkpoints/clean", trigger))
    if "anomalies" in sinks:
        queries.append(file_sink(anomalies(valid), f"{out}/anomalies", f"{out}/_checkpoints/anomalies", trigger))
    if "quarantine" in sinks:
        queries.append(file_sink(quarantine(decoded), f"{out}/quarantine", f"{out}/_checkpoints/quarantine", trigger))
    if on_invalid in ("report", "fail"):
        complete = decoded.where(is_complete()).select(*READING_COLUMNS)
        queries.append(batch_sink(complete, lambda batch, batch_id: _check_suite(batch, batch_id, out, on_invalid), f"{out}/_checkpoints/suite_{on_invalid}", trigger))
    if "warehouse" in sinks:
        wh = warehouse or Warehouse(path=f"{out}/warehouse")
        queries.append(
            batch_sink(
                anomalies(valid),
                lambda batch, batch_id: wh.replace_batch(batch, WAREHOUSE_TABLE, batch_id),
                f"{out}/_checkpoints/warehouse",
                trigger,
            )
        )
    return queries


def _check_suite(complete: DataFrame, batch_id: int, out: str, on_invalid: str) -> None:
    """Stop on the first failing rule, or write the batch's suite report."""
    if on_invalid == "fail":
        validation_gate(complete, SENSOR)
    elif on_invalid == "report":
        report = suite_report(complete, SENSOR).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        report.write.mode("overwrite").parquet(f"{out}/suite_reports/batch_id={batch_id}")


def _start_shared(
    source: DataFrame, out: str, sinks: tuple[str, ...], warehouse: Warehouse | None, trigger: dict | None, on_invalid: str
) -> StreamingQuery:
    """All sinks from one query: each micro-batch is decoded once (kept for the batch) and every
    sink is written to ``<sink>/batch_id=<id>``, so a replayed batch replaces its own output."""
    wh = warehouse or Warehouse(path=f"{out}/warehouse")

    def _batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch).persist()
        try:
            _check_suite(decoded.where(is_complete()).select(*READING_COLUMNS), batch_id, out, on_invalid)
            valid = decoded.where(is_valid()).select(*READING_COLUMNS)
            outputs = {"clean": valid, "anomalies": anomalies(valid), "quarantine": quarantine(decoded)}
            for name, df in outputs.items():
                if name in sinks:
                    df.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
            if "warehouse" in sinks:
                wh.replace_batch(anomalies(valid), WAREHOUSE_TABLE, batch_id)
        finally:
            decoded.unpersist()

    return batch_sink(source, _batch, f"{out}/_checkpoints/shared", trigger)
