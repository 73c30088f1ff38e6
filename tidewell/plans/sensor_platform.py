"""One command for each stream job of the sensor platform and for training on its features.

``python -m tidewell.plans.sensor_platform JOB --messages DIR --out DIR`` processes the messages
that have arrived since the last run and stops; a failure exits with a non-zero status. Each job
keeps its outputs and checkpoints in its own folder under ``--out``, so jobs run side by side and
restart where they stopped.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators.regression import training_rows
from tidewell.plans import DEFAULT_RUN_TS
from tidewell.plans.streams import (
    CLEAN_READINGS_STREAM_SQL, DEVICE_FEATURE_STREAM_SQL, DOCUMENT_ARCHIVE_SQL, FEATURE_ENRICHMENT_STREAM_SQL, SENSOR_ANOMALY_STREAM_SQL,
    SENSOR_POINTS_SQL, SENSOR_QUARANTINE_SQL, feature_snapshot,
)
from tidewell.plans.training import run_training
from tidewell.session import command_session, run_dir
from tidewell.sinks import fs
from tidewell.sinks.files import archive_csv_snapshot
from tidewell.sinks.versioned import read_latest
from tidewell.sources.messages import stream_messages
from tidewell.sources.tables import table_path
from tidewell.streaming.enrichment_stream import start_enrichment_stream
from tidewell.streaming.features_stream import FEATURE_SCHEMA, start_feature_stream
from tidewell.streaming.runner import finish
from tidewell.streaming.sensor_job import start_sensor_job
from tidewell.streaming.storage_streams import DOCUMENT_SCHEMA, start_document_stream, start_point_stream

STREAM_JOBS = ("readings", "enrichment", "documents", "points", "features")

# Where each stream job keeps the rows of its outputs.
OUTPUTS = {
    "clean_readings": "readings/clean",
    "anomalies": "readings/anomalies",
    "quarantine": "readings/quarantine",
    "enriched_readings": "enrichment/backlog",
    "documents": "documents/store",
    "points": "points/store",
}


def run_stream_job(spark: SparkSession, job: str, messages: DataFrame, out_dir: str, now: dt.datetime, feature_table: str | None = None) -> None:
    """Process all available messages; ``now`` stands in for missing event times."""
    out, now_s = f"{out_dir.rstrip('/')}/{job}", int(now.timestamp())
    if job == "readings":
        finish(start_sensor_job(messages, out))
    elif job == "enrichment":
        if feature_table is None:
            raise ValueError("enrichment needs a feature table")
        finish([start_enrichment_stream(messages, lambda: read_latest(spark, feature_table), out)])
    elif job == "documents":
        finish([start_document_stream(messages, f"{out}/store", f"{out}/_checkpoint", now_s)])
        archive_csv_snapshot(spark.read.schema(DOCUMENT_SCHEMA).json(f"{out}/store").drop("_id"), f"{out}/archive", now, replace=True)
    elif job == "points":
        finish([start_point_stream(messages, f"{out}/store", f"{out}/_checkpoint", now_s)])
    elif job == "features":
        finish([start_feature_stream(messages, f"{out}/table", f"{out}/_checkpoint")])
    else:
        raise ValueError(f"unknown job {job}")


def streamed_training_rows(spark: SparkSession, out_dir: str, labels: DataFrame) -> DataFrame:
    """Labelled devices with the features that the feature job has streamed."""
    features = read_latest(spark, f"{out_dir}/features/table", FEATURE_SCHEMA)
    return training_rows(spark.createDataFrame([], FEATURE_SCHEMA) if features is None else features, labels)


def row_ledger(spark: SparkSession, out_dir: str, labels: DataFrame) -> DataFrame:
    """``(output, rows)``: what each output of the platform holds, empty ones included."""
    rows = {}
    for name, folder in OUTPUTS.items():
        path = f"{out_dir}/{folder}"
        reader = spark.read.schema("device_id string")
        written = reader.json if name == "documents" else reader.parquet
        rows[name] = written(path).count() if fs.exists(spark, path) else 0
    features = read_latest(spark, f"{out_dir}/features/table", FEATURE_SCHEMA)
    rows["device_features"] = 0 if features is None else features.count()
    rows["training_rows"] = streamed_training_rows(spark, out_dir, labels).count()
    return spark.createDataFrame(list(rows.items()), "output string, rows bigint")


def sensor_platform_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job by its command, over the whole message log, and the ledger of the outputs.

    Training has nothing to learn from if no labelled device has features; any other failure is one
    of the platform.
    """
    out = run_dir(spark, "sensor_platform")
    labels = table_path(data_dir, "device_labels")
    feature_snapshot(spark, data_dir, f"{out}/stored_features")
    for job in STREAM_JOBS:
        options = ["--features", f"{out}/stored_features"] if job == "enrichment" else []
        if main([job, "--messages", table_path(data_dir, "sensor_messages"), "--out", out, "--now", DEFAULT_RUN_TS.isoformat(), *options]):
            raise RuntimeError(f"the {job} job failed")
    failed = main(["training", "--out", out, "--labels", labels])
    ledger = row_ledger(spark, out, spark.read.parquet(labels))
    if failed and ledger.where("output = 'training_rows'").first()["rows"]:
        raise RuntimeError("the training job failed")
    return ledger


def _utc_time(text: str) -> dt.datetime:
    at = dt.datetime.fromisoformat(text)
    return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="A job of the sensor platform")
    parser.add_argument("job", choices=[*STREAM_JOBS, "training"])
    parser.add_argument("--out", required=True, help="folder of the platform's outputs, the same for all jobs and runs")
    parser.add_argument("--messages", help="Parquet file or folder of them with the message log (stream jobs)")
    parser.add_argument("--file-name", help="read only files of this name or pattern")
    parser.add_argument("--bus", help="bootstrap servers of the message bus, instead of --messages")
    parser.add_argument("--topic", default="telemetry-raw", help="topic to read from the bus")
    parser.add_argument("--features", help="feature table that readings are enriched from (enrichment)")
    parser.add_argument("--labels", help="Parquet table of device labels (training)")
    parser.add_argument("--now", type=_utc_time, help="ISO time of the run, UTC unless it names a zone (default: now)")
    args = parser.parse_args(argv)

    spark = command_session(f"sensor_{args.job}")
    try:
        if args.job == "training":
            rows = streamed_training_rows(spark, args.out, spark.read.parquet(args.labels))
            run_training(spark, rows, f"{args.out}/training")
        else:
            bus = {"kafka.bootstrap.servers": args.bus, "subscribe": args.topic} if args.bus else None
            source = stream_messages(spark, args.messages, file_name=args.file_name, kafka_options=bus)
            run_stream_job(spark, args.job, source, args.out, args.now or dt.datetime.now(dt.timezone.utc), args.features)
        return 0
    except Exception as err:  # every failure ends the run with a non-zero status
        print(f"{args.job} job failed: {err}", file=sys.stderr)
        return 1


# Reference SQL (DuckDB), used by the tests.

_STREAM_OUTPUTS_SQL = {
    "clean_readings": CLEAN_READINGS_STREAM_SQL,
    "anomalies": SENSOR_ANOMALY_STREAM_SQL,
    "quarantine": SENSOR_QUARANTINE_SQL,
    "enriched_readings": FEATURE_ENRICHMENT_STREAM_SQL,
    "documents": DOCUMENT_ARCHIVE_SQL,
    "points": SENSOR_POINTS_SQL,
    "device_features": DEVICE_FEATURE_STREAM_SQL,
    "training_rows": f"""
        SELECT l.device_id FROM device_labels l JOIN ({DEVICE_FEATURE_STREAM_SQL}) AS f USING (device_id)
        WHERE l.label IS NOT NULL AND NOT isnan(l.label) AND NOT isnan(f.avg_reading) AND NOT isnan(f.max_reading)
    """,
}

SENSOR_PLATFORM_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS output, count(*) AS rows FROM ({sql}) AS t" for name, sql in _STREAM_OUTPUTS_SQL.items()
)


if __name__ == "__main__":
    sys.exit(main())
