"""Streams over a message log that is a folder of files, as Spark writes it."""

import pytest
from pyspark.sql import functions as F

from tidewell.plans import streams
from tidewell.session import run_dir
from tidewell.sources.messages import MESSAGE_SCHEMA

BEGIN = 1_774_828_800
ROWS = {
    "anomaly_recovery_stream": 1,
    "clean_readings_stream": 13,
    "device_silence_alerts": 1,
    "device_hourly_stats_stream": 2,
    "enriched_backlog_read": 1,
    "enriched_json_messages": 14,
    "event_dedup_stream": 14,
    "feature_enrichment_stream": 14,
    "readings_above_stored_max": 1,
    "sensor_anomaly_stream": 1,
    "sensor_points": 14,
    "sensor_quarantine": 1,
    "stream_quality_monitor": 2,
    "timeseries_export": 14,
}


@pytest.fixture(scope="module")
def folder(spark):
    """Twelve normal readings, one a minute, then an anomaly and an impossible reading of another device hours later."""
    path = run_dir(spark, "folder-log")
    readings = [(i, BEGIN + 60 * i, 1, 20.0) for i in range(12)] + [(12, BEGIN + 20_000, 2, 99.0), (13, BEGIN + 20_001, 2, 150.0)]
    values = [("t", 0, i, None, f'{{"event_id":"e{i}","timestamp":{t},"device_id":{d},"reading_value":{v}}}'.encode()) for i, t, d, v in readings]
    log = spark.createDataFrame(values, MESSAGE_SCHEMA).withColumn("msg_ts", F.timestamp_seconds(F.get_json_object(F.col("value").cast("string"), "$.timestamp").cast("long")))
    log.repartition(3).write.parquet(f"{path}/sensor_messages.parquet")
    features = spark.createDataFrame([(2, 5.0, 10.0, BEGIN)], "device_id long, avg_reading double, max_reading double, timestamp long")
    features.withColumn("created_ts", F.timestamp_seconds("timestamp")).write.parquet(f"{path}/feature_rows.parquet")
    return path


@pytest.mark.parametrize("query", ROWS)
def test_stream_reads_every_file_of_the_log(spark, folder, query):
    assert getattr(streams, query)(spark, folder).count() == ROWS[query]
