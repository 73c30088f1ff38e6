"""Named queries of the streaming jobs. Each runs its stream over the stored message log (a
file stream with an explicit schema, processed until everything available is done) into a
fresh run folder under the work folder, then reads the sink back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import enrichment as enr
from tidewell.operators.features import upsert_features
from tidewell.operators.literal_average import literal_average
from tidewell.operators.sensor import READING_COLUMNS, has_device_and_reading, is_complete, repaired_dead_letters
from tidewell.operators.timeseries import pivot_points, trailing_range
from tidewell.plans import DEFAULT_AS_OF, DEFAULT_RUN_TS
from tidewell.plans.sensor import decoded, messages
from tidewell.session import run_dir
from tidewell.sinks.files import archive_csv_snapshot, export_single_csv, stamp
from tidewell.sinks.staging import stage
from tidewell.sinks.versioned import read_latest, upsert_version
from tidewell.sources.messages import stream_messages
from tidewell.sources.tables import read_table, table_path
from tidewell.streaming import device_watch as dw
from tidewell.streaming import enrichment_stream as es
from tidewell.streaming import storage_streams as ss
from tidewell.streaming import windows_stream as ws
from tidewell.streaming.features_stream import FEATURE_SCHEMA, start_feature_stream
from tidewell.streaming.runner import finish
from tidewell.streaming.sensor_job import start_sensor_job

RECOVERED_BATCH = -1


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_messages(spark, table_path(data_dir, "sensor_messages"))


def _now_s(at: dt.datetime) -> int:
    return int(at.timestamp())


def _sensor_sink(spark: SparkSession, data_dir: str, sinks: tuple[str, ...], read: str, columns: list[str]) -> DataFrame:
    out = run_dir(spark, "sensor_stream")
    finish(start_sensor_job(message_stream(spark, data_dir), out, sinks))
    return spark.read.parquet(f"{out}/{read}").select(*columns)


def sensor_anomaly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sensor_sink(spark, data_dir, ("clean", "anomalies", "quarantine", "warehouse"), "anomalies", READING_COLUMNS)


def clean_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sensor_sink(spark, data_dir, ("clean",), "clean", READING_COLUMNS)


def sensor_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sensor_sink(spark, data_dir, ("clean", "quarantine"), "quarantine", READING_COLUMNS + ["failed_rule"])


def event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "event_dedup")
    finish([ws.start_event_dedup(message_stream(spark, data_dir), out)])
    return ws.latest_per_key(spark, out, ["event_id"]).select(*READING_COLUMNS)


def device_hourly_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "hourly_stats")
    finish([ws.start_hourly_stats(message_stream(spark, data_dir), out)])
    return ws.hourly_stats(spark, out)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "quality_monitor")
    finish([ws.start_quality_monitor(message_stream(spark, data_dir), out)])
    return ws.hourly_quality(spark, out)


def device_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "silence_watch")
    finish([dw.start_silence_watch(message_stream(spark, data_dir), out)])
    return dw.silence_alerts(spark, out)


def anomaly_recovery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "recovery_watch")
    finish([dw.start_recovery_watch(message_stream(spark, data_dir), out)])
    return dw.anomaly_recoveries(spark, out)


def recover_dead_letters(log: DataFrame, out_dir: str) -> DataFrame:
    """Repair the incomplete messages of ``log`` and deliver them to the sinks of a sensor job that
    ran with ``shared_decode`` into ``out_dir``; the delivered rows are returned.

    Recovered readings are batch -1 of the clean and quarantine sinks, so a second run replaces
    them. Messages that are still dead are kept in ``dead_letters`` as they were sent.
    """
    letters = stage(repaired_dead_letters(log), "dead-letters")
    recovered = letters.where(is_complete()).select(*READING_COLUMNS, "failed_rule")
    outputs = {
        f"clean/batch_id={RECOVERED_BATCH}": recovered.where("failed_rule IS NULL").drop("failed_rule"),
        f"quarantine/batch_id={RECOVERED_BATCH}": recovered.where("failed_rule IS NOT NULL"),
        "dead_letters": letters.where(~is_complete()).select("partition", "offset", "msg_ts", "value"),
    }
    for name, rows in outputs.items():
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return recovered


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "recovery")
    finish(start_sensor_job(message_stream(spark, data_dir), out, ("clean", "quarantine"), shared_decode=True))
    return recover_dead_letters(messages(spark, data_dir), out)


def device_feature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "feature_stream")
    finish([start_feature_stream(message_stream(spark, data_dir), f"{out}/table", f"{out}/_checkpoints/features")])
    latest = read_latest(spark, f"{out}/table", FEATURE_SCHEMA)
    return latest if latest is not None else spark.createDataFrame([], FEATURE_SCHEMA)


def device_average_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return literal_average(decoded(spark, data_dir), ["msg_ts", "partition", "offset"])


def feature_snapshot(spark: SparkSession, data_dir: str, table: str):
    """Compact the feature ingest log into a versioned feature table (one row per device) and
    return a loader of its newest version, which the stream re-reads in every micro-batch."""
    rows = read_table(spark, data_dir, "feature_rows").select(
        "device_id", F.col("avg_reading").cast("double"), F.col("max_reading").cast("double"), "timestamp", "created_ts"
    )
    upsert_version(spark, table, lambda prev, new: upsert_features(prev, new, ["timestamp", "created_ts"]), rows)
    return lambda: read_latest(spark, table)


def _enriched(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    out = run_dir(spark, "enrichment")
    features = feature_snapshot(spark, data_dir, f"{out}/features")
    finish([es.start_enrichment_stream(message_stream(spark, data_dir), features, out)])
    return es.read_backlog(spark, out), out


def feature_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    backlog, _ = _enriched(spark, data_dir)
    return backlog.select("partition", "offset", *enr.ENRICHED_COLUMNS)


def enriched_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    _, out = _enriched(spark, data_dir)
    return es.read_topic(spark, out)


def enriched_backlog_read(spark: SparkSession, data_dir: str, cursor: int = 0, n: int = 1) -> DataFrame:
    backlog, _ = _enriched(spark, data_dir)
    return enr.backlog_read(backlog, cursor, n)


def readings_above_stored_max(spark: SparkSession, data_dir: str) -> DataFrame:
    backlog, _ = _enriched(spark, data_dir)
    return enr.above_stored_max(backlog)


def cached_feature_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = decoded(spark, data_dir).where(has_device_and_reading())
    return enr.cached_enrichment(readings, read_table(spark, data_dir, "feature_rows"))


def document_archive(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Stream readings into the document store, then archive every document as a stamped CSV."""
    out = run_dir(spark, "documents")
    finish([ss.start_document_stream(message_stream(spark, data_dir), f"{out}/store", f"{out}/_checkpoints/documents", _now_s(now))])
    documents = spark.read.schema(ss.DOCUMENT_SCHEMA).json(f"{out}/store").drop("_id")
    target = archive_csv_snapshot(documents, f"{out}/archive", now)
    schema = "device_id bigint, reading_value double, timestamp bigint"
    if target is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("header", "true").csv(target)


def _points(spark: SparkSession, data_dir: str, now: dt.datetime) -> tuple[DataFrame, str]:
    out = run_dir(spark, "points")
    finish([ss.start_point_stream(message_stream(spark, data_dir), f"{out}/store", f"{out}/_checkpoints/points", _now_s(now))])
    return spark.read.parquet(f"{out}/store"), out


def sensor_points(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    points, _ = _points(spark, data_dir, now)
    return points.select("partition", "offset", "measurement", "device_id", "field", "value", "time")


def timeseries_export(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_RUN_TS, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Last 24 hours of points before ``as_of``, one row per device and second, exported as one
    CSV file ``iot_data/iot_data_<stamp>.csv``; nothing is written when there are no points."""
    points, out = _points(spark, data_dir, now)
    recent = trailing_range(points, as_of, 24, measurement=ss.MEASUREMENT)
    table = pivot_points(recent, ["reading_value"]).select("measurement", "device_id", "time", "reading_value")
    if not table.isEmpty():
        export_single_csv(table, f"{out}/export/iot_data/iot_data_{stamp(now)}.csv", replace=True)
    return table


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests. Run time 2026-04-01 00:00 UTC (1775001600 s),
# as_of 2026-03-31 00:00 UTC (1774915200 s).
# ---------------------------------------------------------------------------------------------

from tidewell.plans.sensor import COMPLETE_READINGS_SQL, DECODED_MESSAGES_SQL, VALID_READINGS_SQL

SENSOR_ANOMALY_STREAM_SQL = f"""
SELECT partition, "offset", event_id, "timestamp", device_id, reading_value FROM ({VALID_READINGS_SQL}) AS v WHERE reading_value > 70.0
"""

CLEAN_READINGS_STREAM_SQL = f"""
SELECT partition, "offset", event_id, "timestamp", device_id, reading_value FROM ({VALID_READINGS_SQL}) AS v
"""

STREAM_QUALITY_MONITOR_SQL = f"""
WITH d AS (
  SELECT *, event_id IS NOT NULL AND "timestamp" IS NOT NULL AND device_id IS NOT NULL AND reading_value IS NOT NULL AS complete
  FROM ({DECODED_MESSAGES_SQL}) AS x
), v AS (
  SELECT *, complete AND "timestamp" >= 1 AND device_id >= 1 AND NOT isnan(reading_value) AND reading_value BETWEEN 0 AND 100 AS valid,
         complete AND row_number() OVER (PARTITION BY complete, event_id ORDER BY msg_ts, partition, "offset") > 1 AS repeated
  FROM d
)
SELECT date_trunc('hour', msg_ts) AS hour, count(*) AS messages, count_if(NOT complete) AS incomplete, count_if(complete AND NOT valid) AS invalid,
       count_if(valid) AS valid, count_if(valid AND reading_value > 70.0) AS anomalies, count_if(repeated) AS repeated
FROM v GROUP BY 1
"""

_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"

# A number sent as text counts as that number; the other fields are taken as decoded.
DEAD_LETTER_RECOVERY_SQL = f"""
WITH sent AS (
  SELECT *, CASE WHEN NOT empty_value AND NOT unparsable THEN json(decode(value)) END AS j FROM ({DECODED_MESSAGES_SQL}) AS x
  WHERE event_id IS NULL OR "timestamp" IS NULL OR device_id IS NULL OR reading_value IS NULL
), texts AS (
  SELECT *, trim(json_extract_string(j, '$.timestamp')) AS t, trim(json_extract_string(j, '$.device_id')) AS d, trim(json_extract_string(j, '$.reading_value')) AS r
  FROM sent
), numbers AS (
  SELECT partition, "offset", event_id,
         coalesce("timestamp", CASE WHEN regexp_full_match(t, '{_NUMBER}') THEN TRY_CAST(trunc(TRY_CAST(t AS DECIMAL(38, 18))) AS BIGINT) END) AS "timestamp",
         coalesce(device_id, CASE WHEN regexp_full_match(d, '{_NUMBER}') AND TRY_CAST(d AS DECIMAL(38, 18)) % 1 = 0 THEN TRY_CAST(TRY_CAST(d AS DECIMAL(38, 18)) AS BIGINT) END) AS device_id,
         coalesce(reading_value, CASE WHEN regexp_full_match(r, '{_NUMBER}') THEN TRY_CAST(r AS DOUBLE) END) AS reading_value
  FROM texts
)
SELECT *, CASE WHEN "timestamp" < 1 THEN 'timestamp_min' WHEN device_id < 1 THEN 'device_id_min'
               WHEN isnan(reading_value) OR reading_value NOT BETWEEN 0 AND 100 THEN 'reading_value_between' END AS failed_rule
FROM numbers
WHERE event_id IS NOT NULL AND "timestamp" IS NOT NULL AND device_id IS NOT NULL AND reading_value IS NOT NULL
"""

SENSOR_QUARANTINE_SQL = f"""
SELECT partition, "offset", event_id, "timestamp", device_id, reading_value,
       CASE WHEN "timestamp" < 1 THEN 'timestamp_min' WHEN device_id < 1 THEN 'device_id_min' ELSE 'reading_value_between' END AS failed_rule
FROM ({COMPLETE_READINGS_SQL}) AS c
WHERE "timestamp" < 1 OR device_id < 1 OR isnan(reading_value) OR reading_value < 0 OR reading_value > 100
"""

EVENT_DEDUP_STREAM_SQL = f"""
SELECT r.partition, r."offset", event_id, r."timestamp", r.device_id, r.reading_value FROM (
  SELECT event_id, arg_min(struct_pack(partition := partition, "offset" := "offset", "timestamp" := "timestamp",
                                       device_id := device_id, reading_value := reading_value),
                           (msg_ts, partition, "offset")) AS r
  FROM ({COMPLETE_READINGS_SQL}) AS c GROUP BY event_id
) AS x
"""

DEVICE_HOURLY_STATS_STREAM_SQL = f"""
SELECT device_id, make_timestamp(("timestamp" // 3600) * 3600 * 1000000) AS window_start, count(*) AS readings,
       avg(reading_value) AS avg_reading, min(reading_value) AS min_reading, max(reading_value) AS max_reading
FROM ({VALID_READINGS_SQL}) AS v GROUP BY ALL
"""

_USABLE_READINGS_SQL = f"""
SELECT * FROM ({DECODED_MESSAGES_SQL}) AS d WHERE device_id IS NOT NULL AND reading_value IS NOT NULL AND NOT isnan(reading_value)
"""

DEVICE_FEATURE_STREAM_SQL = f"""
SELECT device_id,
       list_reduce(list_prepend(0.0, list(reading_value ORDER BY msg_ts, partition, "offset")), lambda a, x: (a + x) / 2) AS avg_reading,
       greatest(0.0, max(reading_value)) AS max_reading,
       arg_max(coalesce("timestamp", 0), (msg_ts, partition, "offset")) AS "timestamp"
FROM ({_USABLE_READINGS_SQL}) AS u GROUP BY device_id
"""

DEVICE_AVERAGE_LITERAL_SQL = f"""
SELECT device_id,
       list_reduce(list_prepend(0.0, list(reading_value ORDER BY msg_ts, partition, "offset")),
                   lambda a, x: CASE WHEN a = 0 THEN x / 2 ELSE a / 2 END) AS avg_reading
FROM ({_USABLE_READINGS_SQL}) AS u GROUP BY device_id
"""

_CURRENT_FEATURES_SQL = """
SELECT device_id, CAST(r.a AS DOUBLE) AS avg_reading, CAST(r.m AS DOUBLE) AS max_reading FROM (
  SELECT device_id, arg_max(struct_pack(a := avg_reading, m := max_reading), ("timestamp", created_ts)) AS r
  FROM feature_rows GROUP BY device_id
) AS x
"""

_ENRICHED_SQL = f"""
SELECT d.partition, d."offset", d.msg_ts, d.device_id, d.reading_value AS original_reading,
       CASE WHEN f.max_reading IS NOT NULL AND f.max_reading <> 0 THEN round_even(d.reading_value / f.max_reading * 10000, 0) / 10000 END AS normalized_reading,
       f.avg_reading
FROM ({DECODED_MESSAGES_SQL}) AS d LEFT JOIN ({_CURRENT_FEATURES_SQL}) AS f ON f.device_id = d.device_id
WHERE d.device_id IS NOT NULL AND d.reading_value IS NOT NULL
"""

FEATURE_ENRICHMENT_STREAM_SQL = f"""
SELECT partition, "offset", device_id, original_reading, normalized_reading, avg_reading FROM ({_ENRICHED_SQL}) AS e
"""

READINGS_ABOVE_STORED_MAX_SQL = f"""
SELECT device_id, count(*) AS records, max(normalized_reading) AS max_normalized
FROM ({_ENRICHED_SQL}) AS e WHERE normalized_reading IS NOT NULL AND NOT isnan(normalized_reading) AND normalized_reading > 1
GROUP BY device_id
"""

ENRICHED_BACKLOG_READ_SQL = f"""
SELECT seq, (SELECT count(*) FROM ({_ENRICHED_SQL}) AS c) AS backlog, device_id, original_reading, normalized_reading, avg_reading FROM (
  SELECT *, row_number() OVER (ORDER BY msg_ts, partition, "offset") AS seq FROM ({_ENRICHED_SQL}) AS e
) AS r WHERE seq = 1
"""

DOCUMENT_ARCHIVE_SQL = f"""
SELECT device_id, reading_value, coalesce("timestamp", 1775001600) AS "timestamp"
FROM ({DECODED_MESSAGES_SQL}) AS d WHERE device_id IS NOT NULL AND reading_value IS NOT NULL
"""

SENSOR_POINTS_SQL = f"""
SELECT partition, "offset", 'sensor_readings' AS measurement, CAST(device_id AS VARCHAR) AS device_id, 'reading_value' AS field,
       reading_value AS value, make_timestamp(coalesce("timestamp", 1775001600) * 1000000) AS time
FROM ({DECODED_MESSAGES_SQL}) AS d WHERE device_id IS NOT NULL AND reading_value IS NOT NULL
"""

TIMESERIES_EXPORT_SQL = f"""
SELECT 'sensor_readings' AS measurement, CAST(device_id AS VARCHAR) AS device_id, make_timestamp(t * 1000000) AS time,
       arg_max(reading_value, (msg_ts, partition, "offset")) AS reading_value
FROM (SELECT *, coalesce("timestamp", 1775001600) AS t FROM ({DECODED_MESSAGES_SQL}) AS d
      WHERE device_id IS NOT NULL AND reading_value IS NOT NULL) AS p
WHERE t >= 1774915200 - 86400 AND t < 1774915200
GROUP BY device_id, t
"""

DEVICE_SILENCE_ALERTS_SQL = f"""
WITH m AS (SELECT device_id, epoch_us(msg_ts) AS t FROM ({DECODED_MESSAGES_SQL}) AS x),
k AS (
  SELECT DISTINCT device_id, t, count(*) OVER (PARTITION BY device_id ORDER BY t) AS n, min(t) OVER (PARTITION BY device_id) AS first_t
  FROM m WHERE device_id IS NOT NULL
), due AS (
  SELECT device_id, t, lead(t) OVER (PARTITION BY device_id ORDER BY t) AS next_t, n, t + 5 * (t - first_t) // greatest(n - 1, 1) AS due FROM k
)
SELECT device_id, make_timestamp(t) AS last_seen, make_timestamp(due) AS alert_ts, make_timestamp(next_t) AS resumed_ts
FROM due WHERE n >= 10 AND (next_t IS NULL OR next_t > due) AND due < (SELECT max(t) FROM m)
"""

ANOMALY_RECOVERY_STREAM_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_READINGS_SQL}) AS x),
r AS (
  SELECT a.partition, a."offset", a.device_id, a."timestamp", CASE WHEN n.at <= a."timestamp" + 21600 THEN n.at END AS recovered_at
  FROM (SELECT *, "timestamp" + 1 AS later FROM v WHERE reading_value > 70) AS a
  ASOF LEFT JOIN (SELECT DISTINCT device_id, "timestamp" AS at FROM v WHERE reading_value <= 70) AS n ON a.device_id = n.device_id AND a.later <= n.at
)
SELECT *, recovered_at - "timestamp" AS recovery_seconds FROM r
"""
