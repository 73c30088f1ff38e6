"""Named batch queries over the sensor message log, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import readings as rd
from tidewell.operators import sensor as ops
from tidewell.operators.failing_together import failing_together
from tidewell.operators.level_shifts import level_shifts
from tidewell.operators.quality import SENSOR, suite_report
from tidewell.plans import DEFAULT_AS_OF
from tidewell.sources.messages import read_messages
from tidewell.sources.tables import table_path


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "sensor_messages"))


def decoded(spark: SparkSession, data_dir: str, keep_value: bool = False) -> DataFrame:
    return ops.decode_messages(messages(spark, data_dir), keep_value)


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.valid_readings(decoded(spark, data_dir))


def decode_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(spark, data_dir)


def malformed_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.malformed_message_counts(messages(spark, data_dir))


def payload_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.payload_key_sets(messages(spark, data_dir))


def sensor_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    complete = decoded(spark, data_dir).where(ops.is_complete())
    return suite_report(complete, SENSOR).select("rule_order", "rule", "success", "element_count", "unexpected_count")


def device_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.device_daily_stats(valid(spark, data_dir))


def anomaly_counts_by_device_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.anomaly_counts_by_device_day(valid(spark, data_dir))


def top_anomalous_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.top_anomalous_devices(rd.anomaly_counts_by_device_day(valid(spark, data_dir)))


def approx_device_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.device_quantiles(valid(spark, data_dir))


def approx_distinct_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.distinct_devices_per_day(valid(spark, data_dir))


def hot_device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.hot_devices(decoded(spark, data_dir))


def message_throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.message_throughput(messages(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.late_event_report(decoded(spark, data_dir))


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.repeated_event_ids(decoded(spark, data_dir, keep_value=True))


def silent_devices(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return rd.silent_devices(valid(spark, data_dir), as_of)


def reading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.reading_sessions(valid(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.anomaly_episodes(valid(spark, data_dir))


def quarantine_by_rule_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.quarantine_by_rule_day(ops.quarantine(decoded(spark, data_dir), keep=("msg_ts",)))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests. Decoding by JSON token type: event_id must be a
# string, timestamp and device_id integers within 64 bits, reading_value any number (NaN kept).
# ---------------------------------------------------------------------------------------------

def device_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_shifts(valid(spark, data_dir))


def devices_failing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return failing_together(ops.anomalies(valid(spark, data_dir)))


DECODED_MESSAGES_SQL = r"""
SELECT partition, "offset",
  CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN json_extract_string(j, '$.event_id') END AS event_id,
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS "timestamp",
  CASE WHEN json_type(j, '$.device_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.device_id') AS BIGINT) END AS device_id,
  CASE WHEN json_type(j, '$.reading_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.reading_value') AS DOUBLE) END AS reading_value,
  msg_ts,
  empty_value,
  j IS NULL AND NOT empty_value AS unparsable,
  value
FROM (
  SELECT partition, "offset", msg_ts, value,
         value IS NULL OR octet_length(value) = 0 AS empty_value,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT' THEN json(decode(value)) END AS j
  FROM sensor_messages
) AS m
"""

DECODE_SENSOR_MESSAGES_SQL = f"""
SELECT partition, "offset", event_id, "timestamp", device_id, reading_value, msg_ts FROM ({DECODED_MESSAGES_SQL}) AS d
"""

COMPLETE_READINGS_SQL = f"""
SELECT * FROM ({DECODED_MESSAGES_SQL}) AS d
WHERE event_id IS NOT NULL AND "timestamp" IS NOT NULL AND device_id IS NOT NULL AND reading_value IS NOT NULL
"""

VALID_READINGS_SQL = f"""
SELECT * FROM ({COMPLETE_READINGS_SQL}) AS c
WHERE "timestamp" >= 1 AND device_id >= 1 AND NOT isnan(reading_value) AND reading_value BETWEEN 0 AND 100
"""

MALFORMED_MESSAGE_COUNTS_SQL = f"""
WITH r AS (
  SELECT CASE WHEN empty_value THEN 'null_or_empty' WHEN unparsable THEN 'unparsable'
              WHEN event_id IS NULL THEN 'missing_event_id' WHEN "timestamp" IS NULL THEN 'missing_timestamp'
              WHEN device_id IS NULL THEN 'missing_device_id' WHEN reading_value IS NULL THEN 'missing_reading_value'
              ELSE 'complete' END AS reason
  FROM ({DECODED_MESSAGES_SQL}) AS d
),
reasons(reason) AS (VALUES ('null_or_empty'), ('unparsable'), ('missing_event_id'), ('missing_timestamp'),
                           ('missing_device_id'), ('missing_reading_value'), ('complete'))
SELECT reasons.reason, count(r.reason) AS messages FROM reasons LEFT JOIN r ON r.reason = reasons.reason GROUP BY reasons.reason
"""

PAYLOAD_KEY_SETS_SQL = """
SELECT keys, count(*) AS messages FROM (
  SELECT CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT'
              THEN list_sort(list_distinct(json_keys(json(decode(value))))) END AS keys
  FROM sensor_messages
) AS k GROUP BY keys
"""

SENSOR_SUITE_REPORT_SQL = f"""
WITH c AS (
  SELECT count(*) AS n, count_if("timestamp" < 1) AS ts_bad, count_if(device_id < 1) AS dev_bad,
         count_if(isnan(reading_value) OR reading_value < 0 OR reading_value > 100) AS rv_bad
  FROM ({COMPLETE_READINGS_SQL}) AS x
)
SELECT 1 AS rule_order, 'event_id_not_null' AS rule, true AS success, n AS element_count, 0 AS unexpected_count FROM c
UNION ALL SELECT 2, 'timestamp_min', ts_bad = 0, n, ts_bad FROM c
UNION ALL SELECT 3, 'device_id_min', dev_bad = 0, n, dev_bad FROM c
UNION ALL SELECT 4, 'reading_value_between', rv_bad = 0, n, rv_bad FROM c
"""

DEVICE_DAILY_STATS_SQL = f"""
SELECT device_id, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day, count(*) AS readings,
       avg(reading_value) AS avg_reading, min(reading_value) AS min_reading, max(reading_value) AS max_reading
FROM ({VALID_READINGS_SQL}) AS v GROUP BY ALL
"""

ANOMALY_COUNTS_BY_DEVICE_DAY_SQL = f"""
SELECT device_id, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day, count(*) AS readings,
       count_if(reading_value > 70.0) AS anomalies, count_if(reading_value > 70.0) / count(*) AS share
FROM ({VALID_READINGS_SQL}) AS v GROUP BY ALL
"""

TOP_ANOMALOUS_DEVICES_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, device_id, anomalies FROM (
  SELECT day, device_id, anomalies, row_number() OVER (PARTITION BY day ORDER BY anomalies DESC, device_id) AS rank
  FROM ({ANOMALY_COUNTS_BY_DEVICE_DAY_SQL}) AS a WHERE anomalies >= 1
) AS r WHERE rank <= 10
"""

APPROX_DISTINCT_DEVICES_PER_DAY_SQL = f"""
SELECT CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day, count(DISTINCT device_id) AS devices, count(*) AS readings
FROM ({VALID_READINGS_SQL}) AS v GROUP BY ALL
"""

HOT_DEVICE_REPORT_SQL = f"""
WITH d AS (SELECT device_id, count(*) AS messages FROM ({DECODED_MESSAGES_SQL}) AS x WHERE device_id IS NOT NULL GROUP BY device_id)
SELECT device_id, messages, messages / (SELECT sum(messages) FROM d) AS share FROM d
WHERE messages / (SELECT sum(messages) FROM d) >= 0.01
"""

MESSAGE_THROUGHPUT_PER_MINUTE_SQL = """
SELECT topic, partition, make_timestamp((epoch_us(msg_ts) // 60000000) * 60000000) AS minute,
       count(*) AS messages, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes
FROM sensor_messages GROUP BY ALL
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT CAST(make_timestamp(epoch_us(msg_ts)) AS DATE) AS day, count(*) AS readings,
       count_if(lateness > 600) AS late_10m, count_if(lateness > 86400) AS late_1d, count_if(lateness < 0) AS ahead,
       max(lateness) AS max_lateness
FROM (SELECT msg_ts, CAST(floor(epoch_us(msg_ts) / 1000000) AS BIGINT) - "timestamp" AS lateness FROM ({COMPLETE_READINGS_SQL}) AS c) AS l
GROUP BY ALL
"""

REPEATED_EVENT_IDS_SQL = f"""
SELECT event_id, count(*) AS deliveries, min(msg_ts) AS first_msg_ts, max(msg_ts) AS last_msg_ts,
       count(DISTINCT value) AS distinct_payloads
FROM ({DECODED_MESSAGES_SQL}) AS d WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

SILENT_DEVICES_SQL = f"""
SELECT device_id, make_timestamp(max("timestamp") FILTER (WHERE "timestamp" < 1774828800) * 1000000) AS last_seen
FROM ({VALID_READINGS_SQL}) AS v GROUP BY device_id
HAVING count_if("timestamp" < 1774828800) > 0 AND count_if("timestamp" >= 1774828800 AND "timestamp" < 1774915200) = 0
"""

READING_SESSIONS_SQL = f"""
WITH v AS (
  SELECT device_id, "timestamp", lag("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp", partition, "offset") AS prev
  FROM ({VALID_READINGS_SQL}) AS x
),
s AS (
  SELECT device_id, "timestamp",
         sum(CASE WHEN prev IS NULL OR "timestamp" - prev > 1800 THEN 1 ELSE 0 END)
           OVER (PARTITION BY device_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM v
)
SELECT device_id, make_timestamp(min("timestamp") * 1000000) AS session_start, make_timestamp(max("timestamp") * 1000000) AS session_end,
       count(*) AS readings
FROM s GROUP BY device_id, session
"""

ANOMALY_EPISODES_SQL = f"""
WITH v AS (
  SELECT device_id, "timestamp", reading_value, reading_value > 70.0 AS hot,
         sum(CASE WHEN reading_value > 70.0 THEN 0 ELSE 1 END)
           OVER (PARTITION BY device_id ORDER BY "timestamp", partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM ({VALID_READINGS_SQL}) AS x
)
SELECT device_id, make_timestamp(min("timestamp") * 1000000) AS episode_start, make_timestamp(max("timestamp") * 1000000) AS episode_end,
       count(*) AS readings, max(reading_value) AS peak_reading
FROM v WHERE hot GROUP BY device_id, run
"""

QUARANTINE_BY_RULE_DAY_SQL = f"""
SELECT CASE WHEN "timestamp" < 1 THEN 'timestamp_min' WHEN device_id < 1 THEN 'device_id_min' ELSE 'reading_value_between' END AS failed_rule,
       CAST(make_timestamp(epoch_us(msg_ts)) AS DATE) AS day, count(*) AS readings
FROM ({COMPLETE_READINGS_SQL}) AS c
WHERE "timestamp" < 1 OR device_id < 1 OR isnan(reading_value) OR reading_value < 0 OR reading_value > 100
GROUP BY ALL
"""

DEVICES_FAILING_TOGETHER_SQL = f"""
WITH h AS (SELECT DISTINCT device_id, "timestamp" // 3600 AS hour FROM ({VALID_READINGS_SQL}) AS v WHERE reading_value > 70),
n AS (SELECT device_id, count(*) AS hours FROM h GROUP BY device_id),
p AS (SELECT a.device_id AS device_a, b.device_id AS device_b, count(*) AS shared_hours FROM h AS a JOIN h AS b ON a.hour = b.hour AND a.device_id < b.device_id GROUP BY ALL)
SELECT device_a, device_b, shared_hours, shared_hours / (a.hours + b.hours - shared_hours) AS similarity
FROM p JOIN n AS a ON a.device_id = device_a JOIN n AS b ON b.device_id = device_b
WHERE shared_hours >= 3 AND 10 * shared_hours >= a.hours + b.hours - shared_hours
"""
