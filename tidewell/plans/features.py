"""Named batch queries of the device feature view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import features as ops
from tidewell.plans.sensor import VALID_READINGS_SQL, valid
from tidewell.session import run_dir
from tidewell.sinks.versioned import read_latest, upsert_version
from tidewell.sources.tables import read_table

EVENT_ORDER = ["timestamp", "event_id", "partition", "offset"]
ARRIVAL_ORDER = ["msg_ts", "partition", "offset"]


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_features(feature_rows(spark, data_dir))


def current_device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest log upserted into a versioned feature table (newest version per device wins),
    read back from the newest committed version."""
    table = f"{run_dir(spark, 'device_features')}/table"
    rows = feature_rows(spark, data_dir).select(
        "device_id", F.col("avg_reading").cast("double"), F.col("max_reading").cast("double"), "timestamp", "created_ts"
    )
    upsert_version(spark, table, lambda prev, new: ops.upsert_features(prev, new, ["timestamp", "created_ts"]), rows)
    return read_latest(spark, table).select(*ops.FEATURE_COLUMNS)


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lookup_features(read_table(spark, data_dir, "device_labels"), current(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.point_in_time_features(valid(spark, data_dir), feature_rows(spark, data_dir))


def stale_feature_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stale_devices(current(spark, data_dir), valid(spark, data_dir))


def feature_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.feature_version_audit(feature_rows(spark, data_dir))


def device_features_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features recomputed from every valid reading in event-time order."""
    return ops.device_features(valid(spark, data_dir), EVENT_ORDER, F.col("timestamp"))


# Reference SQL (DuckDB), used by the tests.

CURRENT_DEVICE_FEATURES_SQL = """
SELECT device_id, CAST(r.a AS DOUBLE) AS avg_reading, CAST(r.m AS DOUBLE) AS max_reading, r.t AS "timestamp" FROM (
  SELECT device_id, arg_max(struct_pack(a := avg_reading, m := max_reading, t := "timestamp"), ("timestamp", created_ts)) AS r
  FROM feature_rows GROUP BY device_id
) AS x
"""

FEATURE_LOOKUP_SQL = f"""
SELECT l.device_id, f.avg_reading, f.max_reading, f."timestamp"
FROM device_labels l LEFT JOIN ({CURRENT_DEVICE_FEATURES_SQL}) AS f ON f.device_id = l.device_id
"""

STALE_FEATURE_DEVICES_SQL = f"""
WITH v AS (
  SELECT device_id, max("timestamp") AS last_reading FROM (
    SELECT CASE WHEN json_type(j, '$.device_id') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.device_id') AS BIGINT) END AS device_id,
           CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS "timestamp",
           CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN 1 END AS has_event,
           CASE WHEN json_type(j, '$.reading_value') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(json_extract_string(j, '$.reading_value') AS DOUBLE) END AS rv
    FROM (SELECT CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                      THEN json(decode(value)) END AS j FROM sensor_messages) AS m
  ) AS d
  WHERE has_event = 1 AND "timestamp" >= 1 AND device_id >= 1 AND rv IS NOT NULL AND NOT isnan(rv) AND rv BETWEEN 0 AND 100
  GROUP BY device_id
)
SELECT f.device_id, f."timestamp" AS feature_timestamp, v.last_reading, v.last_reading - f."timestamp" AS staleness
FROM ({CURRENT_DEVICE_FEATURES_SQL}) AS f JOIN v ON v.device_id = f.device_id
WHERE v.last_reading - f."timestamp" > 3600
"""

FEATURE_VERSION_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT device_id, avg_reading, max_reading, "timestamp", created_ts FROM feature_rows),
per_dev AS (
  SELECT device_id, count(*) AS versions, count_if(avg_reading IS NULL OR max_reading IS NULL) AS null_values
  FROM feature_rows GROUP BY device_id
),
dist AS (SELECT device_id, count(*) AS n_distinct, count(DISTINCT "timestamp") AS n_ts FROM d GROUP BY device_id),
late AS (
  SELECT a.device_id, count(*) AS out_of_order FROM d a
  WHERE EXISTS (SELECT 1 FROM d b WHERE b.device_id = a.device_id AND b."timestamp" > a."timestamp" AND a.created_ts > b.created_ts)
  GROUP BY a.device_id
)
SELECT p.device_id, p.versions, p.versions - s.n_distinct AS repeated_rows, s.n_distinct - s.n_ts AS tied_timestamps,
       coalesce(l.out_of_order, 0) AS out_of_order, p.null_values
FROM per_dev p JOIN dist s USING (device_id) LEFT JOIN late l USING (device_id)
"""

DEVICE_FEATURES_BACKFILL_SQL = f"""
SELECT device_id,
       list_reduce(list_prepend(0.0, list(reading_value ORDER BY "timestamp", event_id, partition, "offset")), lambda a, x: (a + x) / 2) AS avg_reading,
       greatest(0.0, max(reading_value)) AS max_reading,
       max("timestamp") AS "timestamp",
       count(*) AS readings
FROM ({VALID_READINGS_SQL}) AS v GROUP BY device_id
"""

POINT_IN_TIME_FEATURES_SQL = f"""
WITH f AS (
  SELECT device_id, "timestamp", arg_max(struct_pack(a := avg_reading, m := max_reading), created_ts) AS r
  FROM feature_rows GROUP BY device_id, "timestamp"
)
SELECT v.partition, v."offset", v.device_id, v."timestamp", f."timestamp" AS feature_timestamp,
       CAST(f.r.a AS DOUBLE) AS avg_reading, CAST(f.r.m AS DOUBLE) AS max_reading
FROM ({VALID_READINGS_SQL}) AS v ASOF LEFT JOIN f ON v.device_id = f.device_id AND v."timestamp" >= f."timestamp"
"""
