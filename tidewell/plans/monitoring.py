"""Named monitoring queries over the commit log and the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import monitoring as ops
from tidewell.sources.messages import read_messages
from tidewell.sources.tables import read_table, table_path


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "sensor_messages"))


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offset_commits").select(
        "consumer_group", "topic", "partition", "committed_offset", "commit_ts"
    )


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.consumer_lag(_commits(spark, data_dir), _messages(spark, data_dir).select("topic", "partition", "offset"))


def lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lag_history(_commits(spark, data_dir), _messages(spark, data_dir).select("topic", "partition", "offset", "msg_ts"))


def lag_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lag_trend_hourly(lag_history(spark, data_dir))


def offset_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.offset_resets(_commits(spark, data_dir))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.offset_gaps(_messages(spark, data_dir))


# Reference SQL (DuckDB), used by the tests.

CONSUMER_LAG_REPORT_SQL = """
WITH latest AS (
  SELECT consumer_group, topic, partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset
  FROM offset_commits GROUP BY ALL
),
parts AS (SELECT DISTINCT topic, partition FROM sensor_messages UNION SELECT DISTINCT topic, partition FROM offset_commits),
groups AS (SELECT DISTINCT consumer_group, topic FROM offset_commits),
ends AS (SELECT topic, partition, max("offset") + 1 AS latest_offset FROM sensor_messages GROUP BY ALL)
SELECT g.consumer_group, g.topic, p.partition, g.topic || '-' || CAST(p.partition AS VARCHAR) AS topic_partition,
       l.committed_offset, coalesce(e.latest_offset, 0) AS latest_offset,
       coalesce(e.latest_offset, 0) - l.committed_offset AS lag,
       CASE WHEN l.committed_offset IS NULL THEN 'no_commit'
            WHEN coalesce(e.latest_offset, 0) - l.committed_offset > 10 THEN 'alert' ELSE 'ok' END AS status
FROM groups g JOIN parts p ON p.topic = g.topic
LEFT JOIN latest l ON l.consumer_group = g.consumer_group AND l.topic = g.topic AND l.partition = p.partition
LEFT JOIN ends e ON e.topic = g.topic AND e.partition = p.partition
"""

LAG_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM offset_commits),
m AS (
  SELECT topic, partition, msg_ts,
         max("offset") OVER (PARTITION BY topic, partition ORDER BY msg_ts, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_max
  FROM sensor_messages
)
SELECT c.consumer_group, c.topic, c.partition, c.commit_ts, c.committed_offset,
       m.run_max + 1 AS log_end, m.run_max + 1 - c.committed_offset AS lag
FROM c ASOF LEFT JOIN m ON c.topic = m.topic AND c.partition = m.partition AND c.commit_ts >= m.msg_ts
"""

OFFSET_RESETS_SQL = """
SELECT consumer_group, topic, partition, commit_ts, committed_offset, previous_offset FROM (
  SELECT *, lag(committed_offset) OVER (PARTITION BY consumer_group, topic, partition ORDER BY commit_ts, committed_offset) AS previous_offset
  FROM (SELECT DISTINCT * FROM offset_commits) AS d
) AS x WHERE committed_offset < previous_offset
"""

OFFSET_GAP_REPORT_SQL = """
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing FROM (
  SELECT topic, partition, "offset", lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
  FROM (SELECT DISTINCT topic, partition, "offset" FROM sensor_messages) AS d
) AS x WHERE "offset" - prev > 1
"""

LAG_TREND_HOURLY_SQL = f"""
SELECT consumer_group, topic, partition, make_timestamp((epoch_us(commit_ts) // 3600000000) * 3600000000) AS hour,
       count(*) AS commits, max(lag) AS max_lag, arg_max(lag, (commit_ts, committed_offset)) AS last_lag
FROM ({LAG_HISTORY_SQL}) AS h GROUP BY ALL
"""
