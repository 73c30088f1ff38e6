"""Days, hours and minutes are UTC whatever the session time zone is."""

import pytest

from tests.support import diff, duck, duck_rows, spark_rows
from tidewell.plans import monitoring, orders, sensor, streams

CASES = [
    (sensor.device_daily_stats, sensor.DEVICE_DAILY_STATS_SQL),
    (sensor.message_throughput_per_minute, sensor.MESSAGE_THROUGHPUT_PER_MINUTE_SQL),
    (sensor.late_event_report, sensor.LATE_EVENT_REPORT_SQL),
    (sensor.silent_devices, sensor.SILENT_DEVICES_SQL),
    (streams.device_hourly_stats_stream, streams.DEVICE_HOURLY_STATS_STREAM_SQL),
    (streams.timeseries_export, streams.TIMESERIES_EXPORT_SQL),
    (orders.orders_etl, orders.ORDERS_ETL_SQL),
    (monitoring.lag_trend_hourly, monitoring.LAG_TREND_HOURLY_SQL),
]


@pytest.fixture
def new_york_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_utc_results_in_another_session_zone(new_york_session, sf001, query, sql):
    got, want = spark_rows(query(new_york_session, sf001), 8), duck_rows(duck(sf001), sql, 8)
    assert got == want, diff(got, want)
