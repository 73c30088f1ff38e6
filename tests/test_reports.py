"""Reports over several jobs."""

from tests.support import diff, duck, duck_rows, spark_rows
from tidewell.plans import reports


def test_promised_rules_match_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        got, want = spark_rows(reports.promised_rules_report(spark, folder)), duck_rows(duck(folder), reports.PROMISED_RULES_REPORT_SQL)
        assert got == want, diff(got, want)


def test_drift_is_zero_where_readings_arrive_in_order(spark, sf001):
    drift = reports.feature_drift(spark, sf001).cache()
    assert drift.count() == drift.select("device_id").distinct().count() > 0
    assert 0 < drift.where("order_diff > 0").count() < drift.where("order_diff = 0").count()
    assert drift.where("max_diff < 0 OR timestamp_diff < 0 OR order_diff < 0").count() == 0
