"""Property checks on small generated inputs, and checks of the physical plans."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewell.operators import orders, sensor
from tidewell.operators.literal_average import literal_average
from tidewell.operators.quality import ORDERS_TYPED, suite_report
from tidewell.plans import features, sensor as sensor_plans
from tidewell.sources.messages import MESSAGE_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def plain_literal(xs):
    a = 0.0
    for x in xs:
        a = x / 2 if a == 0 else a / 2
    return a


readings = st.lists(
    st.one_of(st.just(0.0), st.floats(-5, 250, allow_nan=False), st.sampled_from([5e-324, 1e-310, 70.0])),
    min_size=1, max_size=400,
)


@SETTINGS
@given(seqs=st.lists(readings, min_size=1, max_size=4), parts=st.integers(1, 12))
def test_literal_average_equals_plain_fold(spark, seqs, parts):
    rows = [(d, x, i) for d, xs in enumerate(seqs) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "device_id bigint, reading_value double, t bigint")
    got = {r.device_id: r.avg_reading for r in literal_average(df, ["t"], num_partitions=parts).collect()}
    assert got == {d: plain_literal(xs) for d, xs in enumerate(seqs)}


order_rows = st.lists(
    st.tuples(st.integers(1, 30), st.one_of(st.none(), st.integers(1, 5)), st.one_of(st.none(), st.floats(0.01, 500, allow_nan=False)), st.sampled_from(["2026-01-01 00:00:00", None])),
    min_size=1, max_size=60,
)


@SETTINGS
@given(rows=order_rows)
def test_dedup_is_idempotent_and_keeps_whole_rows(spark, rows):
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, amount double, order_date string")
    once = orders.dedup_by_key(df, "order_id", ["customer_id", "amount", "order_date"])
    twice = orders.dedup_by_key(once, "order_id", ["customer_id", "amount", "order_date"])
    a, b = sorted(map(tuple, once.collect()), key=repr), sorted(map(tuple, twice.collect()), key=repr)
    assert a == b
    assert {r[0] for r in a} == {r[0] for r in rows}
    assert set(a) <= set(rows)


payloads = st.lists(
    st.one_of(
        st.builds(
            lambda e, t, d, v: json.dumps({"event_id": e, "timestamp": t, "device_id": d, "reading_value": v}),
            st.one_of(st.none(), st.text(min_size=1, max_size=5)), st.one_of(st.none(), st.integers(-5, 2_000_000_000)),
            st.one_of(st.none(), st.integers(-3, 50), st.just("7")), st.one_of(st.none(), st.floats(-20, 300, allow_nan=False)),
        ),
        st.sampled_from(["", "{bad", "[1]", '{"event_id": "x", "timestamp": 5, "device_id": 2, "reading_value": NaN}']),
    ),
    min_size=1, max_size=50,
)


@SETTINGS
@given(values=payloads)
def test_valid_quarantine_and_incomplete_cover_every_message(spark, values):
    # Payloads made up for the test, many of them deliberately malformed.
    rows = [("telemetry-raw", 0, i, T0, bytearray(v.encode())) for i, v in enumerate(values)]
    decoded = sensor.decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    valid = sensor.valid_readings(decoded).count()
    quarantined = sensor.quarantine(decoded).count()
    incomplete = decoded.where(~sensor.is_complete()).count()
    assert valid + quarantined + incomplete == len(values)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_scan_per_suite_report(spark, sf001):
    from tidewell.plans.orders import typed_orders

    plan = plan_of(suite_report(typed_orders(spark, sf001), ORDERS_TYPED))
    assert plan.count("FileScan") == 1


def test_no_python_in_core_plans(spark, sf001):
    for df in (
        sensor_plans.reading_sessions(spark, sf001),
        sensor_plans.device_daily_stats(spark, sf001),
        features.point_in_time_features(spark, sf001),
        features.device_features_backfill(spark, sf001),
    ):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "FlatMapGroupsInPandas" not in plan


def test_time_range_prunes_date_partitions(spark, sf001, tmp_path):
    import re

    from tidewell.operators.timeseries import trailing_range
    from tidewell.plans import DEFAULT_AS_OF
    from tidewell.streaming.storage_streams import to_points

    store = str(tmp_path / "points")
    to_points(sensor.decode_messages(sensor_plans.messages(spark, sf001)), 1775001600).write.partitionBy("date").parquet(store)
    plan = plan_of(trailing_range(spark.read.parquet(store), DEFAULT_AS_OF, 24, "sensor_readings"))
    filters = re.findall(r"PartitionFilters: \[[^\]]*\]", plan)
    assert filters and "2026-03-30" in filters[0] and "2026-03-31" in filters[0]
