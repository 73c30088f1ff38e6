"""Hand-built rows for the rules of each operator, including odd rows."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tidewell.operators import enrichment, monitoring, orders, quality, sensor
from tidewell.operators.features import current_features, device_features
from tidewell.operators.literal_average import literal_average
from tidewell.sources.messages import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def messages(spark, payloads, device_first=False):
    """Message rows with the given payloads (text, bytes or None), one per offset."""
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else bytearray(p.encode() if isinstance(p, str) else p)
        rows.append(("telemetry-raw", 0, 100 + i, T0 + dt.timedelta(seconds=i), value))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def reading(event_id="e", timestamp=1772323200, device_id=7, reading_value=50.0):
    return json.dumps({"event_id": event_id, "timestamp": timestamp, "device_id": device_id, "reading_value": reading_value})


def test_cast_order_columns(spark):
    # Extract rows made up for the test, including badly formatted text.
    extract = spark.createDataFrame(
        [("7", "7", "12.50", "d"), (" 7 ", "\t1.0", "100.", None), ("1.9", "x", "N/A", None), ("x", "n/a", "12,50", None),
         ("3000000000", "-2", "1e5", None), ("99999999999999999999", None, None, None), (None, "+4", ".5", None)],
        "order_id string, customer_id string, amount string, order_date string",
    )
    got = [tuple(r) for r in orders.cast_order_columns(extract).collect()]
    assert got == [
        (7, 7, 12.5, "d"), (7, 1, 100.0, None), (1, None, None, None), (None, None, None, None),
        (3000000000, -2, None, None), (None, None, None, None), (None, 4, 0.5, None),
    ]


def test_typed_gate_and_clean(spark):
    typed = spark.createDataFrame([(1, 1, 10.0, "a"), (1, 1, 10.0, "a"), (2, 2, None, "b")], "order_id bigint, customer_id bigint, amount double, order_date string")
    quality.validation_gate(typed, quality.ORDERS_TYPED)
    clean = orders.clean_orders(typed, T0).orderBy("order_id").collect()
    assert [(r.order_id, r.amount) for r in clean] == [(1, 10.0), (2, 0.0)]
    bad = spark.createDataFrame([(1, 1, 0.0, "a")], typed.schema)
    with pytest.raises(quality.ValidationError) as err:
        quality.validation_gate(bad, quality.ORDERS_TYPED)
    assert err.value.rule == "amount_min"
    no_id = spark.createDataFrame([(None, 1, 5.0, "a")], typed.schema)
    with pytest.raises(quality.ValidationError) as err:
        quality.validation_gate(no_id, quality.ORDERS_TYPED)
    assert err.value.rule == "order_id_not_null"


def test_between_rule_skips_missing_and_counts_nan(spark):
    df = spark.createDataFrame([(0.01,), (0.0,), (None,), (float("nan"),)], "amount double")
    report = quality.suite_report(df, quality.Suite("s", (quality.Between("amount", 0.01, name="amount_min"),))).first()
    assert (report.unexpected_count, report.missing_count, report.element_count) == (1, 2, 4)
    nan_fails = quality.suite_report(df, quality.Suite("s", (quality.Between("amount", 0, 100, nan_fails=True),))).first()
    assert nan_fails.unexpected_count == 1


def test_decode_field_by_field(spark):
    # Payloads made up for the test, deliberately broken in the ways producers break them.
    df = messages(spark, [
        "{bad",
        '{"event_id": "a", "timestamp": 10, "device_id": "7", "reading_value": 1.0}',
        '{"event_id": "a", "timestamp": 1.5, "device_id": 7, "reading_value": 1.0}',
        '{"timestamp": 10, "device_id": 7, "reading_value": 2}',
        '{"event_id": "a", "timestamp": 10, "device_id": 7, "reading_value": NaN}',
        '{"event_id": "a", "timestamp": 10, "device_id": 7, "reading_value": "NaN"}',
        '{"event_id": 5, "timestamp": 10, "device_id": 7, "reading_value": 3}',
        "", None, "[1, 2]",
        '{"reading_value": 5, "unit": "C", "note": "caf\\u00e9 ✓", "event_id": "b", "timestamp": 99999999999999999999, "device_id": 8}',
    ])
    rows = [tuple(r)[2:6] for r in sensor.decode_messages(df).orderBy("offset").collect()]
    nan = rows[4][3]
    assert math.isnan(nan)
    assert rows[:4] == [(None, None, None, None), ("a", 10, None, 1.0), ("a", None, 7, 1.0), (None, 10, 7, 2.0)]
    assert rows[5:] == [("a", 10, 7, None), (None, 10, 7, 3.0), (None,) * 4, (None,) * 4, (None,) * 4, ("b", None, 8, 5.0)]
    reasons = {r.reason: r.messages for r in sensor.malformed_message_counts(df).collect()}
    assert reasons == {"null_or_empty": 2, "unparsable": 2, "missing_event_id": 2, "missing_timestamp": 2,
                       "missing_device_id": 1, "missing_reading_value": 1, "complete": 1}


def test_threshold_and_quarantine(spark):
    df = messages(spark, [reading(reading_value=v) for v in (70.0, 70.01, 100.0, 100.01)] + [reading(timestamp=0), reading(device_id=0, reading_value=-1.0)])
    decoded = sensor.decode_messages(df)
    valid = sensor.valid_readings(decoded)
    assert sorted(r.reading_value for r in sensor.anomalies(valid).collect()) == [70.01, 100.0]
    rules = {r.offset: r.failed_rule for r in sensor.quarantine(decoded).collect()}
    assert rules == {103: "reading_value_between", 104: "timestamp_min", 105: "device_id_min"}


def fold_rows(spark, values):
    return spark.createDataFrame([(7, float(v), i, 0, i) for i, v in enumerate(values)], "device_id bigint, reading_value double, timestamp bigint, partition int, offset bigint")


def test_halving_average_modes(spark):
    got = device_features(fold_rows(spark, [40, 60, 80]), ["timestamp", "offset"], F.col("timestamp")).first()
    assert (got.avg_reading, got.max_reading, got.timestamp, got.readings) == (60.0, 80.0, 2, 3)
    assert device_features(fold_rows(spark, [-5, -2]), ["timestamp", "offset"], F.col("timestamp")).first().max_reading == 0.0
    lit = literal_average(fold_rows(spark, [40, 60, 80]).withColumnRenamed("timestamp", "t"), ["t", "offset"]).first()
    assert lit.avg_reading == 5.0
    lit0 = literal_average(fold_rows(spark, [0, 60, 80]).withColumnRenamed("timestamp", "t"), ["t", "offset"]).first()
    assert lit0.avg_reading == 15.0


def test_normalized_reading(spark):
    readings = spark.createDataFrame(
        [(0, 1, T0, 1, 40.0), (0, 2, T0, 2, 1.0), (0, 3, T0, 3, 5.0), (0, 4, T0, 9, 1.0)],
        "partition int, offset bigint, msg_ts timestamp, device_id bigint, reading_value double",
    )
    feats = spark.createDataFrame([(1, 10.0, 80.0), (2, 1.0, 32.0), (3, 2.0, 0.0)], "device_id bigint, avg_reading double, max_reading double")
    got = {r.offset: r.normalized_reading for r in enrichment.enrich_readings(readings, feats).collect()}
    assert got == {1: 0.5, 2: 0.0312, 3: None, 4: None}


def test_consumer_lag_statuses(spark):
    commits = spark.createDataFrame(
        [("g", "t", 0, 90, T0), ("g", "t", 1, 89, T0), ("g", "t", 0, 95, T0 - dt.timedelta(hours=1))],
        "consumer_group string, topic string, partition int, committed_offset bigint, commit_ts timestamp",
    )
    log = spark.createDataFrame([("t", 0, 99), ("t", 1, 99), ("t", 2, 99)], "topic string, partition int, offset bigint")
    got = {r.partition: (r.lag, r.status) for r in monitoring.consumer_lag(commits, log).collect()}
    assert got == {0: (10, "ok"), 1: (11, "alert"), 2: (None, "no_commit")}


def test_backlog_read(spark):
    recs = spark.createDataFrame(
        [(T0, 0, i, 1, float(i), None, None) for i in range(3)],
        "msg_ts timestamp, partition int, offset bigint, device_id bigint, original_reading double, normalized_reading double, avg_reading double",
    )
    first = enrichment.backlog_read(recs, 0, 1).collect()
    assert [(r.seq, r.backlog, r.original_reading) for r in first] == [(1, 3, 0.0)]
    assert enrichment.backlog_read(recs, 3, 1).collect() == []
    assert enrichment.backlog_read(recs.limit(0)).collect() == []
    later = recs.unionByName(recs.withColumns({"msg_ts": F.expr("msg_ts + INTERVAL 5 MINUTES"), "offset": F.col("offset") + 3}))
    found = enrichment.backlog_read(later, 2, 2).select("seq", "backlog", "original_reading").collect()
    assert sorted(map(tuple, found)) == [(3, 4, 2.0), (4, 4, 0.0)]


def test_current_features_newest_version(spark):
    rows = spark.createDataFrame(
        [(1, 1.0, 2.0, 10, T0), (1, None, 3.0, 12, T0), (1, 5.0, 5.0, 12, T0 - dt.timedelta(days=1)), (2, 1.0, 1.0, 5, T0)],
        "device_id bigint, avg_reading float, max_reading float, timestamp bigint, created_ts timestamp",
    )
    got = {r.device_id: (r.avg_reading, r.max_reading, r.timestamp) for r in current_features(rows).collect()}
    assert got == {1: (None, 3.0, 12), 2: (1.0, 1.0, 5)}


def test_halving_average_with_extreme_readings(spark):
    from tidewell.streaming.features_stream import fold_batch

    def plain(xs):
        a = 0.0
        for x in xs:
            a = (a + x) / 2
        return a

    seqs = {1: [1e300] + [0.5] * 1500, 2: [5.0, float("inf"), 3.0], 3: [float("inf")] + [1.0] * 2000 + [float("-inf")], 4: [2.0] * 3000}
    rows = [(d, x, i) for d, xs in seqs.items() for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "device_id bigint, reading_value double, t bigint")
    got = {r.device_id: r.avg_reading for r in device_features(df, ["t"], F.col("t")).collect()}
    for d, xs in seqs.items():
        want = plain(xs)
        assert (math.isnan(want) and math.isnan(got[d])) or got[d] == want, (d, got[d], want)
    # the streamed fold continues from a previous state of any magnitude
    batch = spark.createDataFrame(
        [(d, x, i, i, T0, 0, i) for d, xs in seqs.items() for i, x in enumerate(xs)],
        "device_id bigint, reading_value double, timestamp bigint, t bigint, msg_ts timestamp, partition int, offset bigint",
    )
    prev = spark.createDataFrame([(1, 1e300, 1e300, 0), (4, float("inf"), 2.0, 0)], "device_id bigint, avg_reading double, max_reading double, timestamp bigint")
    updates, scan = fold_batch(batch, prev)
    got = {r.device_id: r.avg_reading for r in updates.collect()}
    start = {1: 1e300, 4: float("inf")}
    for d, xs in seqs.items():
        a = start.get(d, 0.0)
        for x in xs:
            a = (a + x) / 2
        assert (math.isnan(a) and math.isnan(got[d])) or got[d] == a, (d, got[d], a)
    scan.release()


def test_offset_gaps_inside_across_and_over_empty_blocks(spark):
    offsets = {0: [0, 1, 2, 3, 5, 5, 6, 9, 20, 21], 1: [100, 101, 102, 103], 2: [7]}
    rows = [("t", p, o) for p, offs in offsets.items() for o in offs]
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    want = set()
    for p, offs in offsets.items():
        s = sorted(set(offs))
        want |= {("t", p, a + 1, b - 1, b - a - 1) for a, b in zip(s, s[1:]) if b - a > 1}
    for block in (4, 1 << 20):
        got = {tuple(r) for r in monitoring.offset_gaps(log, block).collect()}
        assert got == want
