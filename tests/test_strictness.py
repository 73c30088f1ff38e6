"""Inputs that are allowed but rare: strict payloads, far-future times, very large amounts."""

import pytest
from pyspark.sql import functions as F

from tests.support import spark_rows
from tidewell.functions.payload import decode_reading, object_keys, repair_reading
from tidewell.operators.orders import conform_warehouse, customer_totals
from tidewell.operators.readings import late_event_report
from tidewell.operators.sensor import malformed_message_counts
from tidewell.plans.sensor_platform import main as run_platform_job
from tidewell.plans.streams import recover_dead_letters
from tidewell.session import run_dir
from tidewell.sinks.fs import list_names
from tidewell.sinks.versioned import committed_versions, read_latest
from tidewell.sources.messages import MESSAGE_SCHEMA, stream_messages
from tidewell.streaming.runner import finish
from tidewell.streaming.sensor_job import start_sensor_job
from tidewell.streaming.windows_stream import hourly_quality, hourly_stats, start_hourly_stats, start_quality_monitor

# Made-up payloads, some deliberately broken.
GOOD = '{"event_id":"a","timestamp":5,"device_id":1,"reading_value":2}'
PAYLOADS = {
    GOOD: ("a", 5, 1, 2.0),
    '{"event_id":5,"x":{"event_id":"t"},"timestamp":5,"device_id":1,"reading_value":1}': (None, 5, 1, 1.0),
    '{"event_id":"a","timestamp":5,"device_id":1,"reading_value":NaN,"x":{"reading_value":"z"}}': ("a", 5, 1, "NaN"),
    '{"event_id":"a","timestamp":5,"device_id":1,"reading_value":"NaN"}': ("a", 5, 1, None),
    '{"event_id":"Infinity","timestamp":5,"device_id":1,"reading_value":3}': ("Infinity", 5, 1, 3.0),
    '{"event_id":"a","timestamp":5,"device_id":1,"reading_value":Infinity}': (None,) * 4,
    GOOD + " trailing": (None,) * 4,
    GOOD + GOOD: (None,) * 4,
    GOOD + "," + GOOD: (None,) * 4,
    GOOD + "}": (None,) * 4,
    GOOD + "]": (None,) * 4,
    GOOD + ',"x":1': (None,) * 4,
    GOOD + ',"x":[1': (None,) * 4,
    GOOD + "],[" + GOOD: (None,) * 4,
    '{},"message":' + GOOD: (None,) * 4,
    "[" + GOOD + "]": (None,) * 4,
    " " + GOOD + " \n": ("a", 5, 1, 2.0),
    GOOD[:-1] + ',"x":{"y":"}"}}': ("a", 5, 1, 2.0),
}


def test_payloads_are_one_object_with_typed_fields(spark):
    df = spark.createDataFrame([(t,) for t in PAYLOADS], "t string").select("t", decode_reading(F.col("t")).alias("r"))
    assert spark_rows(df.select("t", "r.*")) == {(t, *r): 1 for t, r in PAYLOADS.items()}


def test_broken_payloads_are_counted_and_have_no_keys(spark):
    df = spark.createDataFrame([(t.encode(),) for t in PAYLOADS], "value binary")
    broken = {t for t, r in PAYLOADS.items() if r == (None,) * 4 and "Infinity" not in t}
    keys = {r["t"]: r["k"] for r in df.select(F.col("value").cast("string").alias("t"), object_keys(F.col("value")).alias("k")).collect()}
    assert {t for t, k in keys.items() if k is None} - {t for t in keys if "Infinity" in t} == broken
    counts = {r["reason"]: r["messages"] for r in malformed_message_counts(df).collect()}
    assert counts["unparsable"] == sum(k is None for k in keys.values())


# Made-up payloads with numbers sent as text or with fractions.
REPAIRED = {
    '{"event_id":"a","timestamp":"17.9","device_id":"7.0","reading_value":" 12.5 "}': ("a", 17, 7, 12.5),
    '{"event_id":"a","timestamp":-17.9,"device_id":7.5,"reading_value":"NaN"}': ("a", -17, None, None),
    '{"event_id":"a","timestamp":1.7e9,"device_id":"1e3","reading_value":"0x1"}': ("a", 1_700_000_000, 1000, None),
    '{"event_id":5,"timestamp":"9223372036854775807","device_id":"9223372036854775808","reading_value":NaN}': (None, 2**63 - 1, None, "NaN"),
    '{"event_id":"a","timestamp":"12","device_id":"3","reading_value":"4"} trailing': (None,) * 4,
}


def test_numbers_sent_as_text_are_repaired(spark):
    df = spark.createDataFrame([(t,) for t in REPAIRED], "t string").select("t", repair_reading(F.col("t")).alias("r"))
    assert spark_rows(df.select("t", "r.*")) == {(t, *r): 1 for t, r in REPAIRED.items()}


def test_keys_are_spelled_as_sent(spark):
    df = spark.createDataFrame([('{"x:NaN":NaN,"N":[NaN, "NaN"]}',)], "t string")
    assert df.select(object_keys(F.col("t"))).first()[0] == ["x:NaN", "N"]


def _messages(spark, rows):
    values = [("t", 0, i, None, f'{{"event_id":"e{i}","timestamp":{t},"device_id":1,"reading_value":{v}}}'.encode()) for i, t, v in rows]
    return spark.createDataFrame(values, MESSAGE_SCHEMA).withColumn("msg_ts", F.timestamp_seconds(F.lit(1_770_000_000))).coalesce(1)


def test_hourly_stream_counts_readings_after_a_far_future_one(spark):
    work = run_dir(spark, "far-future")
    for rows in ([(0, 4_102_444_800, 9.0)], [(1, 1_770_000_000, 1.0), (2, 1_770_000_001, 2.0)], [(3, 1_770_000_002, 6.0)]):
        _messages(spark, rows).write.mode("append").parquet(f"{work}/source")
        finish([start_hourly_stats(stream_messages(spark, f"{work}/source"), f"{work}/out")])
    found = {r["readings"]: (r["avg_reading"], r["min_reading"], r["max_reading"]) for r in hourly_stats(spark, f"{work}/out").collect()}
    assert found == {1: (9.0, 9.0, 9.0), 3: (3.0, 1.0, 6.0)}


def test_recovered_readings_are_delivered_once(spark):
    work = run_dir(spark, "recover")
    _messages(spark, [(0, 5, 1), (1, 5, '"2"'), (2, 5, '"200"'), (3, 5, '"?"')]).write.parquet(f"{work}/source")
    source = stream_messages(spark, f"{work}/source")
    finish(start_sensor_job(source, f"{work}/out", ("clean", "quarantine"), shared_decode=True))
    for _ in range(2):
        recover_dead_letters(spark.read.parquet(f"{work}/source"), f"{work}/out")
    offsets = [sorted(r["offset"] for r in spark.read.parquet(f"{work}/out/{n}").collect()) for n in ("clean", "quarantine", "dead_letters")]
    assert offsets == [[0, 1], [2], [3]]


def test_repeats_are_counted_across_batches(spark):
    work = run_dir(spark, "quality")
    hour = F.expr("INTERVAL 1 HOUR")
    first, later = _messages(spark, [(0, 5, 1), (1, 5, 99)]), _messages(spark, [(0, 5, 1), (2, 5, 101), (3, 5, "null")])
    # the earlier messages arrive last
    for batch in (later.withColumn("msg_ts", F.col("msg_ts") + hour), first):
        batch.write.mode("append").parquet(f"{work}/source")
        finish([start_quality_monitor(stream_messages(spark, f"{work}/source"), f"{work}/out")])
    found = [tuple(r)[1:] for r in hourly_quality(spark, f"{work}/out").orderBy("hour").collect()]
    assert found == [(2, 0, 0, 2, 1, 0), (3, 1, 1, 1, 0, 1)]


def test_platform_jobs_restart_and_report_failure(spark):
    work = run_dir(spark, "platform")
    for rows in ([(0, 5, 1)], [(1, 5, 99)]):
        _messages(spark, rows).write.mode("append").parquet(f"{work}/source")
        for job in ("points", "documents"):
            assert run_platform_job([job, "--messages", f"{work}/source", "--out", work, "--now", "2026-04-01T00:00:00"]) == 0
    assert spark.read.parquet(f"{work}/points/store").count() == 2
    assert spark.read.option("header", "true").csv(f"{work}/documents/archive/iot_data_20260401_000000.csv").count() == 2
    assert run_platform_job(["enrichment", "--messages", f"{work}/source", "--out", work]) == 1


def test_feature_table_keeps_three_versions_over_runs(spark):
    work = run_dir(spark, "feature-runs")
    for i in range(5):
        _messages(spark, [(i, 5 + i, 10.0 * i)]).write.mode("append").parquet(f"{work}/source")
        assert run_platform_job(["features", "--messages", f"{work}/source", "--out", work]) == 0
    table = f"{work}/features/table"
    assert committed_versions(spark, table) == [2, 3, 4]
    assert len(list_names(spark, table)) == 3
    assert read_latest(spark, table).first()["max_reading"] == 40.0


def test_amounts_beyond_decimals(spark):
    clean = spark.createDataFrame([(1, 1, 1e30), (2, 1, 1.5), (3, 2, 0.1), (4, 2, 0.2)], "order_id long, customer_id long, amount double")
    assert spark_rows(customer_totals(clean)) == {(1, 1e30, 2): 1, (2, 0.3, 2): 1}
    stamped = clean.withColumn("processed_timestamp", F.current_timestamp())
    assert conform_warehouse(stamped.where("amount < 2")).count() == 3
    with pytest.raises(Exception, match="does not fit"):
        conform_warehouse(stamped).collect()


def test_lateness_of_the_smallest_timestamp(spark):
    decoded = spark.createDataFrame([("e", -(2**63), 1, 1.0)], "event_id string, timestamp long, device_id long, reading_value double")
    row = late_event_report(decoded.withColumn("msg_ts", F.timestamp_seconds(F.lit(10)))).first()
    assert (row["readings"], row["late_1d"], row["max_lateness"]) == (1, 1, None)
