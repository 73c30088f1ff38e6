"""Batch and stream jobs: outputs, failures, restarts and graph walks."""

import datetime as dt
import os
import tempfile
from collections import deque

import pytest
from pyspark.sql import functions as F

from tests.support import spark_rows
from tidewell.operators import regression
from tidewell.operators.quality import ValidationError
from tidewell.plans import orders, sensor, streams, training
from tidewell.plans.orders_etl import run_orders_etl
from tidewell.sinks import fs
from tidewell.sinks.warehouse import Warehouse
from tidewell.sources.messages import stream_messages
from tidewell.sources.tables import read_table
from tidewell.streaming import windows_stream as ws
from tidewell.streaming.features_stream import FEATURE_SCHEMA, start_feature_stream
from tidewell.streaming.runner import finish
from tidewell.streaming.sensor_job import start_sensor_job
from tidewell.sinks.versioned import read_latest

RUN_TS = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def scratch():
    return tempfile.mkdtemp(prefix="tidewell-test-")


def test_orders_etl_outputs_and_repeatability(spark, sf001):
    out = scratch()
    extract = orders.order_extract(spark, sf001)
    url = "jdbc:derby:memory:warehouse_test;create=true"
    run = run_orders_etl(spark, extract, RUN_TS, f"{out}/a", Warehouse(jdbc_url=url))
    first_file = open(run.single_csv, encoding="utf-8").read()
    again = run_orders_etl(spark, extract, RUN_TS, f"{out}/b")
    assert spark_rows(run.clean) == spark_rows(again.clean)
    assert run.rows_extracted == 3065 and run.rows_loaded == run.clean.count()
    assert os.path.isfile(run.single_csv)
    single = spark.read.option("header", "true").csv(run.single_csv)
    assert single.count() == run.rows_loaded
    wh = Warehouse(jdbc_url=url).read(spark, "orders_transformed")
    assert wh.count() == run.rows_loaded
    types = {name.lower(): kind for name, kind in wh.dtypes}
    assert types["amount"] == "decimal(10,2)" and set(types) == {"order_id", "customer_id", "amount", "processed_timestamp"}
    raw = spark.read.option("header", "true").csv(run.raw_copy)
    assert spark_rows(raw) == spark_rows(extract)
    rerun = run_orders_etl(spark, extract, RUN_TS, f"{out}/a", Warehouse(jdbc_url=url))
    assert open(rerun.single_csv, encoding="utf-8").read() == first_file


def test_orders_etl_refuses_empty_and_invalid(spark, sf001, odd):
    out = scratch()
    empty = orders.order_extract(spark, sf001).limit(0)
    with pytest.raises(ValidationError):
        run_orders_etl(spark, empty, RUN_TS, f"{out}/empty")
    assert not os.path.exists(f"{out}/empty")
    with pytest.raises(ValidationError):
        run_orders_etl(spark, orders.order_extract(spark, odd), RUN_TS, f"{out}/odd")
    assert not os.path.exists(f"{out}/odd")


def split_source(spark, sf001, folder, first: bool):
    """Write half of the message log, in broker-time order, as a new file of a stream source folder."""
    log = spark.read.parquet(f"{sf001}/sensor_messages.parquet").withColumn("_us", F.unix_micros("msg_ts"))
    cut = log.approxQuantile("_us", [0.5], 0.0)[0]
    part = (log.where(F.col("_us") <= cut) if first else log.where(F.col("_us") > cut)).drop("_us")
    part.write.mode("append").parquet(folder)
    return log


def test_sensor_job_restart_without_loss_or_repeats(spark, sf001):
    work = scratch()
    src = f"{work}/source"
    split_source(spark, sf001, src, True)
    finish(start_sensor_job(stream_messages(spark, src), f"{work}/out"))
    split_source(spark, sf001, src, False)
    finish(start_sensor_job(stream_messages(spark, src), f"{work}/out"))
    got = spark.read.parquet(f"{work}/out/anomalies")
    assert spark_rows(got) == spark_rows(streams.sensor_anomaly_stream(spark, sf001))
    clean = spark.read.parquet(f"{work}/out/clean").count()
    quarantined = spark.read.parquet(f"{work}/out/quarantine").count()
    incomplete = sensor.decoded(spark, sf001).where(~(F.col("event_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("device_id").isNotNull() & F.col("reading_value").isNotNull())).count()
    assert clean + quarantined + incomplete == 23000
    warehouse = spark.read.parquet(f"{work}/out/warehouse/anomalies_stream")
    assert warehouse.count() == got.count() and warehouse.select("batch_id").distinct().count() == 2


def test_stateful_streams_restart(spark, sf001):
    work = scratch()
    src = f"{work}/source"
    for first in (True, False):
        split_source(spark, sf001, src, first)
        source = stream_messages(spark, src)
        finish([ws.start_hourly_stats(source, f"{work}/hourly"), ws.start_event_dedup(source, f"{work}/dedup"),
                start_feature_stream(source, f"{work}/features", f"{work}/features_ckpt")])
    hourly = ws.hourly_stats(spark, f"{work}/hourly")
    assert spark_rows(hourly.select(*streams.device_hourly_stats_stream(spark, sf001).columns)) == spark_rows(streams.device_hourly_stats_stream(spark, sf001))
    dedup = ws.latest_per_key(spark, f"{work}/dedup", ["event_id"]).select("partition", "offset", "event_id", "timestamp", "device_id", "reading_value")
    assert spark_rows(dedup) == spark_rows(streams.event_dedup_stream(spark, sf001))
    feats = read_latest(spark, f"{work}/features", FEATURE_SCHEMA)
    assert spark_rows(feats, digits=12) == spark_rows(streams.device_feature_stream(spark, sf001), digits=12)


def bfs_closure(edges):
    adj = {}
    for s, t in edges:
        if s != t:
            adj.setdefault(s, set()).add(t)
    out = {}
    for s in adj:
        seen, q = {s: 0}, deque([s])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in seen:
                    seen[v] = seen[u] + 1
                    q.append(v)
        for v, h in seen.items():
            if v != s:
                out[(s, v)] = h
    return out


def test_regression_recovers_known_coefficients(spark):
    rows = spark.createDataFrame(
        [(i, float(10 + i % 37), float(50 + (i * 7) % 41)) for i in range(400)], "device_id bigint, avg_reading double, max_reading double"
    ).withColumn("label", 2.5 * F.col("avg_reading") + 1.8 * F.col("max_reading"))
    split = regression.assign_split(rows)
    train, test = split.where("split = 'train'").drop("split"), split.where("split = 'test'").drop("split")
    model = regression.fit_linear(train)
    m = regression.regression_metrics(model, train, regression.predict_linear(model, test)).first()
    assert abs(m.coef_avg - 2.5) < 1e-9 and abs(m.coef_max - 1.8) < 1e-9 and abs(m.intercept) < 1e-7
    assert m.mse < 1e-12 and abs(m.r2 - 1) < 1e-12
    share = m.test_rows / 400
    assert abs(share - 0.2) <= 0.02 + 2 / 400 ** 0.5


def test_split_is_stable_and_holdout_is_least_squares(spark, sf001):
    import numpy as np

    a = {r.device_id: r.split for r in training.train_test_split(spark, sf001).collect()}
    b = {r.device_id: r.split for r in training.train_test_split(spark, sf001).repartition(3).collect()}
    assert a == b and set(a.values()) == {"train", "test"}
    rows = {r.device_id: r for r in training.training_set(spark, sf001).collect()}
    train = [rows[d] for d, s in a.items() if s == "train"]
    x = np.array([[1.0, r.avg_reading, r.max_reading] for r in train])
    y = np.array([r.label for r in train])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    for r in training.holdout_predictions(spark, sf001).collect():
        f = rows[r.device_id]
        want = coef[0] + coef[1] * f.avg_reading + coef[2] * f.max_reading
        assert abs(r.prediction - want) <= 1e-6 * max(1.0, abs(want))


def test_training_job_records_run_and_refuses_empty(spark, sf001):
    out = scratch()
    run = training.run_training(spark, training.training_set(spark, sf001), out).first()
    assert run.model_type == "LinearRegression" and run.train_rows + run.test_rows == 160
    assert spark.read.parquet(f"{out}/device_regression/runs").count() == 1
    assert fs.list_names(spark, f"{out}/device_regression/models")
    with pytest.raises(ValidationError):
        training.run_training(spark, training.training_set(spark, sf001).limit(0), f"{out}/empty")
    assert not os.path.exists(f"{out}/empty")


def test_snapshot_round_trip_and_empty_archive(spark, odd):
    back = orders.snapshot_readback(spark, odd)
    assert spark_rows(back) == spark_rows(orders.order_extract(spark, odd))
    from tidewell.sinks.files import archive_csv_snapshot

    assert archive_csv_snapshot(back.limit(0), scratch(), RUN_TS) is None


def test_scans_push_filters_and_prune_columns(spark, sf001):
    plan = sensor.device_daily_stats(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<partition:int,offset:bigint,value:binary>" in plan or "ReadSchema: struct<value:binary" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_versioned_upsert_keeps_older_versions(spark):
    from tidewell.operators.features import upsert_features
    from tidewell.sinks.versioned import committed_versions, read_latest, upsert_version, version_path

    root = f"{scratch()}/features"
    schema = "device_id bigint, avg_reading double, max_reading double, timestamp bigint"
    def merge(prev, new):
        return upsert_features(prev, new, ["timestamp"])

    upsert_version(spark, root, merge, spark.createDataFrame([(1, 1.0, 1.0, 10), (2, 2.0, 2.0, 10)], schema))
    upsert_version(spark, root, merge, spark.createDataFrame([(1, 5.0, 5.0, 20), (2, 0.0, 0.0, 5)], schema))
    assert committed_versions(spark, root) == [0, 1]
    first = {r.device_id: r.avg_reading for r in spark.read.parquet(version_path(root, 0)).collect()}
    latest = {r.device_id: r.avg_reading for r in read_latest(spark, root).collect()}
    assert first == {1: 1.0, 2: 2.0} and latest == {1: 5.0, 2: 2.0}


def test_jdbc_partitioned_read_and_batch_replacement(spark, sf001):
    from tidewell.sources.files import read_jdbc

    url = "jdbc:derby:memory:replace_test;create=true"
    wh = Warehouse(jdbc_url=url)
    rows = spark.createDataFrame([(i, float(i)) for i in range(100)], "id bigint, v double")
    wh.replace_batch(rows.where("id < 60"), "anomalies_stream", 0)
    wh.replace_batch(rows.where("id >= 60"), "anomalies_stream", 1)
    wh.replace_batch(rows.where("id >= 60"), "anomalies_stream", 1)  # a replayed batch
    back = read_jdbc(spark, url, "anomalies_stream", partition_column="id", lower_bound=0, upper_bound=100, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4 and back.count() == 100


def test_csv_text_read_and_unique_rule(spark, sf001):
    from tidewell.operators.quality import expect_unique
    from tidewell.sinks.files import write_csv
    from tidewell.sources.files import read_csv_text

    extract = orders.order_extract(spark, sf001)
    path = f"{scratch()}/extract"
    write_csv(extract, path)
    back = read_csv_text(spark, path, extract.columns)
    assert spark_rows(back) == spark_rows(extract)
    report = expect_unique(orders.typed_orders(spark, sf001), "order_id").first()
    dup = orders.duplicate_order_ids(spark, sf001).agg(F.sum("row_count")).first()[0]
    assert (report.success, report.unexpected_count, report.element_count) == (False, dup, 3065)


def test_stream_validation_modes(spark, sf001):
    work = scratch()
    src = f"{work}/source"
    split_source(spark, sf001, src, True)
    finish(start_sensor_job(stream_messages(spark, src), f"{work}/report", sinks=("clean",), on_invalid="report"))
    report = spark.read.parquet(f"{work}/report/suite_reports")
    assert report.count() == 4 and report.where("NOT success").count() >= 1
    with pytest.raises(Exception):
        finish(start_sensor_job(stream_messages(spark, src), f"{work}/fail", sinks=("clean",), on_invalid="fail"))


def test_enrichment_stream_restart(spark, sf001):
    from tidewell.streaming import enrichment_stream as es

    work = scratch()
    src = f"{work}/source"
    features = streams.feature_snapshot(spark, sf001, f"{work}/features")
    for first in (True, False):
        split_source(spark, sf001, src, first)
        finish([es.start_enrichment_stream(stream_messages(spark, src), features, f"{work}/out")])
    cols = ["partition", "offset", "device_id", "original_reading", "normalized_reading", "avg_reading"]
    assert spark_rows(es.read_backlog(spark, f"{work}/out").select(*cols)) == spark_rows(streams.feature_enrichment_stream(spark, sf001))
    assert es.read_topic(spark, f"{work}/out").count() == 22801


def test_update_deltas_compact_without_changing_results(spark, sf001):
    work = scratch()
    src = f"{work}/source"
    log = spark.read.parquet(f"{sf001}/sensor_messages.parquet").withColumn("_us", F.unix_micros("msg_ts"))
    cuts = log.approxQuantile("_us", [0.25, 0.5, 0.75], 0.0)
    bounds = [float("-inf")] + cuts + [float("inf")]
    for i in range(4):
        log.where((F.col("_us") > bounds[i]) & (F.col("_us") <= bounds[i + 1])).drop("_us").write.mode("append").parquet(src)
        finish([ws.start_event_dedup(stream_messages(spark, src), f"{work}/dedup")])
    writer = ws.delta_writer(f"{work}/dedup", lambda spark, upto: ws.latest_per_key(spark, f"{work}/dedup", ["event_id"], upto, keep_batch=True), compact_every=2)
    last = spark.read.parquet(f"{work}/dedup/deltas").drop("batch_id").where("_batch = 3").drop("_batch")
    writer(last, 4)
    assert fs.list_names(spark, f"{work}/dedup/compacted") == ["upto=4"]
    got = ws.latest_per_key(spark, f"{work}/dedup", ["event_id"]).select("partition", "offset", "event_id", "timestamp", "device_id", "reading_value")
    assert spark_rows(got) == spark_rows(streams.event_dedup_stream(spark, sf001))


def test_sensor_job_shared_decode_matches_per_sink_queries(spark, sf001):
    work = scratch()
    src = f"{work}/source"
    for first in (True, False):
        split_source(spark, sf001, src, first)
        finish(start_sensor_job(stream_messages(spark, src), f"{work}/shared", shared_decode=True))
    for name, query in (("anomalies", streams.sensor_anomaly_stream), ("clean", streams.clean_readings_stream), ("quarantine", streams.sensor_quarantine)):
        got = spark.read.parquet(f"{work}/shared/{name}").drop("batch_id")
        assert spark_rows(got) == spark_rows(query(spark, sf001))
    assert spark.read.parquet(f"{work}/shared/warehouse/anomalies_stream").count() == 1734
