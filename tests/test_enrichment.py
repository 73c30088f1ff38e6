"""Enrichment queries without reference SQL, against brute-force Python."""

import collections
import datetime as dt
import json
import math

import pyarrow.parquet as pq

from tidewell.plans import sensor, streams

HOUR_US = 3_600_000_000


def micros(t):
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1_000_000)


def same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a):
        return math.isnan(b)
    return abs(a - b) <= 1e-9 * max(1.0, abs(a))


def test_cached_enrichment_loads_once_per_device_hour(spark, sf001):
    readings = [r for r in sensor.decoded(spark, sf001).collect() if r.device_id is not None and r.reading_value is not None]
    versions = collections.defaultdict(list)
    for f in pq.read_table(f"{sf001}/feature_rows.parquet").to_pylist():
        versions[f["device_id"]].append(f)
    loads = {}
    for r in readings:
        key = (r.device_id, micros(r.msg_ts) // HOUR_US)
        loads[key] = min(loads.get(key, micros(r.msg_ts)), micros(r.msg_ts))
    got = {(r.partition, r.offset): r for r in streams.cached_feature_enrichment(spark, sf001).collect()}
    assert len(got) == len(readings)
    for r in readings:
        at = loads[(r.device_id, micros(r.msg_ts) // HOUR_US)]
        seen = [f for f in versions.get(r.device_id, []) if micros(f["created_ts"]) <= at]
        best = max(seen, key=lambda f: (f["timestamp"], f["created_ts"]), default=None)
        g = got[(r.partition, r.offset)]
        assert micros(g.cache_loaded_at) == at
        assert same(best["avg_reading"] if best else None, g.avg_reading)


def test_json_messages_parse_back_to_enriched_rows(spark, sf001):
    rows = {(r.partition, r.offset): r for r in streams.feature_enrichment_stream(spark, sf001).collect()}
    messages = streams.enriched_json_messages(spark, sf001).collect()
    assert len(messages) == len(rows)
    for m in messages:
        body = json.loads(m.value)
        assert list(body) == ["device_id", "original_reading", "normalized_reading", "avg_reading"]
        r = rows[(m.partition, m.offset)]
        assert body["device_id"] == r.device_id
        for k in ("original_reading", "normalized_reading", "avg_reading"):
            assert same(getattr(r, k), body[k])
