"""Skew-safe ordered scans and the literal-rule average against plain Python folds, with one
hot key spread over many range partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewell.operators.literal_average import halve, halvings_to_zero, literal_average
from tidewell.operators.ordered import OrderedGroups


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(6000):
        key = 1 if i % 3 else rng.randint(2, 40)  # key 1 holds two thirds of the rows
        rows.append((key, rng.randint(0, 500), i, rng.choice([None, rng.random()])))
    return rows, spark.createDataFrame(rows, "k bigint, t bigint, pos bigint, v double")


def test_lag_running_rank_match_python(spark, skewed):
    rows, df = skewed
    scan = OrderedGroups(df, ["k"], ["t", "pos"], num_partitions=16)
    out = scan.lag("t", "prev_t").running("v", "max", "run_max").running("v", "sum", "run_sum").running("v", "last", "last_v")
    got = {r.pos: r for r in out.rank("rank").rank("from_end", from_end=True).result().collect()}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    for k, seq in by_key.items():
        prev, mx, sm, last = None, None, None, None
        for i, (kk, t, pos, v) in enumerate(seq):
            if v is not None:
                mx = v if mx is None else max(mx, v)
                sm = v if sm is None else sm + v
                last = v
            g = got[pos]
            assert g.prev_t == prev and g.run_max == mx and g.last_v == last
            assert (g.run_sum is None and sm is None) or abs(g.run_sum - sm) < 1e-9
            assert g.rank == i + 1 and g.from_end == len(seq) - i
            prev = t


def test_hot_key_spans_partitions(spark, skewed):
    _, df = skewed
    scan = OrderedGroups(df, ["k"], ["t", "pos"], num_partitions=16)
    parts = scan.df.where(F.col("k") == 1).select("_pid").distinct().count()
    assert parts > 4


def python_literal(xs):
    a = 0.0
    for x in xs:
        a = x / 2 if a == 0 else a / 2
    return a


def test_halvings_to_zero_brute_force():
    rng = np.random.default_rng(3)
    xs = np.concatenate([rng.uniform(-300, 300, 50), [5e-324, 1e-310, 2.2250738585072014e-308, 1e300, 0.0, -3.0, 70.0]])
    for x in xs:
        n, v = 0, float(x)
        while True:
            v = v / 2
            n += 1
            if v == 0:
                break
        assert halvings_to_zero(np.array([x]))[0] == (1 if x == 0 else n)
        for k in (1, 5, n - 2, n - 1, n):
            if k < 1:
                continue
            w = float(x)
            for _ in range(k):
                w /= 2
            assert halve(np.array([x]), np.array([k]))[0] == w


def test_literal_average_across_segments(spark):
    rng = random.Random(11)
    seq = []
    for i in range(9000):
        r = rng.random()
        seq.append(0.0 if r < 0.05 else -rng.uniform(0, 5) if r < 0.08 else rng.uniform(0, 250))
    rows = [(1, x, i) for i, x in enumerate(seq)] + [(2, x, i) for i, x in enumerate(seq[:500])] + [(3, 0.0, 0)]
    df = spark.createDataFrame(rows, "device_id bigint, reading_value double, t bigint")
    got = {r.device_id: r.avg_reading for r in literal_average(df, ["t"], num_partitions=24).collect()}
    assert got == {1: python_literal(seq), 2: python_literal(seq[:500]), 3: 0.0}
