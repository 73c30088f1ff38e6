"""The feature job's average update rule exactly as written: ``avg = x / 2`` when the average
is 0, otherwise ``avg = avg / 2`` (the reading is ignored).

Per device the average follows a chain of *resets*: a reading seen while the average is 0
restarts it at ``x / 2``; the value then only halves until it underflows to 0 after ``H(x)``
halvings, and the next reading restarts it. So a reset at position ``r`` is followed by the
next reset at ``r + H(x_r)`` (``H(0) = 1``). ``H`` and the final halvings are computed exactly,
including the rounding of subnormal values.

To keep a hot device from landing in one task, rows are range-partitioned in (device, arrival)
order, and each partition follows the reset chains of all its rows at once (pointer doubling,
vectorised in numpy). A device wholly inside one partition gets its final value there. The
segments touching a partition border are summarised as tables from *entry delay* (readings until
the next reset when the segment starts, 0..``MAX_DELAY``) to exit delay and last reset, and a
device's tables are composed in partition order: at most ``MAX_DELAY`` rows per segment,
whatever the segment's size, and only devices that cross a border are composed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.numeric import present
from tidewell.operators.ordered import range_partitions
from tidewell.session import run_dir, ship_package

# Halvings that take any finite double to 0 are at most 1023 + 1074 + 2; entry delays lie below.
MAX_DELAY = 2100
_NEVER = np.int64(1) << 62
_SUB = 2.0**-1074

SEGMENT_SCHEMA = (
    "device_id long, whole boolean, pid int, seg_len long, entry long, last_pos long, last_x double, exit long, value double"
)
RESULT_SCHEMA = "device_id long, avg_reading double"


def _subnormal_steps(m: np.ndarray, limit: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Halve integer mantissas (units of 2^-1074) with round-half-even until 0, or ``limit``
    steps. Returns (steps taken, remaining mantissa)."""
    m = m.astype(np.int64).copy()
    steps = np.zeros_like(m)
    active = m > 0
    if limit is not None:
        active &= steps < limit
    while active.any():
        mm = m[active]
        half, odd = mm >> 1, mm & 1
        # round half to even: add 1 when the dropped bit is 1 and the result is odd
        mm = half + (odd & (half & 1))
        m[active] = mm
        steps[active] += 1
        active = m > 0
        if limit is not None:
            active &= steps < limit
    return steps, m


def halvings_to_zero(x: np.ndarray) -> np.ndarray:
    """H(x): halvings until x becomes 0 (H(0) = 1 by the chain's definition, H(inf) = never)."""
    x = np.asarray(x, dtype=np.float64)
    a = np.abs(x)
    out = np.full(a.shape, 1, dtype=np.int64)
    finite_nz = np.isfinite(a) & (a > 0)
    out[np.isinf(a)] = _NEVER
    v = a[finite_nz]
    _, e = np.frexp(v)
    exact = np.maximum(e.astype(np.int64) + 1021, 0)  # halvings that stay normal (exact)
    base = np.ldexp(v, -exact.astype(np.int32))
    m = np.rint(base / _SUB).astype(np.int64)
    steps, _ = _subnormal_steps(m)
    out[finite_nz] = exact + steps
    return out


def halve(x: np.ndarray, k: np.ndarray) -> np.ndarray:
    """x halved k times, each halving rounded as doubles do."""
    x = np.asarray(x, dtype=np.float64)
    k = np.asarray(k, dtype=np.int64)
    out = np.zeros_like(x)
    a, s = np.abs(x), np.sign(x)
    inf = np.isinf(a)
    out[inf] = x[inf]
    fin = np.isfinite(a) & (a > 0)
    if fin.any():
        v, kk = a[fin], k[fin]
        _, e = np.frexp(v)
        exact = np.maximum(e.astype(np.int64) + 1021, 0)
        first = np.minimum(kk, exact)
        base = np.ldexp(v, -first.astype(np.int32))
        rest = kk - first
        res = base.copy()
        need = rest > 0
        if need.any():
            m = np.rint(base[need] / _SUB).astype(np.int64)
            _, m = _subnormal_steps(m, rest[need])
            res[need] = m.astype(np.float64) * _SUB
        out[fin] = s[fin] * res
    return out


def _segment_tables(batches):
    """Per partition: devices wholly inside it get their final value; the (at most two) device
    segments touching the partition's borders get a table entry delay -> (last reset, its
    value, exit delay)."""
    import pyspark

    pid = pyspark.TaskContext.get().partitionId()
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    pdf = pd.concat(frames, ignore_index=True)
    dev = pdf["device_id"].to_numpy()
    xs = pdf["reading_value"].to_numpy(dtype=np.float64)
    n = len(dev)
    bounds = np.flatnonzero(np.diff(dev)) + 1
    starts = np.concatenate([[0], bounds]).astype(np.int64)
    ends = np.concatenate([bounds, [n]]).astype(np.int64)
    seg_end = np.repeat(ends, ends - starts)
    pos = np.arange(n, dtype=np.int64)
    nxt = pos + np.minimum(halvings_to_zero(xs), _NEVER - n)
    # f(i): next reset inside the same segment, or i itself when the chain leaves the segment;
    # pointer doubling finds the last reset reached from every position.
    f = np.where(nxt < seg_end, nxt, pos)
    while True:
        g = f[f]
        if np.array_equal(g, f):
            break
        f = g
    touches = (starts == 0) | (ends == n)
    out = []
    whole = ~touches
    if whole.any():
        s0, e0 = starts[whole], ends[whole]
        last = f[s0]
        value = halve(xs[last], e0 - last)
        out.append(pd.DataFrame({
            "device_id": dev[s0], "whole": True, "pid": pid, "seg_len": e0 - s0, "entry": 0,
            "last_pos": last - s0, "last_x": xs[last], "exit": nxt[last] - e0, "value": value,
        }))
    for s0, e0 in zip(starts[touches], ends[touches]):
        # a segment that does not start the partition is its device's first: only delay 0 occurs
        count = min(int(e0 - s0), MAX_DELAY) if s0 == 0 else 1
        entries = np.arange(count, dtype=np.int64)
        last = f[s0 + entries]
        out.append(pd.DataFrame({
            "device_id": np.full(count, dev[s0]), "whole": False, "pid": pid, "seg_len": int(e0 - s0),
            "entry": entries, "last_pos": last - s0, "last_x": xs[last], "exit": nxt[last] - e0, "value": np.nan,
        }))
    yield pd.concat(out, ignore_index=True).astype({"device_id": "int64", "pid": "int32", "seg_len": "int64", "entry": "int64", "last_pos": "int64", "exit": "int64"})


def _compose(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk one device's segments in order from an average of 0 (entry delay 0)."""
    pdf = pdf.sort_values(["pid", "entry"])
    delay, last_x, after = 0, None, 0
    for _pid, seg in pdf.groupby("pid", sort=True):
        n = int(seg["seg_len"].iloc[0])
        if delay >= n:
            delay -= n
            after += n
            continue
        row = seg.iloc[int(delay)]
        last_x = float(row["last_x"])
        after = n - 1 - int(row["last_pos"])
        delay = int(row["exit"])
    if last_x is None:
        return pd.DataFrame({"device_id": [pdf["device_id"].iloc[0]], "avg_reading": [0.0]})
    value = halve(np.array([last_x]), np.array([after + 1]))[0]
    return pd.DataFrame({"device_id": [pdf["device_id"].iloc[0]], "avg_reading": [float(value)]})


def literal_average(readings: DataFrame, order_cols: list[str], num_partitions: int | None = None) -> DataFrame:
    """Final literal-rule average per device, readings folded in ``order_cols`` order."""
    spark = readings.sparkSession
    ship_package(spark)
    rows = readings.where(F.col("device_id").isNotNull() & present(F.col("reading_value"))).select(
        "device_id", "reading_value", *order_cols
    )
    keys = ["device_id", *order_cols]
    staging = run_dir(spark, "literal-average")
    # Staged input: the range partitioner's sampling pass then reads narrow Parquet instead of
    # re-evaluating the decoding plan.
    rows.write.parquet(f"{staging}/input")
    source = spark.read.parquet(f"{staging}/input")
    n = num_partitions or range_partitions(source)
    ordered = source.repartitionByRange(n, *keys).sortWithinPartitions(*keys).select("device_id", "reading_value")
    # Segment tables are written once: both the finished devices and the composition read the
    # same cut of the range partitioning.
    ordered.mapInPandas(_segment_tables, SEGMENT_SCHEMA).write.parquet(f"{staging}/segments")
    segments = spark.read.parquet(f"{staging}/segments")
    finished = segments.where(F.col("whole")).select("device_id", F.col("value").alias("avg_reading"))
    composed = segments.where(~F.col("whole")).drop("whole", "value").groupBy("device_id").applyInPandas(_compose, RESULT_SCHEMA)
    return finished.unionByName(composed)
