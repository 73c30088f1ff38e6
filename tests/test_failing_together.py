"""Devices that fail together, compared in blocks."""

import itertools
import random

from tidewell.operators import failing_together as job


def test_blocks_find_every_pair_once_without_joins(spark, monkeypatch):
    monkeypatch.setattr(job, "BLOCK_DEVICES", 9)
    rng = random.Random(3)
    hours = {d: set(rng.sample(range(1500), 1 + d % 7)) | set(range(d % 5)) for d in range(1, 60)}
    rows = [(d, 3600 * h + s) for d, hs in hours.items() for h in hs for s in (0, 7)]
    found = job.failing_together(spark.createDataFrame(rows, "device_id long, timestamp long"))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    want = {}
    for a, b in itertools.combinations(hours, 2):
        shared, either = len(hours[a] & hours[b]), len(hours[a] | hours[b])
        if shared >= 3 and 10 * shared >= either:
            want[a, b] = (shared, shared / either)
    got = found.collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == want and len(got) == len(want) > 100
