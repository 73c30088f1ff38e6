"""Level shifts of short made-up series against all possible cuts."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from tidewell.operators.level_shifts import best_cuts, level_shifts


def total(levels, cuts, penalty):
    bounds = [0, *cuts, len(levels)]
    parts = [levels[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return sum(sum((y - sum(p) / len(p)) ** 2 for y in p) for p in parts) + penalty * len(cuts)


def test_cuts_are_the_best_of_all():
    rng = random.Random(4)
    shifted = 0
    for _ in range(120):
        n = rng.randint(1, 12)
        at, height = rng.randrange(n), rng.choice([0, 5, 30])
        levels = [50 + height * (i >= at) + rng.choice([0, rng.gauss(0, 3)]) for i in range(n)]
        noise = sum((a - b) ** 2 for a, b in itertools.pairwise(levels)) / 2 / max(1, n - 1)
        penalty = 3 * noise * math.log(n)
        every = [c for k in range(n) for c in itertools.combinations(range(1, n), k)]
        least = min(total(levels, c, penalty) for c in every)
        found = best_cuts(np.array(levels)).tolist()
        assert total(levels, found, penalty) == pytest.approx(least, abs=1e-6)
        assert len(found) == min(len(c) for c in every if total(levels, c, penalty) <= least + 1e-9)
        shifted += bool(found)
    assert shifted > 10


def test_shifts_of_devices(spark):
    rows = [(1, 3600 * h + s, 20.0 + 40 * (h >= 30) + h % 2 + s) for h in range(60) if h != 31 for s in (0, 1)]
    rows += [(2, 3600 * h, 7.0) for h in range(50)] + [(3, 5, 1.0)]
    found = level_shifts(spark.createDataFrame(rows, "device_id long, timestamp long, reading_value double")).collect()
    assert [tuple(r) for r in found] == [(1, 30 * 3600, pytest.approx(21.0), pytest.approx(60.5 + 0.5 - 1 / 58, abs=0.05))]
