"""Clusters of small vectors, made up for the tests, against plain arithmetic on their components."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from tidewell.llm.clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, id string"


def clustered(rows, clusters, rounds):
    """(id, cluster, distance) of all kept rows and the centroids, component by component."""
    kept = [
        (i, [math.floor(1024 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k], strict=True)] if k in members else c for k, c in enumerate(centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def table(spark, rows):
    return spark.createDataFrame([(i, v, "c", "d") for i, v in rows], SCHEMA)


@pytest.mark.parametrize("size", [1.0, 60.0])
def test_clusters_equal_plain_arithmetic(spark, size):
    rng = random.Random(5)
    middles = [[rng.choice([-0.5, 0.25, 0.0]) * size for _ in range(64)] for _ in range(5)]
    # multiples of 1/64 are the same numbers in single precision
    rows = [(i, [round((m + rng.gauss(0, 0.2)) * 64) / 64 for m in rng.choice(middles)]) for i in range(200)]
    rows += [(1000 + i, list(rows[3][1])) for i in range(90)]
    rows += [(2000, None), (2001, []), (2002, [0.5] * 63), (2003, [0.5] * 65), (2004, [None] + [0.5] * 63)]
    rows += [(2005, [math.nan] + [0.5] * 63), (2006, [-math.inf] + [0.5] * 63), (2007, [0.0] * 64)]
    assigned, centroids = cluster_vectors(table(spark, rows), clusters=8, rounds=4)
    expected, means = clustered(rows, 8, 4)
    assert sorted(map(tuple, assigned.collect())) == expected
    assert [r["centroid"] for r in centroids.orderBy("cluster").collect()] == means


def test_clusters_of_few_equal_and_no_vectors(spark):
    same = [(i, [0.25] * 64) for i in range(3)]
    assigned, centroids = cluster_vectors(table(spark, same))
    assert sorted(map(tuple, assigned.collect())) == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert centroids.count() == 3
    for rows in ([], [(1, None)]):
        assigned, centroids = cluster_vectors(table(spark, rows))
        assert assigned.columns == ["vec_id", "cluster", "distance"]
        assert assigned.count() == centroids.count() == 0


def test_rows_without_id_and_too_large_components(spark):
    assigned, _ = cluster_vectors(table(spark, [(None, [0.5] * 64), (7, [-0.5] * 64), (7, [-0.5] * 64)]), clusters=1, rounds=0)
    assert sorted(map(tuple, assigned.collect()), key=str) == [(7, 0, 0), (7, 0, 0), (None, 0, 64 * 1024**2)]
    with pytest.raises(ValueError, match="bits"):
        cluster_vectors(table(spark, [(1, [1e9] * 64)]))
