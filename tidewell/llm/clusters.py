"""Clusters of vectors around centroids, with exact integer distances from bit planes.

The components of a vector become integers, and the same bit of all its 64 components one 64-bit
word, a plane. The product of two vectors is then the sum over pairs of planes of how many bits
both have, weighted by the bits' values, so distances need no arithmetic on single components and
are exact. Centroids are few and known everywhere; a round sends only a sum for each cluster and
component from every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.session import ship_package
from tidewell.sinks.staging import stage

COMPONENTS = 64
# Squared distances of 64 components below 2^27 fit a 64-bit integer.
MOST_BITS = 28
PIECE_ROWS = 4096


def cluster_vectors(
    vectors: DataFrame, *, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """``(id, cluster, distance)`` of every vector, and ``(cluster, centroid)``.

    Components are multiplied by ``scale`` and rounded down. The first centroids are the vectors whose
    ids have the smallest SHA-256 of ``seed:id``; rows that share an id are ordered by their vectors,
    and rows without id come last. Each round gives every vector to the nearest centroid, the one of
    smaller number if several are, and moves centroids to the mean of their vectors, rounded down. A
    centroid without vectors stays. Distances are squared.

    Left out are vectors that are null, don't have exactly 64 components or have one that is null, NaN or
    infinite. With fewer vectors than ``clusters`` each begins a cluster; without any both results are
    empty. Repeated rows count each. A component whose integer needs more than 28 bits is an error.
    """
    ship_package(vectors.sparkSession)
    spark = vectors.sparkSession
    values = F.col(vector_col).cast("array<double>")
    complete = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).alias("id"), values.alias("values")).where((F.size(values) == COMPONENTS) & complete)
    largest = kept.agg(F.max(F.array_max(F.transform("values", F.abs)))).first()[0] or 0.0
    bits = int(np.ceil(largest * scale)).bit_length() + 1
    if bits > MOST_BITS:
        raise ValueError(f"a component of {largest} times {scale} needs more than {MOST_BITS} bits")
    id_type = kept.schema["id"].dataType.simpleString()
    packed = stage(kept.mapInArrow(lambda batches: _pack_rows(batches, scale, bits), f"id {id_type}, planes array<long>"), "bit-planes")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").limit(clusters).collect()
    centroids = _unpack(np.array([r["planes"] for r in first], np.int64).view(np.uint64).reshape(-1, bits))
    for _ in range(rounds if first else 0):
        centroids = _moved(packed, centroids, bits)
    assigned = packed.mapInArrow(lambda batches: _assign_rows(batches, centroids, bits), f"id {id_type}, cluster int, distance long")
    found = spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    return assigned.withColumnRenamed("id", id_col), found


def _moved(packed: DataFrame, centroids: np.ndarray, bits: int) -> np.ndarray:
    """Centroids after one round; sums are exact whatever the number of vectors."""
    sums = (
        packed.mapInArrow(lambda batches: _sum_rows(batches, centroids, bits), "cluster int, component int, n long, total long")
        .groupBy("cluster", "component")
        .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(19,0)")).alias("total"))
        .collect()
    )
    moved = centroids.copy()
    for r in sums:
        moved[r["cluster"], r["component"]] = int(r["total"]) // r["n"]
    return moved


def _weights(bits: int) -> np.ndarray:
    """What a bit of each plane stands for; the last plane holds the signs."""
    weights = np.int64(1) << np.arange(bits, dtype=np.int64)
    weights[-1] *= -1
    return weights


def _pack(integers: np.ndarray, bits: int) -> np.ndarray:
    """Planes ``(rows, bits)`` of integers ``(rows, 64)``."""
    planes = [np.packbits((integers >> b) & 1 != 0, axis=1, bitorder="little").view(np.uint64) for b in range(bits)]
    return np.concatenate(planes, axis=1)


def _unpack_bits(planes: np.ndarray) -> np.ndarray:
    single = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8), axis=1, bitorder="little")
    return single.reshape(len(planes), planes.shape[1], COMPONENTS)


def _unpack(planes: np.ndarray) -> np.ndarray:
    return np.einsum("rbc,b->rc", _unpack_bits(planes).astype(np.int64), _weights(planes.shape[1]))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of the rows of ``a`` with those of ``b``, or with its only row."""
    weights = _weights(a.shape[1])
    total = np.zeros(len(a), np.int64)
    for i, weight in enumerate(weights):
        total += weight * (np.bitwise_count(a[:, i, None] & b) @ weights)
    return total


def _nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = _products(planes, planes)
    own = _pack(centroids, planes.shape[1])
    distances = np.stack([lengths - 2 * _products(planes, own[k : k + 1]) + (c * c).sum() for k, c in enumerate(centroids)])
    cluster = distances.argmin(axis=0)
    return cluster, distances[cluster, np.arange(len(planes))]


def _pieces(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for first in range(0, len(batch), PIECE_ROWS):
            piece = batch.slice(first, PIECE_ROWS)
            yield piece["id"], piece["planes"].flatten().to_numpy().view(np.uint64).reshape(-1, bits)


def _pack_rows(batches: Iterator[pa.RecordBatch], scale: int, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), PIECE_ROWS):
            piece = batch.slice(first, PIECE_ROWS)
            values = piece["values"].flatten().to_numpy().reshape(-1, COMPONENTS)
            planes = _pack(np.floor(values * scale).astype(np.int64), bits)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(planes.view(np.int64).ravel()), bits)
            yield pa.RecordBatch.from_arrays([piece["id"], lists.cast(pa.list_(pa.int64()))], ["id", "planes"])


def _sum_rows(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """One row for each cluster and component of a task."""
    sizes, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for _, planes in _pieces(batches, bits):
        cluster, _ = _nearest(planes, centroids)
        single = _unpack_bits(planes)
        for k in np.unique(cluster):
            sizes[k] += np.count_nonzero(cluster == k)
            totals[k] += _weights(bits) @ single[cluster == k].sum(axis=0, dtype=np.int64)
    filled = np.flatnonzero(sizes)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.repeat(filled, COMPONENTS).astype(np.int32)),
            pa.array(np.tile(np.arange(COMPONENTS, dtype=np.int32), len(filled))),
            pa.array(np.repeat(sizes[filled], COMPONENTS)),
            pa.array(totals[filled].ravel()),
        ],
        ["cluster", "component", "n", "total"],
    )


def _assign_rows(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    for ids, planes in _pieces(batches, bits):
        cluster, distance = _nearest(planes, centroids)
        yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])
