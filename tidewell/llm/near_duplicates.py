"""Near-duplicate documents: similarity sketches, banding and exact confirmation on full sets.

Each document is its set of ``words``-word shingles. Documents are linked when the Jaccard
similarity of their sets is at least ``similarity``, and a class is what links connect.

1. Sets are sketched by rounds of bin placement and the sketches cut into bands. Copies, whose
   sets are equal, collapse into one representative before anything is compared.
2. In each band key the smallest representative is compared with all others. That is linear in
   the size of a key and joins most classes.
3. Keys that still hold several classes are compared exhaustively, in blocks of bounded size, by
   tasks that return links only. No list of all pairs of a group is ever written.

With 32 bands of 4 values a pair at a similarity of 0.8 shares no key with a probability of 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.components import components
from tidewell.llm.sketches import band_keys, shingle_sets, sketch
from tidewell.llm.words import hash_words, mix, text_chunks
from tidewell.session import ship_package
from tidewell.sinks.staging import stage

SKETCH_SIZE = 128
BAND_ROWS = 4
# What one task compares exhaustively: shingles that it holds, and documents times shingles.
BLOCK_ELEMENTS = 2_000_000
BLOCK_STEPS = 10_000_000_000


def near_duplicates(
    docs: DataFrame, *, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``(id, n_shingles, component_id, kept)``.

    ``component_id`` is the smallest id reachable over links and ``kept`` marks the rows that have
    it. A text of fewer than ``words`` words is one shingle. Texts that are null or have no word
    have no shingle and are linked with nothing. Rows that share an id are one document; rows
    without id follow their exact copies and are otherwise kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = stage(
        texts.mapInArrow(
            lambda batches: _sketches(batches, words), "id long, n_shingles long, low long, high long, bands array<long>"
        ),
        "sketches",
    )
    classes = sketched.where("n_shingles > 0").groupBy("low", "high", "n_shingles").agg(F.min("id").alias("representative"))
    members = (
        sketched.where("n_shingles > 0 AND id IS NOT NULL")
        .select(F.explode("bands").alias("key"), "low", "high", "n_shingles", "id")
        .groupBy("key", "low", "high", "n_shingles").agg(F.min("id").alias("id"))
    )
    leaders = members.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("size")).where("size > 1")
    shared = stage(
        members.join(leaders, "key").where("id <> leader").select("key", "id", "leader", "n_shingles", "low"), "shared-keys"
    )
    pairs = shared.select("id", "leader").distinct()
    compared = pairs.select("id").union(pairs.select("leader")).distinct()
    sets = stage(
        texts.join(compared, "id").mapInArrow(lambda batches: _sets(batches, words), "id long, elements array<long>"), "shingle-sets"
    )
    links = stage(_confirmed(pairs, sets, similarity), "links")
    more = _links_in_mixed_keys(shared, components(links), sets, similarity)
    links = links.union(more)
    found = components(links)
    named = classes.join(found, classes["representative"] == found["node"], "left").select(
        "low", "high", "n_shingles", F.coalesce("component", "representative").alias("component_id")
    )
    return (
        sketched.join(named, ["low", "high", "n_shingles"], "left")
        .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("id")).alias("kept"))
    )


def _sketches(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch["text"]):
            elements, begins = shingle_sets(*hash_words(data, offsets), k)
            keys = band_keys(sketch(elements, begins, SKETCH_SIZE), BAND_ROWS)
            sizes = np.diff(begins)
            bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), keys.shape[1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].slice(first, len(sizes)),
                    pa.array(sizes),
                    pa.array(_sums(elements, begins)),
                    pa.array(_sums(mix(elements), begins)),
                    bands.cast(pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "low", "high", "bands"],
            )


def _sums(elements: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The sum of each set's elements, wrapping: with a second one it identifies the set."""
    total = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(elements, out=total[1:])
    return (total[begins[1:]] - total[begins[:-1]]).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch["text"]):
            elements, begins = shingle_sets(*hash_words(data, offsets), k)
            lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(elements.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(lists)), lists], ["id", "elements"])


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    common = F.size(F.array_intersect("elements", "leading"))
    union = F.size("elements") + F.size("leading") - F.col("common")
    return (
        pairs.join(sets, "id")
        .join(sets.select(F.col("id").alias("leader"), F.col("elements").alias("leading")), "leader")
        .select("id", "leader", "elements", "leading", common.alias("common"))
        .where(F.round(100 * F.col("common") - 100 * similarity * union, 6) >= 0)
        .selectExpr("id AS a", "leader AS b")
    )


def _links_in_mixed_keys(shared: DataFrame, found: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between the classes that meet in one key, beyond those with the key's leader."""
    placed = shared.join(found, shared["id"] == found["node"], "left").select(
        "key", "id", "n_shingles", "low", F.coalesce("component", "id").alias("component")
    )
    # two blocks meet in a task, with twice the documents and twice the shingles of one
    by_steps = 2 * F.sqrt(F.col("size") * (F.col("elements") / BLOCK_STEPS))
    mixed = (
        placed.groupBy("key")
        .agg(
            F.min("component").alias("least"), F.max("component").alias("most"), F.sum("n_shingles").alias("elements"),
            F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("content"),
        )
        .where("least <> most")
        # a group of documents often meets in many keys: one of them is enough
        .groupBy("size", "elements", "content").agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.greatest(F.col("elements") / BLOCK_ELEMENTS, by_steps)).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (
        placed.join(mixed, "key")
        .select("key", "id", "component", block.alias("own"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
        .select("key", "id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .join(sets, "id")
    )
    return dealt.groupBy("key", "i", "j").applyInArrow(lambda group: _links_of(group, similarity), "a long, b long")


def _links_of(group: pa.Table, similarity: float) -> pa.Table:
    """Links that connect the classes of one block, each document against all of other classes."""
    group = group.combine_chunks()
    ids = group["id"].to_numpy()
    lists = group["elements"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    begins = np.asarray(lists.offsets)
    _, elements = np.unique(lists.values.to_numpy()[begins[0] : begins[-1]], return_inverse=True)
    begins = begins - begins[0]
    sizes = np.diff(begins)
    _, classes = np.unique(group["component"].to_numpy(), return_inverse=True)
    a, b = [], []
    largest = np.bincount(classes).argmax()
    present = np.zeros(len(elements) + 1, bool)
    for x in np.flatnonzero(classes != largest):
        near = np.minimum(sizes, sizes[x]) >= similarity * np.maximum(sizes, sizes[x]) - 1e-9
        if not (near & (classes != classes[x])).any():
            continue
        own = elements[begins[x] : begins[x + 1]]
        present[own] = True
        common = np.add.reduceat(present[elements], begins[:-1], dtype=np.int64)
        present[own] = False
        linked = np.round(100 * common - 100 * similarity * (sizes + sizes[x] - common), 6) >= 0
        for y in np.flatnonzero(linked & (classes != classes[x])):
            if classes[y] != classes[x]:
                a.append(ids[x])
                b.append(ids[y])
                classes[classes == classes[y]] = classes[x]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
