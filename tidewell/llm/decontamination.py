"""Benchmark decontamination: find test items that occur in training documents.

Fixed masks over consecutive words keep some positions and ignore the others, so a passage with
substituted words still shares hashes with its test item. Hashes of both sides are joined, hits on
one alignment are gathered, and the words around them decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.words import hash_words, mix, seeds, text_chunks
from tidewell.session import ship_package
from tidewell.sinks.staging import stage

# Six kept positions each. Together they hit every 15-word passage with up to three substitutions.
MASKS = ("111111", "10011011001", "10101111", "10001100111")

# The filter has 64 bits or more for each test hash, up to 2^28 bits (32 MB) for four million hashes. Beyond
# that it lets more foreign hashes through, which costs time but changes no result.
LEAST_FILTER_BITS, MOST_FILTER_BITS = 20, 28
_PROBES = 4
_REACH = 32


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, *, least_words: int = 10, least_match: float = 0.8,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``(id, item, start, n_words, n_matched)``: the longest overlap of a document with an item.

    An overlap is a stretch of words in the same places in which at least ``least_match`` of the
    words agree, ``least_words`` of them at least; the case of all letters is ignored. A shorter item, of six
    words or more, must occur whole and without a substitution. Items with fewer than six words can't be told
    from chance and match nothing, nor do null or empty texts.
    Rows that share an id are one document, whose best overlap counts; rows without id or item id
    are left out. Other columns are ignored. The result has a row per leaking pair.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = stage(
        benchmark.select(F.col(item_col).cast("long").alias("id"), F.lower(F.col(item_text_col).cast("string")).alias("text"))
        .where("id IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(_item_words, "item long, item_words array<long>"),
        "benchmark-words",
    )
    hashes = stage(items.mapInArrow(_item_hashes, "hash long, item long, place int"), "benchmark-hashes")
    known = spark.sparkContext.broadcast(_filter_of(hashes))
    regions = stage(
        docs.select(F.col(id_col).cast("long").alias("id"), F.lower(F.col(text_col).cast("string")).alias("text"))
        .where("id IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(
            lambda batches: _hit_regions(batches, known.value),
            "id long, start int, words array<long>, hits array<struct<hash:long,place:int>>",
        ),
        "benchmark-hits",
    )
    aligned = (
        regions.select("id", "start", F.explode("hits").alias("hit"))
        .join(hashes, F.col("hit.hash") == hashes["hash"])
        .select("id", "start", "item", (F.col("hit.place") - F.col("place")).alias("offset"))
        .distinct()
    )
    overlaps = (
        aligned.join(regions.select("id", "start", "words"), ["id", "start"])
        .join(items, "item")
        .mapInArrow(lambda batches: _verify(batches, least_words, least_match), "id long, item long, start int, n_words int, n_matched int")
    )
    best = F.max_by(F.struct("start", "n_words", "n_matched"), F.struct("n_matched", -F.col("n_words"), -F.col("start")))
    return (
        overlaps.groupBy("id", "item").agg(best.alias("best"))
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.*")
    )


def remove_leaks(docs: DataFrame, leaks: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that ``leaks`` names; rows without an id stay."""
    return docs.join(leaks.select(id_col).distinct(), id_col, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch["text"]):
            words, at = hash_words(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].slice(first, len(at) - 1), _lists(words, at)], ["item", "item_words"]
            )


def _lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.view(np.int64)))


def _masked(words: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per mask: the places where it fits inside a text, and the hashes of the kept words."""
    left = np.repeat(at[1:], np.diff(at)) - np.arange(len(words))
    constants = seeds(max(map(len, MASKS)), start=1 << 44) | np.uint64(1)
    for mask, own in zip(MASKS, seeds(len(MASKS), start=1 << 45), strict=True):
        n = max(0, len(words) - len(mask) + 1)
        out = np.zeros(n, np.uint64) + own
        for j, keeps in enumerate(mask):
            if keeps == "1":
                out += words[j : j + n] * constants[j]
        fits = np.flatnonzero(left[:n] >= len(mask))
        yield fits, mix(out[fits])


def _item_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["item_words"]
        at = np.asarray(lists.offsets) - lists.offsets[0].as_py()
        words = lists.flatten().to_numpy().view(np.uint64)
        of = np.repeat(np.arange(len(lists)), np.diff(at))
        for places, hashes in _masked(words, at):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes.view(np.int64)),
                    batch["item"].take(pa.array(of[places])),
                    pa.array((places - at[of[places]]).astype(np.int32)),
                ],
                ["hash", "item", "place"],
            )


def _bits(hashes: np.ndarray, probe: int, size: int) -> np.ndarray:
    """The place of each hash for one probe of a filter of ``size`` bits, a power of two."""
    step = mix(hashes) | np.uint64(1) if probe else np.uint64(0)
    return (hashes + np.uint64(probe) * step) & np.uint64(size - 1)


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """A Bloom filter of the test hashes, in words of 64 bits."""
    size = 1 << min(MOST_FILTER_BITS, max(LEAST_FILTER_BITS, (64 * hashes.count()).bit_length()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["hash"].to_numpy().view(np.uint64)
            for bits in (_bits(hashes, i, size) for i in range(_PROBES)):
                mask = np.uint64(1) << (bits & np.uint64(63))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((bits >> np.uint64(6)).astype(np.int32)), pa.array(mask.view(np.int64))], ["slot", "mask"]
                )

    filled = hashes.select("hash").mapInArrow(place, "slot int, mask long").groupBy("slot").agg(F.bit_or("mask").alias("mask")).toPandas()
    out = np.zeros(size // 64, np.uint64)
    out[filled["slot"].to_numpy(np.int64)] = filled["mask"].to_numpy(np.int64).view(np.uint64)
    return out


def _may_be_known(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places of the hashes that the filter lets through; each probe looks only at those left."""
    left = np.arange(len(hashes))
    for i in range(_PROBES):
        bits = _bits(hashes[left], i, 64 * len(known))
        left = left[(known[(bits >> np.uint64(6)).astype(np.int64)] >> (bits & np.uint64(63))) & np.uint64(1) != 0]
    return left


def _hit_regions(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches of documents with hashes that some item may have, with the words around them.

    Hits closer than twice ``_REACH`` words share a region, so an overlap never spans two.
    """
    for batch in batches:
        for first, data, offsets in text_chunks(batch["text"]):
            words, at = hash_words(data, offsets)
            places, hashes = [], []
            for fits, found in _masked(words, at):
                hit = _may_be_known(found, known)
                places.append(fits[hit])
                hashes.append(found[hit])
            place, found = np.concatenate(places), np.concatenate(hashes)
            if not len(place):
                continue
            order = np.argsort(place, kind="stable")
            place, found = place[order], found[order]
            of = np.searchsorted(at, place, side="right") - 1
            opens = np.append(True, (np.diff(of) > 0) | (np.diff(place) > 2 * _REACH))
            heads = np.flatnonzero(opens)
            tails = np.append(heads[1:], len(place))
            begin = np.maximum(place[heads] - _REACH, at[of[heads]])
            end = np.minimum(place[tails - 1] + _REACH, at[of[heads] + 1])
            hits = pa.StructArray.from_arrays(
                [pa.array(found.view(np.int64)), pa.array((place - at[of]).astype(np.int32))], ["hash", "place"]
            )
            around = np.concatenate([words[a:b] for a, b in zip(begin, end, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(first + of[heads])),
                    pa.array((begin - at[of[heads]]).astype(np.int32)),
                    _lists(around, np.append(0, np.cumsum(end - begin))),
                    pa.ListArray.from_arrays(pa.array(np.append(heads, len(place)).astype(np.int32)), hits),
                ],
                ["id", "start", "words", "hits"],
            )


def _verify(batches: Iterator[pa.RecordBatch], least_words: int, least_match: float) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("id", pa.int64()), ("item", pa.int64()), *((c, pa.int32()) for c in ("start", "n_words", "n_matched"))])
    for batch in batches:
        rows = []
        for i in range(len(batch)):
            words, item = batch["words"][i].values.to_numpy(), batch["item_words"][i].values.to_numpy()
            # the region's first word stands at this place of the item
            shift = batch["start"][i].as_py() - batch["offset"][i].as_py()
            low, high = max(0, shift), min(len(item), shift + len(words))
            found = longest_overlap(item[low:high] == words[low - shift : high - shift], least_match)
            if found and found[2] >= min(least_words, len(item)):
                start = batch["start"][i].as_py() + low - shift + found[0]
                values = (batch["id"][i].as_py(), batch["item"][i].as_py(), start, found[1], found[2])
                rows.append(dict(zip(schema.names, values, strict=True)))
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def longest_overlap(equal: np.ndarray, least_match: float) -> tuple[int, int, int] | None:
    """``(start, length, matches)`` of the longest stretch that begins and ends with a match and
    has at least ``least_match`` matches; of equally long ones the first."""
    hits = np.flatnonzero(equal)
    if not len(hits):
        return None
    # matches minus what a stretch needs, before and after each hit; a valid stretch doesn't fall
    gain = np.append(0.0, np.cumsum(np.where(equal, 1.0 - least_match, -least_match)))
    lowest = np.minimum.accumulate(gain[hits])
    first = np.searchsorted(-lowest, -(gain[hits + 1] + 1e-9), side="left")
    first = np.minimum(first, np.arange(len(hits)))
    lengths = hits - hits[first] + 1
    best = int(lengths.argmax())
    return int(hits[first[best]]), int(lengths[best]), int(best - first[best] + 1)
