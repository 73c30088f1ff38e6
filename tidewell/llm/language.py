"""Language identification with bit-sliced Bloom filters of character n-grams.

One table holds the filters of all languages: a slot has one bit a language, in as many 64-bit masks
as they need, and the AND of an n-gram's slots names every language that has it. A text's votes are
counted per language over all its n-grams, corrected for the filters' false positives, and the
language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.words import hash_phrases, mix, seeds, text_runs
from tidewell.session import ship_package
from tidewell.sinks.staging import stage

UNDETERMINED = "und"
GRAM = 4
SLOTS = 1 << 20
PROBES = 2
MASK_BITS = 64
HASHES = 1 << 52

# Text is handled in pieces of this size, so that memory doesn't follow the size of a batch.
PIECE_BYTES = 1 << 18

_LETTER = r"\p{L}"
_NO_LETTER = np.array([not chr(b).isalpha() for b in range(128)])


@dataclass
class LanguageFilters:
    """``slots`` holds a row of masks for every 64 languages, ``false_rate`` each language's share of chance hits."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray


def fit_languages(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang",
    sample_documents: int = 5_000, least_count: int = 3, least_share: float = 0.1,
) -> LanguageFilters:
    """Learn the filters from labelled rows; rows with a null text or label are left out.

    Of each language all distinct texts are read if it has at most ``sample_documents``, else about
    as many, drawn by a hash of the text, so a rare language is learned from as much as a large
    table has of it. An n-gram enters
    a language's filter if it occurs ``least_count`` times there and at least ``least_share``
    times as often, relative to the language's text, as in the language where it is commonest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL")
    n_texts = F.approx_count_distinct(F.xxhash64("text"))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("count"), n_texts.alias("texts")).orderBy(F.desc("count"), "lang").collect()
    names = [r["lang"] for r in sizes]
    # the counts are estimates: a fifth more is drawn, so that no small language loses texts
    drawn = [(r["lang"], int(min(1.0, 1.2 * sample_documents / max(1, r["texts"])) * HASHES)) for r in sizes]
    grams = stage(
        rows.join(F.broadcast(spark.createDataFrame(drawn, "lang string, drawn long")), "lang")
        .where(F.pmod(F.xxhash64("text"), F.lit(HASHES)) < F.col("drawn")).select("text", "lang").distinct()
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "language-grams",
    )
    totals = {r["lang"]: r["n"] for r in grams.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    known = spark.createDataFrame(
        [(name, *divmod(i, MASK_BITS), totals.get(name, 0)) for i, name in enumerate(names)], "lang string, part int, bit int, total long"
    )
    of_gram = F.struct("n", (F.col("n") / F.col("total")).alias("rate"), "part", F.expr("shiftleft(1L, bit)").alias("mask"))
    masks = (
        grams.join(F.broadcast(known), "lang").select("gram", of_gram.alias("one"))
        .groupBy("gram").agg(F.collect_list("one").alias("has"), F.max("one.rate").alias("top"))
        .select("gram", F.explode("has").alias("one"), "top")
        .where((F.col("one.n") >= least_count) & (F.col("one.rate") >= least_share * F.col("top")))
        .groupBy("gram", "one.part").agg(F.bit_or("one.mask").alias("mask"))
    )
    filled = (
        masks.mapInArrow(_place, "slot int, part int, mask long").groupBy("slot", "part").agg(F.bit_or("mask").alias("mask")).toPandas()
    )
    slots = np.zeros((-(-len(names) // MASK_BITS), SLOTS), np.uint64)
    slots[filled["part"].to_numpy(np.int64), filled["slot"].to_numpy(np.int64)] = filled["mask"].to_numpy(np.int64).view(np.uint64)
    fill = np.array([np.count_nonzero(slots[i // MASK_BITS] & np.uint64(1 << i % MASK_BITS)) / SLOTS for i in range(len(names))])
    return LanguageFilters(names, slots, fill**PROBES)


def identify_languages(docs: DataFrame, filters: LanguageFilters, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced.

    A text that is null or has no letter gets ``und`` and 0. The score is the winner's corrected
    share of n-grams, from 0 to 1; equal shares go to the language with more labelled texts, and
    so do texts that match no filter, with score 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(filters)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = _predict(texts, shared.value)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    kept = [docs[f"`{c}`"] for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict(F.col(text_col).cast("string")).alias("__found")).select(
        *[f"`{c}`" for c in docs.columns if c not in ("lang_pred", "score")], "__found.lang_pred", "__found.score"
    )


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per run of texts: index of the first, hashes of all n-grams, where each text begins.

    Letters are lower-cased, other ASCII characters blank; a text has one blank before and after.
    """
    for first, own in text_runs(texts, PIECE_BYTES):
        padded = pc.binary_join_element_wise("", pc.utf8_lower(own.fill_null("")), "", " ")
        letters = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), np.uint32).copy()
        letters[letters < 128] = np.where(_NO_LETTER, 0x20, np.arange(128))[letters[letters < 128]]
        ends = np.cumsum(pc.utf8_length(padded).to_numpy(zero_copy_only=False), dtype=np.int64)
        grams = hash_phrases(letters.astype(np.uint64), GRAM)
        inside = np.ones(len(letters), bool)
        for j in range(1, GRAM):
            inside[np.maximum(ends - j, 0)] = False
        at = np.zeros(len(ends) + 1, np.int64)
        np.cumsum(np.maximum(np.diff(ends, prepend=0) - GRAM + 1, 0), out=at[1:])
        yield first, grams[inside[: len(grams)]], at


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name in pc.unique(batch["lang"]).to_pylist():
            own = batch["text"].filter(pc.equal(batch["lang"], name))
            for _, grams, _ in _grams(own):
                found, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"],
                )


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(mix(grams ^ seed) & np.uint64(SLOTS - 1)).astype(np.int64) for seed in seeds(PROBES, start=1 << 43)]


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slots in _slots(batch["gram"].to_numpy().view(np.uint64)):
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), batch["part"], batch["mask"]], ["slot", "part", "mask"])


def _predict(texts: pa.Array, filters: LanguageFilters) -> tuple[np.ndarray, np.ndarray]:
    names = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if not filters.languages:
        return names, scores
    lettered = pc.match_substring_regex(texts.fill_null(""), _LETTER).to_numpy(zero_copy_only=False)
    for first, grams, at in _grams(texts):
        places = _slots(grams)
        sizes = np.maximum(np.diff(at), 1)
        shares = np.zeros((len(at) - 1, len(filters.languages)))
        for i, rate in enumerate(filters.false_rate):
            if i % MASK_BITS == 0:
                masks = np.bitwise_and.reduce([filters.slots[i // MASK_BITS][slots] for slots in places])
            hits = np.zeros(len(masks) + 1, np.int64)
            np.cumsum((masks >> np.uint64(i % MASK_BITS)) & np.uint64(1), out=hits[1:])
            shares[:, i] = np.maximum(((hits[at[1:]] - hits[at[:-1]]) / sizes - rate) / (1 - rate), 0)
        best = shares.argmax(axis=1)
        here = slice(first, first + len(best))
        names[here] = np.where(lettered[here], np.array(filters.languages, object)[best], UNDETERMINED)
        scores[here] = np.where(lettered[here], shares[np.arange(len(best)), best], 0.0)
    return names, scores
