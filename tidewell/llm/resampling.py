"""Quality selection by importance resampling.

Two generative models of hashed words and word pairs, one of texts to imitate and one of the whole
corpus, give every document an importance weight: how much likelier the target makes it. Gumbel
noise on the log weights turns the k largest into a sample without replacement that follows them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.words import hash_phrases, hash_words, text_chunks
from tidewell.session import ship_package
from tidewell.sinks.staging import stage

FEATURE_BITS = 20
PRIOR = 3.0
LEAST_FACTOR = 2.0
_BINS = 1024
_SMALL = 50_000


def resample(
    docs: DataFrame, target: DataFrame, *, keep_share: float, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, log_weight)`` of the sampled documents, ``keep_share`` of all rows of ``docs``.

    ``target`` holds texts to imitate. Log weights are means per feature times the features of an
    average document, so that a text's length has no say. Texts that are null or have no word weigh
    0, as does everything if ``target`` is empty. Noise comes from the id, so rows that share one
    (null is one too) are drawn alike if their texts are equal, and a tie at the end of the sample
    is kept whole. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    corpus, wanted = _feature_counts(texts.select("text")), _feature_counts(target.select(F.col(text_col).cast("string").alias("text")))
    rows = docs.count()
    ratio = spark.sparkContext.broadcast(log_ratio(wanted, corpus))
    length = corpus.sum() / max(1, rows)
    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    weighed = stage(
        texts.withColumn("noise", -F.log(-F.log(uniform)))
        .mapInArrow(lambda batches: _weigh(batches, ratio.value, length), _schema_of(texts)),
        "weights",
    )
    least = _kth_largest(weighed.select("key"), round(keep_share * rows))
    return weighed.where(F.col("key") >= least).select(F.col("id").alias(id_col), "log_weight")


def _schema_of(texts: DataFrame) -> str:
    return f"id {texts.schema['id'].dataType.simpleString()}, log_weight double, key double"


def log_ratio(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log of target over corpus probability for each feature.

    Both are counted in occurrences expected in the target and smoothed by ``PRIOR`` of them, so
    that a feature too rare to be expected there says nothing, however large the corpus is. Nor do
    features that are less than ``LEAST_FACTOR`` times as likely on one side: their noise would
    drown the few words that tell texts apart.
    """
    if not target.sum() or not corpus.sum():
        return np.zeros(len(corpus))
    expected = corpus * (target.sum() / corpus.sum())
    ratio = np.log((target + PRIOR) / (expected + PRIOR))
    return np.where(np.abs(ratio) < np.log(LEAST_FACTOR), 0.0, ratio)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and of all pairs inside a text, and the text that each belongs to."""
    words, at = hash_words(data, offsets)
    of = np.repeat(np.arange(len(at) - 1), np.diff(at))
    pairs, inside = hash_phrases(words, 2), of[1:] == of[:-1]
    hashes = np.concatenate([words, pairs[inside]])
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate([of, of[1:][inside]])


def _feature_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs; the driver gets one row a bucket, whatever the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch["text"]):
                total += np.bincount(_features(data, offsets)[0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["feature", "n"])

    found = texts.mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << FEATURE_BITS)
    out[found["feature"].to_numpy()] = found["n"].to_numpy()
    return out


def _weigh(batches: Iterator[pa.RecordBatch], ratio: np.ndarray, length: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch["text"]):
            features, of = _features(data, offsets)
            n = len(offsets) - 1
            sizes = np.maximum(np.bincount(of, minlength=n), 1)
            weight = np.bincount(of, ratio[features], minlength=n) / sizes * length
            noise = batch["noise"].slice(first, n).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch["id"].slice(first, n), pa.array(weight), pa.array(weight + noise)], ["id", "log_weight", "key"]
            )


def _kth_largest(keys: DataFrame, k: int) -> float:
    """The ``k``-th largest key, found by counting ever finer bins, without sorting the keys."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    if k <= 0 or low is None:
        return float("inf")
    while True:
        within = keys.where((F.col("key") >= low) & (F.col("key") <= high))
        width = (high - low) / _BINS
        if width <= 0 or low + width == low:
            return low
        bins = F.least(F.floor((F.col("key") - F.lit(low)) / F.lit(width)), F.lit(_BINS - 1))
        counts = within.groupBy(bins.alias("bin")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for row in counts.orderBy(F.desc("bin")).collect():
            if row["n"] >= k:
                break
            k -= row["n"]
        else:
            return low
        low, high = row["low"], row["high"]
        if row["n"] <= _SMALL:
            last = keys.where((F.col("key") >= low) & (F.col("key") <= high)).orderBy(F.desc("key")).limit(k)
            return last.agg(F.min("key")).first()[0]
