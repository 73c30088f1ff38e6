"""Fingerprints and common parts of texts from prefix hashes.

The characters of a text are the coefficients of a polynomial, and an array holds its value, modulo a
prime, after every character. A difference of two entries is the hash of the span between them,
wherever it stands, so any two spans are compared in one step, and where two texts begin to differ is
found by binary search over the length of equal spans.

A fingerprint is the hash of the whole text and a sample of the hashes of all its spans of 16
characters: the least one of each of 64 classes. Texts with much in common share many of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.words import mix, runs_of_size
from tidewell.session import ship_package

PRIME = (1 << 31) - 1
# Two polynomials make chance agreement a matter of one in 2^62.
POINTS = (1_103_515_245, 69_069_069)
SPAN = 16
CLASSES = 64
PIECE_BYTES = 1 << 18
# Hexadecimal digits in groups of four: the whole text's hash, then one group for each class.
DIGITS, GROUP = 16 + 4 * CLASSES, 4


def add_fingerprints(docs: DataFrame, *, text_col: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of a text, 272 hexadecimal digits, as the last column ``into``.

    Equal texts have equal fingerprints. A null text counts as empty. A text of fewer than 16
    characters has one span, itself; an empty one has none. A column named ``into`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_fingerprints(*p) for p in _pieces(texts)] or [pa.array([], pa.string())])

    return _with(docs, **{into: fingerprint(F.col(text_col).cast("string"))})


def add_likeness(docs: DataFrame, a: str, b: str, *, into: str = "likeness") -> DataFrame:
    """``docs`` with the likeness of two fingerprints, from 0 to 1, as the last column ``into``.

    It estimates how many of the different spans of both texts they share. It is 1 for equal texts, two
    empty ones included, and null if a fingerprint is null. A column named ``into`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
        return _likeness(a, b)

    return _with(docs, **{into: likeness(F.col(a), F.col(b))})


def add_common_ends(docs: DataFrame, a: str, b: str, *, start: str = "same_start", end: str = "same_end") -> DataFrame:
    """``docs`` with the number of characters in which two texts agree from their starts and before their ends.

    Null texts count as empty. Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<start: long, end: long>")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        found = [_common_ends(*p) for p in _pieces(a, b)]
        starts, ends = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
        return pa.StructArray.from_arrays([pa.array(starts), pa.array(ends)], ["start", "end"])

    compared = _with(docs, __common=compare(F.col(a).cast("string"), F.col(b).cast("string")))
    return _with(compared, **{start: F.col("__common.start"), end: F.col("__common.end")}).drop("__common")


def _with(docs: DataFrame, **new: Column) -> DataFrame:
    return docs.select(*[f"`{c}`" for c in docs.columns if c not in new], *[column.alias(name) for name, column in new.items()])


class PrefixHashes:
    """Hashes of all spans of a sequence of characters."""

    def __init__(self, letters: np.ndarray):
        self._sums, self._back = [], []
        for point in POINTS:
            terms = _modulo((letters + np.uint64(1)) * _powers(point, len(letters)))
            self._sums.append(_modulo(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])))
            self._back.append(_powers(pow(point, -1, PRIME), len(letters) + 1))

    def spans(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hashes of the spans from ``start`` to ``end``, exclusive, the same wherever a span stands."""
        first, second = (
            _modulo(_modulo(sums[end] + np.uint64(PRIME) - sums[start]) * back[start]) for sums, back in zip(self._sums, self._back, strict=True)
        )
        return (first << np.uint64(31)) | second


def _modulo(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime 2^31 - 1, by adding up its groups of 31 bits."""
    prime = np.uint64(PRIME)
    x = (x & prime) + (x >> np.uint64(31))
    x = (x & prime) + (x >> np.uint64(31))
    return np.where(x >= prime, x - prime, x)


_known_powers: dict[int, np.ndarray] = {}


def _powers(point: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``point``, kept for pieces of the usual size."""
    powers = _known_powers.get(point, np.ones(1, np.uint64))
    while len(powers) < n:
        powers = np.concatenate([powers, _modulo(powers * np.uint64(pow(point, len(powers), PRIME)))])
    if len(powers) <= 2 * PIECE_BYTES:
        _known_powers[point] = powers
    return powers[:n]


def _pieces(*columns: pa.Array) -> Iterator[tuple]:
    """Per run of rows and for each column: the characters of all texts, and where each text begins."""
    sizes = sum(pc.binary_length(c).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    for first, last in runs_of_size(sizes, PIECE_BYTES):
        piece = []
        for column in columns:
            texts = column.slice(first, last - first).fill_null("")
            letters = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
            piece += [letters, np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])]
        yield tuple(piece)


def _fingerprints(letters: np.ndarray, begins: np.ndarray) -> pa.Array:
    hashes, n, sizes = PrefixHashes(letters), len(begins) - 1, np.diff(begins)
    least = np.full(n * CLASSES, np.iinfo(np.uint64).max)
    starts = max(0, len(letters) - SPAN + 1)
    text = np.repeat(np.arange(n), sizes)[:starts]
    inside = np.arange(starts) + SPAN <= begins[1:][text]
    short = np.flatnonzero((sizes > 0) & (sizes < SPAN))
    spans = hashes.spans(slice(0, starts), slice(SPAN, SPAN + starts))[inside] if starts else np.zeros(0, np.uint64)
    spans = mix(np.concatenate([spans, hashes.spans(begins[short], begins[short + 1])]))
    text = np.concatenate([text[inside], short])
    np.minimum.at(least, text * CLASSES + (spans >> np.uint64(58)).astype(np.int64), spans)
    # 0 stands for a class without spans
    groups = np.where(least == np.iinfo(np.uint64).max, 0, 1 + least % np.uint64(65_535)).astype(">u2").reshape(n, CLASSES)
    whole = hashes.spans(begins[:-1], begins[1:]).astype(">u8")
    digits = np.concatenate([whole.view(np.uint8).reshape(n, 8), groups.view(np.uint8)], axis=1).tobytes().hex().encode()
    offsets = np.arange(n + 1, dtype=np.int32) * DIGITS
    return pa.StringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(digits))


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    known = pc.and_(a.is_valid(), b.is_valid())
    x, y = (np.frombuffer("".join(c.filter(known).to_pylist()).encode(), f"S{GROUP}").reshape(-1, DIGITS // GROUP) for c in (a, b))
    whole = DIGITS // GROUP - CLASSES
    same = x == y
    filled = (x[:, whole:] != b"0000") | (y[:, whole:] != b"0000")
    shared = (same[:, whole:] & filled).sum(axis=1) / np.maximum(filled.sum(axis=1), 1)
    likeness = np.full(len(a), np.nan)
    known = known.to_numpy(zero_copy_only=False)
    likeness[known] = np.where(same.all(axis=1), 1.0, shared)
    return pa.array(likeness, mask=~known)


def _common_ends(a: np.ndarray, begins_a: np.ndarray, b: np.ndarray, begins_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes_a, hashes_b = PrefixHashes(a), PrefixHashes(b)
    most = np.minimum(np.diff(begins_a), np.diff(begins_b))
    from_start = _longest(most, lambda n: hashes_a.spans(begins_a[:-1], begins_a[:-1] + n) == hashes_b.spans(begins_b[:-1], begins_b[:-1] + n))
    to_end = _longest(most, lambda n: hashes_a.spans(begins_a[1:] - n, begins_a[1:]) == hashes_b.spans(begins_b[1:] - n, begins_b[1:]))
    return from_start, to_end


def _longest(most: np.ndarray, equal) -> np.ndarray:
    """The greatest lengths up to ``most`` for which ``equal`` holds, as it does for all smaller ones."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        holds = equal(middle)
        low, high = np.where(holds, middle, low), np.where(holds, high, middle - 1)
    return low
