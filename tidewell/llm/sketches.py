"""Shingle sets of texts and their similarity sketches."""

from __future__ import annotations

import numpy as np

from tidewell.llm.words import hash_phrases, mix, seeds

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(words: np.ndarray, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``k``-word shingles of each text, ascending, and where each set begins.

    A text of fewer than ``k`` words has one shingle, all its words; a text without words none.
    """
    phrases = hash_phrases(words, k)
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= k:
            sets.append(np.unique(phrases[a : b - k + 1]))
        elif b > a:
            sets.append(hash_phrases(words[a:b], b - a))
        else:
            sets.append(words[:0])
    begins = np.zeros(len(at), np.int64)
    np.cumsum([len(s) for s in sets], out=begins[1:])
    return (np.concatenate(sets) if sets else words[:0]), begins


def sketch(elements: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketches, one row of ``size`` (a power of two) values per set.

    Rounds of bin placement: in each of the first ``size`` rounds every element falls into one
    hashed bin with a hashed value, and a bin keeps the least value of the first round that
    reached it. In ``size`` further rounds every element goes to one set bin, so that each
    coordinate of a non-empty set fills. Two sets agree in a coordinate with a probability equal
    to their Jaccard similarity. A set is done as soon as its bins are full, so large sets take
    one round and small sets few elements a round. Rows of empty sets stay at the largest value.
    """
    n = len(begins) - 1
    out = np.full(n * size, _EMPTY)
    full = np.diff(begins) == 0
    owner = np.repeat(np.arange(n), np.diff(begins))
    left, of = elements, owner
    shift = np.uint64(64 - size.bit_length() + 1)
    for seed in seeds(size, start=1 << 40):
        if not len(left):
            break
        value = mix(left ^ seed)
        bins = of * size + (value >> shift).astype(np.int64)
        fresh = out[bins] == _EMPTY
        np.minimum.at(out, bins[fresh], value[fresh])
        full |= (out.reshape(n, size) != _EMPTY).all(axis=1)
        going = ~full[of]
        left, of = left[going], of[going]
    if len(left):
        rows, firsts = np.unique(of, return_index=True)
        table = out.reshape(n, size)
        for b, seed in enumerate(seeds(size, start=1 << 41)):
            least = np.minimum.reduceat(mix(left ^ seed), firsts)
            table[rows, b] = np.where(table[rows, b] == _EMPTY, least, table[rows, b])
    return out.reshape(n, size)


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` coordinates; bands differ in their hash functions."""
    n, size = sketches.shape
    parts = sketches.reshape(n, size // rows, rows)
    out = np.zeros(parts.shape[:2], np.uint64) + seeds(size // rows, start=1 << 42)
    for j in range(rows):
        out = mix(out ^ parts[:, :, j]) * np.uint64(0x9E3779B97F4A7C15)
    return out
