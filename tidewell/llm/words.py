"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

The separators are ASCII bytes, which never occur inside a multi-byte character, so words can be
cut on bytes. Every word becomes a 64-bit hash; phrases are combined from the hashes of their
words. Tasks call these functions batch by batch, so memory follows the batch, not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = (0x20, *range(0x09, 0x0E))
NOT_ALPHANUMERIC = (*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80))

CHUNK_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: equal inputs stay equal, others spread over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, start: int = 1) -> np.ndarray:
    """``n`` fixed 64-bit constants."""
    with np.errstate(over="ignore"):
        return mix(np.arange(start, start + n, dtype=np.uint64) * _GOLDEN)


def text_chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most`` bytes: index of the first text, bytes, offsets.

    Null texts are empty. One text longer than ``most`` is a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, side="right")) - 1)
        yield first, raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def text_runs(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``most`` bytes, as views: index of the first text, the texts."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    for first, last in runs_of_size(sizes, most):
        yield first, texts.slice(first, last - first)


def runs_of_size(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """First and last place, exclusive, of runs whose sizes add up to ``most`` or that have one item."""
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield first, last
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: tuple[int, ...] = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, A-Z as a-z, and per text where its words begin and end."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    separating = np.zeros(256, bool)
    separating[list(separators)] = True
    data = _LOWER[data]
    inside = ~separating[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = offsets[:-1][offsets[:-1] < n]
    begins[cut] = inside[cut]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    before = np.cumsum(inside) - inside
    at = before[starts]
    lengths = np.diff(np.append(at, len(letters)))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    letters *= seeds(int(lengths.max()))[place]
    return mix(np.add.reduceat(letters, at)), np.searchsorted(starts, offsets)


def hash_phrases(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` words from each position on, across text ends; the last k-1 are missing."""
    n = max(0, len(words) - k + 1)
    out = np.zeros(n, np.uint64)
    for j, c in enumerate(seeds(k, start=1 << 32)):
        out += words[j : j + n] * (c | np.uint64(1))
    return mix(out)
