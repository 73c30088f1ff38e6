"""Periodic runs of words, found in the suffix array of each text.

A run is a stretch of words in which words ``period`` apart are identical, as long as it can be. At
its right end stands a square, two equal halves, whose next word breaks the period. Its halves begin
two suffixes with exactly ``period`` words in common: they meet in the interval of the suffix array
whose suffixes share that many words, in different children. So for each interval only the suffixes
outside its largest child look whether the suffix ``period`` words before or after theirs lies in the
interval too. Such squares are then moved left as far as the period holds, which gives the run.

Suffixes are sorted by doubling: each pass ranks stretches of twice the length. The ranks of all
lengths stay at hand and tell how far two suffixes agree, and how far back a square can move. All
steps are numpy operations over the texts of a piece at once; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.words import text_runs
from tidewell.session import ship_package

RUNS = "array<struct<start: long, length: long, period: long>>"
SPACE = r"[\x20\x09-\x0D]+"


def find_runs(docs: DataFrame, *, least_length: int = 6, least_periods: int = 4, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``; columns of these names are replaced.

    Words are what white space separates, numbered from 0, and are compared exactly. ``runs`` holds
    every run of at least ``least_length`` words and ``least_periods`` periods by start, then period;
    the period is the smallest one. ``collapsed`` is the text without words that lie in a run after its
    first period, the others joined by one space. Runs never reach over two rows. A null text has no
    words, like an empty one. Each text is searched whole, in memory that follows its length.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(f"struct<n_words: long, runs: {RUNS}, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        found = [_search(own, least_length, least_periods) for _, own in text_runs(texts)]
        return pa.concat_arrays(found) if found else _search(texts, least_length, least_periods)

    new = ["n_words", "runs", "collapsed"]
    kept = [f"`{c}`" for c in docs.columns if c not in new]
    return docs.select(*kept, search(F.col(text_col).cast("string")).alias("__found")).select(*kept, *[f"__found.{c}" for c in new])


def _search(texts: pa.Array, least_length: int, least_periods: int) -> pa.Array:
    words = pc.split_pattern_regex(texts.fill_null(""), SPACE)
    lists = np.asarray(words.offsets)
    flat = words.flatten()
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(filled)])
    offsets = before[lists - lists[0]]
    flat = flat.filter(pa.array(filled))
    start, length, period = runs_of(flat, offsets, least_length, least_periods)

    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    stays = np.cumsum(change)[:-1] == 0
    kept = np.concatenate([[0], np.cumsum(stays)])[offsets]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), flat.filter(pa.array(stays))), " ")

    text = np.searchsorted(offsets, start, side="right") - 1
    parts = [pa.array(start - offsets[text]), pa.array(length), pa.array(period)]
    rows = pa.StructArray.from_arrays(parts, ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)), rows)
    return pa.StructArray.from_arrays([pa.array(np.diff(offsets)), runs, collapsed], ["n_words", "runs", "collapsed"])


def runs_of(words: pa.Array, offsets: np.ndarray, least_length: int, least_periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in texts that begin at ``offsets``, by start, then period."""
    none = np.zeros(0, np.int64)
    if not len(words):
        return none, none, none
    ranks, order = _suffix_ranks(words.dictionary_encode().indices.to_numpy().astype(np.int64), offsets)
    common = np.zeros(len(words), np.int32)
    shared = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    common[shared] = _agree(ranks, order[shared - 1], order[shared], forward=True)
    end, period = _squares(order, ranks[-1], common, shared, int(np.diff(offsets).max()), least_periods)
    start = end - 2 * period
    start -= _agree(ranks, start, start + period, forward=False)
    length = end - start
    # a stretch also repeats with multiples of its period: the smallest comes first
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    keep = first & (length >= np.maximum(least_length, least_periods * period))
    start, length, period = start[keep], length[keep], period[keep]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def _suffix_ranks(words: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of the stretches of 1, 2, 4, ... words from each position, and all suffixes in order.

    Stretches rank equal only if they are equal and lie within one text. Each list of ranks has
    one more entry, for the position after the last word.
    """
    n = len(words)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    ends = offsets[1:][text]
    key = text * (int(words.max()) + 1) + words
    order = np.argsort(key, kind="stable")
    ranks = [_ranked(np.full(n + 1, -1, np.int32), order, key[order], np.arange(n))]
    width = 1
    while True:
        rank = ranks[-1]
        in_order = rank[order]
        tied = np.zeros(n, bool)
        tied[1:] = in_order[1:] == in_order[:-1]
        tied[:-1] |= tied[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            return ranks, order
        open_ = order[places]
        after = np.where(open_ + width < ends[open_], rank[np.minimum(open_ + width, n)], -1)
        key = rank[open_].astype(np.int64) * (n + 1) + after + 1
        by = np.argsort(key, kind="stable")
        order[places] = open_[by]
        ranks.append(_ranked(rank.copy(), open_[by], key[by], places))
        width *= 2


def _ranked(rank: np.ndarray, suffixes: np.ndarray, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``rank`` with that of ``suffixes``, sorted by ``keys``: the place of the first one with the same key."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    rank[suffixes] = places[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    return rank


def _agree(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, *, forward: bool) -> np.ndarray:
    """How many words agree from positions ``a`` and ``b`` on, or before them."""
    found = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        step = 1 << k
        if forward:
            equal = ranks[k][a + found] == ranks[k][b + found]
        else:
            i, j = a - found - step, b - found - step
            equal = (np.minimum(i, j) >= 0) & (ranks[k][np.maximum(i, 0)] == ranks[k][np.maximum(j, 0)])
        found[equal] += step
    return found


def _squares(
    order: np.ndarray, place: np.ndarray, common: np.ndarray, shared: np.ndarray, longest: int, least_periods: int
) -> tuple[np.ndarray, np.ndarray]:
    """End and period of the squares at the right ends of runs.

    ``common[p]`` is how many words the suffixes at places ``p - 1`` and ``p`` share. Each place in
    ``shared`` divides two children of the interval whose suffixes share that many.
    """
    depth = common[shared]
    left, right = _intervals(common, shared, depth, longest)
    # a run of so many periods has as many suffixes in its interval
    wide = right - left >= least_periods
    shared, depth, left, right = shared[wide], depth[wide], left[wide], right[wide]
    by = np.lexsort((shared, right, left))
    cut, depth, left, right = shared[by], depth[by], left[by], right[by]
    if not len(cut):
        return cut, cut
    opens = np.ones(len(cut), bool)
    opens[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    closes = np.append(opens[1:], True)
    # children: from the last cut, or the interval's start, to each cut, and from the last one to the end
    begin = np.concatenate([np.where(opens, left, np.append(0, cut[:-1])), cut[closes]])
    end = np.concatenate([cut, right[closes]])
    interval = np.cumsum(opens) - 1
    interval = np.concatenate([interval, interval[closes]])
    depth, left, right = (np.concatenate([x, x[closes]]) for x in (depth, left, right))
    by = np.lexsort((begin - end, interval))
    largest = np.ones(len(by), bool)
    largest[1:] = interval[by][1:] != interval[by][:-1]
    small = by[~largest]
    size = (end - begin)[small]
    own = np.repeat(small, size)
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + begin[own]
    suffix, period = order[at], depth[own]

    found = []
    for other in (suffix + period, suffix - period):
        inside = (other >= 0) & (other < len(order))
        there = place[np.where(inside, other, 0)]
        inside &= (left[own] <= there) & (there < right[own]) & ((there < begin[own]) | (there >= end[own]))
        found.append((np.minimum(suffix, other)[inside] + 2 * period[inside], period[inside]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _intervals(common: np.ndarray, at: np.ndarray, depth: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Around each place in ``at``, the widest range of suffixes that share ``depth`` words.

    Least values of ranges of 1, 2, 4, ... places are looked up from the longest down.
    """
    least = [np.append(common, np.int32(0))]
    while 1 << len(least) < longest:
        last, half = least[-1], 1 << (len(least) - 1)
        least.append(np.minimum(last, np.append(last[half:], np.zeros(min(half, len(last)), np.int32))))
    left, right = at.copy(), at.copy()
    for k in range(len(least) - 1, -1, -1):
        step = 1 << k
        right = np.where(least[k][right] >= depth, right + step, right)
        back = left - step
        left = np.where((back >= 0) & (least[k][np.maximum(back, 0)] >= depth), back, left)
    return left - 1, right
