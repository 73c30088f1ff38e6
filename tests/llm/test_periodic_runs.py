"""Periodic runs of made-up texts against a search of every period."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tidewell.llm.periodic_runs import find_runs, runs_of


def all_runs(words, least_length=6, least_periods=4):
    """Every longest stretch with each period, the smallest period of each."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i >= q:
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((s, n, q) for (s, n), q in found.items() if n >= max(least_length, least_periods * q))


def collapsed(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def periodic(rng, n, letters):
    words = [rng.choice(letters) for _ in range(n)]
    for _ in range(rng.randint(0, 3)):
        a, p = rng.randrange(n), rng.randint(1, 9)
        for i in range(a + p, min(n, a + rng.randint(p, 12 * p))):
            words[i] = words[i - p]
    return words


@pytest.mark.parametrize("least_periods", [2, 4])
def test_runs_of_many_texts_at_once(least_periods):
    rng = random.Random(least_periods)
    for _ in range(150):
        texts = [periodic(rng, rng.randint(1, 90), "ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randint(1, 5))]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        expected = [(s + offsets[i], n, q) for i, t in enumerate(texts) for s, n, q in all_runs(t, 2, least_periods)]
        found = runs_of(pa.array([w for t in texts for w in t]), offsets, 2, least_periods)
        assert list(zip(*(x.tolist() for x in found), strict=True)) == expected


def test_documents_with_odd_texts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a A a a a a", "é\té x é é é é é é ", "x " * 30_000]
    texts += [" ".join(periodic(rng, 60, "abc")) for _ in range(40)] + ["q w e r " * 4, "q w e r " * 3 + "q w e"]
    texts += texts[-3:]
    rows = [(i, t, "w", "r") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, key string")
    got = {r["doc_id"]: r for r in find_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else all_runs(words)
        row = got[i]
        assert (row["key"], row["text"], row["n_words"]) == ("r", text, len(words))
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == collapsed(words, runs)
    assert find_runs(docs.where("doc_id < 0")).count() == 0
