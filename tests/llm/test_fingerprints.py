"""Fingerprints and common parts of made-up texts against direct comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidewell.llm.fingerprints import SPAN, PrefixHashes, add_common_ends, add_fingerprints, add_likeness


def agreeing(a, b):
    n = 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    return n


def changed(rng, text):
    out = list(text)
    for _ in range(rng.randint(0, 4)):
        at = rng.randrange(len(out) + 1)
        out[at : at + rng.randint(0, 3)] = rng.choice(["", "x", "é\U0001f600", "\x00"])
    return "".join(out)


def test_span_hashes_tell_spans_apart():
    rng = random.Random(2)
    text = "".join(rng.choice("ab") for _ in range(400))
    hashes = PrefixHashes(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64))
    a, b, n = (np.array([rng.randrange(top) for _ in range(20_000)]) for top in (390, 390, 10))
    expected = [text[i : i + k] == text[j : j + k] for i, j, k in zip(a, b, n, strict=True)]
    assert (hashes.spans(a, a + n) == hashes.spans(b, b + n)).tolist() == expected


def test_common_ends_likeness_and_equality(spark):
    rng = random.Random(3)
    rows = [(None, ""), ("", ""), (None, None), ("a", ""), ("\x00", "\x00\x00"), ("same", "same"), ("é" * 300_000, "é" * 299_999 + "e")]
    for _ in range(150):
        text = "".join(rng.choice("abcdefghij é\U0001f600") for _ in range(rng.randint(1, 900)))
        rows.append((text, changed(rng, text)))
    docs = spark.createDataFrame([(i, *r, "f", "n") for i, r in enumerate(rows)], "id long, a string, b string, fingerprint string, end string")
    found = add_fingerprints(add_fingerprints(docs, text_col="a", into="fa"), text_col="b", into="fb")
    found = add_common_ends(add_likeness(found, "fa", "fb"), "a", "b")
    got = {r["id"]: r for r in found.collect()}
    for i, (a, b) in enumerate((a or "", b or "") for a, b in rows):
        r = got[i]
        assert (r["fingerprint"], r["end"]) == ("f", "n")
        assert (r["same_start"], r["same_end"]) == (agreeing(a, b), agreeing(a[::-1], b[::-1]))
        assert (r["fa"] == r["fb"]) == (a == b)
        if a == b:
            assert r["likeness"] == 1
        spans = [{t[k : k + SPAN] for k in range(max(1, len(t) - SPAN + 1))} if t else set() for t in (a, b)]
        if len(spans[0]) > 200:
            exact = len(spans[0] & spans[1]) / len(spans[0] | spans[1])
            assert r["likeness"] == pytest.approx(exact, abs=0.25)


def test_missing_fingerprints_and_no_rows(spark):
    docs = spark.createDataFrame([("a" * 272, None)], "a string, b string")
    assert add_likeness(docs, "a", "b").first()["likeness"] is None
    none = spark.createDataFrame([], "text string, a string")
    found = add_common_ends(add_fingerprints(none), "text", "a")
    assert found.columns == ["text", "a", "fingerprint", "same_start", "same_end"]
    assert found.count() == 0
