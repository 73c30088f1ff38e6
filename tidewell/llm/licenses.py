"""License scan: find license phrases and texts by diagonal voting.

The rolling hashes of all k consecutive words of all texts are joined with the places where templates
have them. Hits on one diagonal (document place minus template place) belong to one copy of the
template, hits on neighbouring diagonals to a copy with an inserted or missing word. Short phrases are
one hash, so a hit is a place. Longer templates need most of their words, and in the span of the copy
the words that tell licenses apart must be exactly the template's.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.words import NOT_ALPHANUMERIC, hash_phrases, hash_words, text_chunks
from tidewell.session import ship_package

# Phrases that name a license by themselves.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Characteristic sentences of common licenses, and the short notices that name them.
TEMPLATES = {
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "apache license version 2 0": "apache-2.0",
    "apache license 2 0": "apache-2.0",
    "apache 2 0 license": "apache-2.0",
    "mit license": "mit",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "mozilla public license": "mpl",
    "gnu lesser general public license version 2 1": "lgpl-2.1",
    "gnu lesser general public license version 3": "lgpl-3",
    "gnu affero general public license version 3": "agpl-3",
}
TEMPLATES |= {
    f"gnu general public license {text}": f"gpl-{version}"
    for version in (1, 2, 3)
    for text in (f"version {version}", f"as published by the free software foundation either version {version} of the license")
}
TEMPLATES |= {
    f"{text} {version}": f"cc-{short.replace(' ', '-')}-{version}"
    for version, no_derivatives in (("3.0", "noderivs"), ("4.0", "noderivatives"))
    for short, terms in (
        ("by", ""), ("by sa", " sharealike"), ("by nd", f" {no_derivatives}"),
        ("by nc", " noncommercial"), ("by nc sa", " noncommercial sharealike"), ("by nc nd", f" noncommercial {no_derivatives}"),
    )
    for text in (f"cc {short}", f"creative commons attribution{terms}")
}

# Words that change which license a sentence names, or what it grants.
TELLING_WORDS = (
    *map(str, range(21)), "nc", "sa", "nd", "commercial", "noncommercial", "share", "alike", "sharealike", "derivatives", "noderivatives",
    "derivs", "noderivs", "gnu", "lesser", "library", "affero", "apache", "mozilla", "not", "no", "non", "never",
    "granted", "denied", "permitted", "prohibited", "forbidden",
)

# One of these so many words before a license's name denies it.
DENIALS = ("not", "no", "non", "never")
DENIAL_REACH = 4

K = 3
DRIFT = 2


@dataclass
class Template:
    """A phrase or text to find: hashes of each ``k`` of its words, and its telling words by number."""

    label: str
    is_phrase: bool
    k: int
    n_words: int
    grams: list[int]
    telling: list[int]


def scan_licenses(
    docs: DataFrame, *, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None,
    least_cover: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: ``(id, n_words, n_base, first_word, last_word, base_labels, labels, score)``.

    ``n_base`` counts the places of all ``phrases``, and the two words are the smallest and largest
    start among them, from 0, or null. ``labels`` adds those of the ``templates`` of which at least
    ``least_cover`` of the k-grams are found within a drift of two words, if the ``TELLING_WORDS``
    there are the template's, in its order, and no word just before them denies it. Both lists are distinct, sorted and joined by commas,
    or empty. The score is the share of the best match: 1 for a phrase, its cover for a template,
    else 0. Rows with the same id, which may be null, and the same text are one document. Null texts have
    no words, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    telling = _words(" ".join(TELLING_WORDS)).tolist()
    known = [_template(text, label, True, telling) for text, label in (PHRASES if phrases is None else phrases).items()]
    known += [_template(text, label, False, telling) for text, label in (TEMPLATES if templates is None else templates).items()]
    # telling words have numbers below zero
    places = [(_signed(h), i, place) for i, t in enumerate(known) for place, h in enumerate(t.grams)]
    places += [(_signed(int(hash_phrases(np.array([word], np.uint64), 1)[0])), -1 - i, 0) for i, word in enumerate(telling)]
    sizes = sorted({1, *(t.k for t in known)})

    text = F.col(text_col).cast("string")
    grams = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("content"), text.alias("text")).mapInArrow(
        lambda batches: _rolling(batches, sizes), "id long, content long, word int, hash long"
    )
    # the templates are a parameter, not data
    hits = grams.join(F.broadcast(spark.createDataFrame(places, "hash long, template int, place int")), "hash", "left")
    votes = (
        hits.where("template IS NOT NULL OR hash IS NULL")
        .groupBy("id", "content", "template", (F.col("word") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"), F.max("word").alias("word"))
    )
    gathered = votes.groupBy("id", "content").agg(
        F.max(F.when(F.col("template").isNull(), F.col("word"))).cast("long").alias("n_words"),
        F.collect_list(F.when(F.col("template").isNotNull(), F.struct("template", "diagonal", "places"))).alias("votes"),
    )

    @F.arrow_udf("n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def verify(n_words: pa.Array, votes: pa.Array) -> pa.Array:
        return _verify(n_words, votes, known, least_cover)

    return gathered.select(F.col("id").alias(id_col), "n_words", verify("n_words", "votes").alias("found")).select(id_col, "n_words", "found.*")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _words(text: str) -> np.ndarray:
    _, data, offsets = next(text_chunks(pa.array([text])))
    return hash_words(data, offsets, NOT_ALPHANUMERIC)[0]


def _template(text: str, label: str, is_phrase: bool, telling: list[int]) -> Template:
    words = _words(text)
    k = len(words) if is_phrase else min(K, len(words))
    return Template(label, is_phrase, k, len(words), hash_phrases(words, k).tolist(), [telling.index(w) for w in words.tolist() if w in telling])


def _rolling(batches: Iterator[pa.RecordBatch], sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """The hash of the k words from each word on, for each k, and per text its number of words without a hash."""
    for batch in batches:
        for first, data, offsets in text_chunks(batch["text"]):
            words, at = hash_words(data, offsets, NOT_ALPHANUMERIC)
            n = np.diff(at)
            text = np.repeat(np.arange(len(n)), n)
            left = at[1:][text] - np.arange(len(words))
            found = [(np.arange(len(n)), n, pa.nulls(len(n), pa.int64()))]
            for k in sizes:
                whole = np.flatnonzero(left >= k)
                found.append((text[whole], whole - at[text[whole]], pa.array(hash_phrases(words, k)[whole].view(np.int64))))
            for text_of, word, hashes in found:
                rows = pa.array(first + text_of)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(rows), batch["content"].take(rows), pa.array(word.astype(np.int32)), hashes], ["id", "content", "word", "hash"]
                )


def _verify(n_words: pa.Array, votes: pa.Array, known: list[Template], least_cover: float) -> pa.Array:
    rows = []
    for n, votes_of_text in zip(n_words.to_pylist(), votes.to_pylist(), strict=True):
        starts, labels, base_labels, score = [], set(), set(), 0.0
        diagonals, tells = defaultdict(dict), []
        for vote in votes_of_text:
            if vote["template"] < 0:
                tells.append((vote["diagonal"], -1 - vote["template"]))
            elif known[vote["template"]].is_phrase:
                starts.append(vote["diagonal"])
                base_labels.add(known[vote["template"]].label)
            else:
                diagonals[vote["template"]][vote["diagonal"]] = vote["places"]
        tells.sort()
        for i, places in diagonals.items():
            cover = _best_cover(known[i], places, tells, n, least_cover)
            if cover:
                labels.add(known[i].label)
                score = max(score, cover)
        rows.append({
            "n_base": len(starts), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(base_labels)), "labels": ",".join(sorted(labels | base_labels)), "score": 1.0 if starts else score,
        })
    kinds = {"n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
    return pa.array(rows, pa.struct(list(kinds.items())))


def _best_cover(template: Template, places: dict[int, list[int]], tells: list[tuple[int, int]], n: int, least_cover: float) -> float:
    """The largest share of the template that neighbouring diagonals hold where its telling words stand; 0 if none."""
    best = 0.0
    for diagonal in places:
        # where the template would begin, for each of its places that was hit
        begins = {p: diagonal + drift for drift in range(DRIFT, -1, -1) for p in places.get(diagonal + drift, ())}
        cover = len(begins) / len(template.grams)
        if cover < least_cover or cover <= best:
            continue
        begin, end = max(begins[min(begins)], 0), min(begins[max(begins)] + template.n_words, n)
        inside = tells[bisect_left(tells, (begin, -1)) : bisect_left(tells, (end, -1))]
        before = tells[bisect_left(tells, (begin - DENIAL_REACH, -1)) : bisect_left(tells, (begin, -1))]
        if [word for _, word in inside] == template.telling and not any(TELLING_WORDS[word] in DENIALS for _, word in before):
            best = cover
    return best
