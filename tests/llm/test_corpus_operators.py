"""Corpus operators against brute force on small rows, odd ones included. All texts are made up."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidewell.llm.decontamination import find_leaks, remove_leaks
from tidewell.llm.html_text import extract_main_text, main_text
from tidewell.llm.language import fit_languages, identify_languages
from tidewell.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tidewell.llm.line_dedup import PAIRS_PER_EDIT, _pair_parities, _within_edits, dedup_lines
from tidewell.llm.mixing import mix_sources, source_weights
from tidewell.llm.near_duplicates import near_duplicates
from tidewell.llm.quality_rules import POLICIES, RULES, apply_policy, policy_ablations, quality_ledger
from tidewell.llm.resampling import resample

SCHEMA = "doc_id long, text string, lang string, source string, key string, component string"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti") for b in ("den", "fal", "gur", "hom", "jit", "kes")]


def sentence(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(VOCABULARY) for _ in range(n)]


def table(spark, texts, ids=None):
    """Documents with two columns whose names the operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "xx", "s", "k", "c") for i, t in zip(ids, texts, strict=True)], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text, k):
    words = words_of(text)
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} if words else set()


def classes(texts, k, similarity=0.8):
    sets, parent = [shingles(t, k) for t in texts], list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 100 * similarity * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in range(len(texts))}


@pytest.mark.parametrize("k", [2, 5])
def test_near_duplicates_equal_brute_force(spark, k):
    rng = random.Random(k)
    texts = [None, "", " \n\t", "one", "ONE", "one two", "é " * 3000, "é " * 2999]
    for _ in range(12):
        base = sentence(rng, rng.randint(5, 150))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(VOCABULARY) + "x"
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else "  ".join(copy))
    got = near_duplicates(table(spark, texts), words=k).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == classes(texts, k)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(table(spark, [])).count() == 0
    rows = near_duplicates(table(spark, ["a b c d e f", "a b c d e f", "q r s t u v"], [None, 4, None])).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1, r["kept"]) for r in rows) == [(-1, -1, True), (-1, 4, False), (4, 4, True)]


def test_leaks_tolerate_substitutions(spark):
    rng = random.Random(3)
    items = [" ".join(sentence(rng, n)) for n in (15, 30, 60, 4)]
    changed = items[1].split()
    for i in (4, 13, 22):
        changed[i] = "changed"
    around = [" ".join(sentence(rng, 40)) for _ in range(4)]
    texts = [f"{around[0]} {items[0].upper()} {around[1]}", " ".join(changed), f"{around[2]}\n{' '.join(items[2].split()[10:30])}", *around, items[3], None, ""]
    docs, bench = table(spark, texts), table(spark, [*items, None, ""]).withColumnRenamed("doc_id", "item_id")
    leaks = find_leaks(docs, bench)
    assert {(r["doc_id"], r["item_id"]): (r["start"], r["n_words"], r["n_matched"]) for r in leaks.collect()} == {
        (0, 0): (40, 15, 15), (1, 1): (0, 30, 27), (2, 2): (40, 20, 20),
    }
    assert {r["doc_id"] for r in remove_leaks(docs, leaks).collect()} == set(range(3, len(texts)))
    assert find_leaks(table(spark, []), bench).count() == 0
    assert find_leaks(docs, bench.limit(0)).count() == 0


def test_leaks_equal_a_comparison_at_every_offset(spark):
    rng = random.Random(8)
    vocabulary = [a + b for a in VOCABULARY for b in VOCABULARY[:20]]
    items = [rng.choices(vocabulary, k=n) for n in (6, 8, 9, 15, 22, 40, 70)]
    texts = []
    for _ in range(60):
        item = rng.choice(items)
        first = rng.randint(0, max(0, len(item) - 15)) if len(item) > 15 else 0
        part = item[first : first + rng.randint(15, 70)]
        for i in range(rng.randrange(6), len(part), rng.randint(6, 20)):
            part[i] = "other" if rng.random() < 0.7 else part[i]
        texts.append(rng.choices(vocabulary, k=rng.randint(0, 50)) + part + rng.choices(vocabulary, k=rng.randint(0, 50)))
    texts.append(rng.choices(vocabulary, k=60_000) + items[4])

    def overlap(words, item):
        best = (0, 0)
        for shift in range(-len(item) + 1, len(words)):
            low, high = max(0, shift), min(len(words), shift + len(item))
            same = [words[i] == item[i - shift] for i in range(low, high)]
            if sum(same) < min(10, len(item)):
                continue
            ends = [i for i, s in enumerate(same) if s]
            best = max([best] + [(sum(same[a : b + 1]), -(b + 1 - a)) for a in ends for b in ends if a <= b and sum(same[a : b + 1]) >= 0.8 * (b + 1 - a)])
        return best[0]

    expected = {(i, j): n for i, t in enumerate(texts) for j, item in enumerate(items) if (n := overlap(t, item)) >= min(10, len(item))}
    rows = [" ".join(t) for t in texts]
    found = find_leaks(table(spark, [*rows, rows[0]]), table(spark, [" ".join(i) for i in items]).withColumnRenamed("doc_id", "item_id"))
    got = {(r["doc_id"], r["item_id"]): r["n_matched"] for r in found.collect()}
    assert {k: n for k, n in got.items() if k[0] < len(rows)} == expected
    assert {k[1]: n for k, n in got.items() if k[0] == len(rows)} == {k[1]: n for k, n in expected.items() if k[0] == 0}
    assert {j for _, j in expected} == set(range(len(items)))


def test_leaks_ignore_the_case_of_accented_letters(spark):
    item = " ".join(f"é{word}" for word in sentence(random.Random(4), 20))
    leaks = find_leaks(table(spark, [f"x y {item.upper()}"]), table(spark, [item]).withColumnRenamed("doc_id", "item_id")).collect()
    assert [(r["start"], r["n_words"], r["n_matched"]) for r in leaks] == [(2, 20, 20)]


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    at = defaultdict(list)
    for i in range(len(words) - 7):
        at[tuple(words[i : i + 8])].append(i)
    repeated = {j for starts in at.values() if len(starts) > 1 for i in starts for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(5)
    phrase = " ".join(sentence(rng, 9))
    texts = [None, "", "\n \n", "é|ü <b>", "a " * 8, "a " * 9, f"{phrase} x {phrase} y {phrase}", "same\nsame\n \nsame \nother"]
    texts += [" ".join(rng.choices("a b c".split(), k=rng.randint(1, 80))) for _ in range(40)] + ["long words " * 20_000]
    rows = quality_ledger(table(spark, texts)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows} == {i: measures(t) for i, t in enumerate(texts)}


def test_policies_and_ablations_follow_the_failed_bits(spark):
    rng = random.Random(6)
    texts = [" ".join(sentence(rng, n)) + "#" * m for n in (5, 30, 60) for m in (0, 50)] + ["A B C " * 30, None]
    ledger = quality_ledger(table(spark, texts)).cache()
    failed = [r["failed"] for r in ledger.collect()]
    for version, names in POLICIES.items():
        mask = sum(1 << i for i, r in enumerate(RULES) if r.name in names)
        assert apply_policy(ledger, version).where("kept").count() == sum(not f & mask for f in failed)
        for r in policy_ablations(ledger).where(f"version = {version}").collect():
            bit = 1 << [rule.name for rule in RULES].index(r["rule"])
            assert (r["failing"], r["only_this_rule"]) == (sum(bool(f & bit) for f in failed), sum(f & mask == bit for f in failed))


def test_denied_licenses_and_odd_rows(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = ["This is not under the BSD license.", "It is under the BSD license, not another one.", notice, notice, notice, None, "x " * 100_000 + notice]
    rows = scan_licenses(table(spark, texts, [0, 1, 2, 2, None, None, 6])).collect()
    found = sorted(((r["doc_id"] is None, r["doc_id"] or 0, r["n_words"], r["labels"]) for r in rows))
    assert found == [
        (False, 0, 7, ""), (False, 1, 9, "bsd"), (False, 2, 8, "apache-2.0"), (False, 6, 100_008, "apache-2.0"),
        (True, 0, 0, ""), (True, 0, 8, "apache-2.0"),
    ]


def test_license_phrases_equal_brute_force(spark):
    texts = [
        None, "", "CC-BY, all rights reserved! All Rights Reserved", "cc bye general public license", "the GNU General Public\nLicense", "é cc by",
        "This work is licensed under the GNU General Public License, version 3.", "rights reserved", "cc by " * 5000,
    ]
    for r in scan_licenses(table(spark, texts)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r["doc_id"]] or "").lower())
        at = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        places = [i for i, _ in at]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(words), len(at), min(places, default=None), max(places, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in at}))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert scan_licenses(table(spark, [])).count() == 0


NOTICES = {
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3.",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "mit": "Released under the MIT License.",
    "bsd": "Use of this code is governed by a BSD-style license: the 3-Clause BSD License.",
    "mpl": "Subject to the Mozilla Public License, v. 2.0.",
    "gpl-1": "This work is licensed under the GNU General Public License, version 1.",
    "gpl-2": "This work is licensed under the GNU General Public License, version 2.",
    "lgpl-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl-3": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "agpl-3": "This work is licensed under the GNU Affero General Public License, version 3.",
    "cc-by-nd-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "cc-by-nc-sa-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "cc-by-nc-nd-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    "cc-by-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    "cc-by-sa-3.0": "Licensed under CC BY-SA 3.0.",
    "cc-by-nd-3.0": "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License.",
    "cc-by-nc-3.0": "Licensed under CC BY-NC 3.0.",
    "cc-by-nc-sa-3.0": "Licensed under CC BY-NC-SA 3.0.",
    "cc-by-nc-nd-3.0": "Licensed under CC BY-NC-ND 3.0.",
}


def license_labels(spark, texts):
    """The labels of each text without those of the phrases."""
    rows = scan_licenses(table(spark, texts)).orderBy("doc_id").collect()
    return [set(filter(None, r["labels"].split(","))) - {"cc-by", "reserved"} for r in rows]


def test_every_license_is_found_by_its_usual_notice(spark):
    assert set(NOTICES) == set(TEMPLATES.values())
    found = license_labels(spark, [f"Some words before. {notice} And some after." for notice in NOTICES.values()])
    assert [labels - {"gpl"} or labels for labels in found] == [{label} for label in NOTICES]


def test_license_texts_with_other_telling_words_do_not_count(spark):
    grant = "Permission is hereby granted, {}free of charge, to any person obtaining a copy of this software and associated documentation files"
    terms = "Redistribution and use in source and binary forms, with or without modification, are {}."
    half = "This work is licensed under a Creative Commons Attribution"
    texts = [grant.format(""), grant.format("wholly "), grant.format("not "), terms.format("permitted"), terms.format("prohibited"), half, "4.0 International License"]
    assert license_labels(spark, texts) == [{"mit"}, {"mit"}, set(), {"bsd"}, set(), set(), set()]


PAGE = """<!DOCTYPE html><title>T &lt; U</title><script>if (a<b) x="</p>"</script><body><nav><a href=/>Home</a></nav>
<div class="side sidebar">Buy, now. More, and more.</div><article><h1>Head &amp; <i>tail</i></h1><p>First, a long   sentence
of text.<p>Second<br>line.<ul><li>one<li>two</ul></article><section id="comments"><p>I agree, fully. Yes.</p></section>
<footer>&copy; us</footer><p class"""


def test_main_text_of_broken_page():
    assert main_text(PAGE) == "Head & tail\n\nFirst, a long sentence of text.\n\nSecond line.\n\none\n\ntwo"
    assert main_text("just text, no tags") == "just text, no tags"
    assert main_text("<") == "" and main_text("<p") == "" and main_text("<script>x") == ""


def test_main_text_of_layouts_without_article():
    text = "<p>A sentence of the story, with commas. And another.</p>"
    page = f"""<body class=home><div class="page has-sidebar no-footer"><div class="post"><h1>Title</h1><div class="body"><section>{text}{text}
    </section><section>{text}</section></div></div></div><div class="left sidebar">Popular, now. And more.</div>"""
    assert main_text(page).split("\n\n") == ["Title"] + ["A sentence of the story, with commas. And another."] * 3


STORY = "A sentence of the story, with commas. And another, longer one for the reader."


def test_names_with_ambiguous_words_are_content():
    page = f"""<article><header><h1>Title</h1></header><p>{STORY}</p><p class="share-price">Up.</p><div class="related-work">Work.</div>
    <div class=comments><p>Nice, thanks. Great!</p></div><ul class="related-posts"><li><a href=x>Other one</a></ul></article><footer>c</footer>"""
    assert main_text(page).split("\n\n") == ["Title", STORY, "Up.", "Work."]


def test_ratios_of_paths_decide():
    teasers = "<p>Read on</p><p>More here</p><p>See all</p>"
    assert main_text(f"<div class=a><p>{STORY}</p><p>{STORY}</p></div><div class=b>{teasers}</div>") == f"{STORY}\n\n{STORY}"
    # the same names and tags, but now the second part has the text
    assert main_text(f"<div class=a>{teasers}</div><div class=b><p>{STORY}</p><p>{STORY}</p></div>") == f"{STORY}\n\n{STORY}"
    # so much text in an aside is no side note
    aside = f"<aside><p>{STORY * 40}</p></aside>"
    assert main_text(f"<section><p>Short, yes.</p></section>{aside}").endswith(STORY)


@pytest.mark.parametrize("part", ["<a ", "<div>", "<i>", "<a href='", "</b>", "<div><i></a>", "<!--", "<", "<p title=\"x>y", "<li><b>x"])
def test_time_grows_with_the_length_of_broken_pages(part):
    def seconds(n):
        began = time.process_time()
        main_text(f"<p>{STORY}" + part * n)
        return time.process_time() - began

    seconds(1_000)
    assert seconds(80_000) < 8 * seconds(20_000) + 0.2


def test_pages_without_content(spark):
    pages = spark.createDataFrame([(1, None, "t"), (2, "", "t"), (3, "<nav>x</nav>", "t")], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_main_text(pages).orderBy("page_id").select("text", "n_chars").collect()] == [("", 0)] * 3


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_line_dedup_equals_brute_force(spark, edits):
    rng = random.Random(edits)
    bases = ["".join(rng.choices("abcdeé ", k=rng.randint(12, 40))) for _ in range(12)]

    def near(line):
        chars = list(line)
        for _ in range(rng.randint(0, edits + 1)):
            i = rng.randrange(len(chars))
            chars[i : i + rng.choice([0, 1])] = rng.choice(["", "x", "yz"])
        return "".join(chars)

    texts = ["\n".join(rng.choice([b, near(b), "short", ""]) for b in rng.choices(bases, k=rng.randint(1, 8))) for _ in range(30)] + [None, ""]
    seen, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            again = len(line) >= 12 and any(abs(len(s) - len(line)) <= edits and edit_distance(s, line) <= edits for s in seen)
            kept += [] if again else [line]
            seen += [line] if len(line) >= 12 and not again else []
        expected[i] = None if text is None else "\n".join(kept)
    assert {r["doc_id"]: r["text"] for r in dedup_lines(table(spark, texts), edits=edits, least_chars=12).collect()} == expected
    assert dedup_lines(table(spark, [])).count() == 0


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_bit_masks_agree_with_the_edit_distance(spark, edits):
    rng = random.Random(edits)
    pairs = [("", ""), ("", "ab"), ("aé😀b", "a😀b"), ("ab", "ba")]
    for _ in range(400):
        a = rng.choices("abé😀", k=rng.randint(0, 12))
        b = list(a)
        for _ in range(rng.randint(0, edits + 2)):
            i = rng.randint(0, len(b))
            b[i : i + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
        pairs.append(("".join(a), "".join(b)))
    changed = F.bit_count(_pair_parities(F.col("a")).bitwiseXOR(_pair_parities(F.col("b"))))
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", _within_edits(F.col("a"), F.col("b"), edits).alias("near"), changed.alias("changed"))
    for a, b, near, changed in rows.collect():
        distance = edit_distance(a, b)
        assert near == (distance <= edits), (a, b)
        assert changed <= PAIRS_PER_EDIT * distance


def test_lines_go_only_for_lines_that_stay(spark):
    chain = ["x" * 2 * i + "a" * (40 - 2 * i) for i in range(8)]
    kept = dedup_lines(table(spark, chain)).where("n_lines_removed = 0").collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 2, 4, 6]


def test_near_lines_that_share_a_common_segment(spark):
    rng = random.Random(9)
    shared = "the first third of all these lines is the same"
    lines = [shared + "".join(rng.choices("abcdefgh", k=90)) for _ in range(2_500)]
    near = [line[:60] + "X" + line[61:] for line in lines[:40]]
    kept = dedup_lines(table(spark, lines + near + lines[-1:])).where("n_lines_removed = 0").select("doc_id").collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(2_500))


def test_weights_reach_entropy_and_respect_repeats(spark):
    from math import log

    sizes = spark.createDataFrame([("a", 900_000), ("b", 90_000), ("c", 10_000)], "source string, tokens long")
    rows = source_weights(sizes, target_entropy=0.7, most_repeats=100).collect()
    weights = [r["weight"] for r in rows]
    assert sum(weights) == pytest.approx(1) and -sum(w * log(w) for w in weights) / log(3) == pytest.approx(0.7, abs=1e-6)
    rows = source_weights(sizes, target_entropy=1.0, most_repeats=3).collect()
    assert max(r["quota"] / r["tokens"] for r in rows) == pytest.approx(3, abs=1e-3)


def test_mix_fills_quotas_in_every_block(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('word ', 16) AS text", "CASE WHEN id < 2400 THEN 'a' WHEN id < 2900 THEN 'b' END AS source", "'x' AS place"
    )
    quotas = {r["source"]: r["quota"] for r in source_weights(spark.createDataFrame([("a", 48_000), ("b", 10_000), ("", 2_000)], "source string, tokens long")).collect()}
    mixed = mix_sources(docs, block_tokens=10_000)
    rows = mixed.select(F.coalesce("source", F.lit("")).alias("source"), "doc_id", "copy", "block").collect()
    assert {s: 20 * n for s, n in Counter(r["source"] for r in rows).items()} == pytest.approx(quotas, abs=20)
    assert len({(r["doc_id"], r["copy"]) for r in rows}) == len(rows)
    in_block = Counter((r["block"], r["source"]) for r in rows)
    assert all(abs(20 * n - quotas[s] / 6) <= 40 for (_, s), n in in_block.items())
    assert mix_sources(docs.limit(0)).count() == 0
    named = mix_sources(docs.withColumns({c: F.lit(c) for c in ("_quota", "_tokens", "row", "tokens", "bucket", "quota", "at", "a.b")}))
    assert {tuple(r) for r in named.select("_quota", "_tokens", "row", "tokens", "bucket", "quota", "at", "`a.b`").distinct().collect()} == {
        ("_quota", "_tokens", "row", "tokens", "bucket", "quota", "at", "a.b")
    }
    assert mix_sources(docs.withColumn("text", F.lit(None).cast("string"))).count() == 0


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(8)
    styles = {"aa": "ka ko lu ma".split(), "bb": "éth wer zun qui".split(), "cc": "пра сто мир дом".split()}
    rows = [(i, " ".join(rng.choice(s) + rng.choice(s) for _ in range(30)), lang) for i in range(100) for lang, s in styles.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = fit_languages(docs.where("doc_id < 80"))
    found = identify_languages(docs.where("doc_id >= 80"), filters)
    assert found.where("lang <> lang_pred OR score < 0.5 OR score > 1").count() == 0
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("12 !?", "x"), ("ж" * 90_000, "x"), ("Ω", "x")], "text string, score string")
    assert [r["lang_pred"] == "und" for r in identify_languages(odd, filters).collect()] == [True, True, True, False, False]
    assert {r["lang_pred"] for r in identify_languages(odd, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_rare_languages_are_learned_beside_common_ones(spark):
    rng = random.Random(11)
    styles = {"aa": ("ka ko lu ma".split(), 4000), "bb": ("wer zun qui tep".split(), 10)}
    rows = [(" ".join(rng.choice(s) + rng.choice(s) for _ in range(30)), lang) for lang, (s, n) in styles.items() for _ in range(n)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = identify_languages(docs, fit_languages(docs, sample_documents=40))
    assert found.where("lang <> lang_pred OR score < 0.3").count() == 0


def test_more_languages_than_a_mask_has_bits(spark):
    rng = random.Random(12)
    styles = {f"l{i}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(4)] for i in range(130)}
    rows = [(" ".join(rng.choices(s, k=20)), lang) for lang, s in styles.items() for _ in range(4)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert identify_languages(docs, fit_languages(docs)).where("lang <> lang_pred OR score < 0.5").count() == 0


def test_resampling_prefers_texts_like_the_target(spark):
    rng = random.Random(9)
    texts = [" ".join(sentence(rng, 80)) if i % 4 else " ".join(rng.choices("zz# qq$ ww%".split(), k=80)) for i in range(400)]
    docs = table(spark, [*texts, None, ""])
    kept = resample(docs, docs.where("doc_id < 200 AND doc_id % 4 <> 0"), keep_share=0.7).collect()
    assert len(kept) == round(0.7 * 402)
    assert sum(r["doc_id"] % 4 == 0 for r in kept) <= 2
    assert resample(docs, docs.limit(0), keep_share=1.0).count() == 402
    assert resample(docs.limit(0), docs, keep_share=0.5).count() == 0


def test_resampling_sees_a_few_telling_words_in_unseen_texts(spark):
    rng = random.Random(10)
    marked = [i % 5 == 0 for i in range(1000)]
    texts = [" ".join([*sentence(rng, 100), *(["zounds"] * 3 if m else [])]) for m in marked]
    docs = table(spark, texts)
    kept = {r["doc_id"] for r in resample(docs, docs.where("doc_id < 500 AND doc_id % 5 <> 0"), keep_share=0.8).collect()}
    assert sum(marked[i] for i in kept if i >= 500) <= 10
