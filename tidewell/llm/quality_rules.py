"""Quality rules with a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit for each
failed rule, so a policy is a mask: versions of it are applied, compared and taken apart with
bitwise operations, without reading a text again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
_SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """A named condition on the measurements that a document fails."""

    name: str
    fails: str


# The position of a rule is its bit: append new rules, never reorder.
RULES = (
    Rule("too_few_words", "n_words < 20"),
    Rule("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 14 * n_words"),
    Rule("many_symbols", "20 * n_symbols > word_chars"),
    Rule("duplicate_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("shouting", "2 * n_upper > word_chars"),
)
BASE_RULES = ("too_few_words", "repeated_words")

# Versions of the policy: the rules that reject a document.
POLICIES = {
    1: BASE_RULES,
    2: (*BASE_RULES, "odd_word_length", "many_symbols"),
    3: (*BASE_RULES, "odd_word_length", "many_symbols", "duplicate_lines", "shouting"),
}


def rule_mask(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    unknown = set(names) - {r.name for r in rules}
    if unknown:
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    return sum(1 << i for i, r in enumerate(rules) if r.name in names)


def quality_ledger(docs: DataFrame, *, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, the measurements and ``failed``, the bits of failed rules.

    ``n_words`` words without white space have ``word_chars`` code points. ``n_dup_lines`` lines
    with a word equal an earlier one, out of ``n_lines``. ``n_repeat_words`` words stand in an
    8-word window that occurs more than once. A null text has no words and measures 0 throughout.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split("text", _SPACE), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        docs.select(F.col(id_col), text.alias("text"))
        .select(id_col, "text", words.alias("words"), lines.alias("lines"))
        .select(
            id_col,
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("words")).alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.char_length(F.regexp_replace("text", r"[^A-Z]+", "")).cast("long").alias("n_upper"),
        )
    )
    failed = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        failed = failed.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")))
    return measured.withColumn("failed", failed)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` names it."""
    return F.transform(F.array(value), then)[0]


def _repeated_words(words: Column) -> Column:
    """Words in 8-word windows that occur twice or more in their text.

    Windows are compared by a hash of their words' hashes. Only texts with a repeated one pay for
    finding its places: sorted by hash, equal windows are neighbours.
    """

    def of_windows(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            _let(F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), of_sorted)
        )

    def of_sorted(pairs: Column) -> Column:
        repeated = F.filter(
            pairs, lambda p, j: (F.get(pairs, j - 1)["h"] == p["h"]) | (F.get(pairs, j + 1)["h"] == p["h"])
        )
        return _let(F.array_sort(F.transform(repeated, lambda p: p["i"])), covered)

    def covered(starts: Column) -> Column:
        spans = F.transform(starts, lambda s, j: F.least(F.coalesce(F.get(starts, j + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(spans, F.lit(0).cast("long"), lambda total, n: total + n)

    def windows_of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return _let(F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(WINDOW)])), of_windows)

    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)), windows_of)
    )


def apply_policy(ledger: DataFrame, version: int, *, policies: dict[int, tuple[str, ...]] | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger with ``kept``: whether the document fails no rule of that version."""
    mask = rule_mask((policies or POLICIES)[version], rules)
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(mask).cast("long")) == 0)


def policy_ablations(ledger: DataFrame, *, policies: dict[int, tuple[str, ...]] | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per version and rule: documents that fail it, and those that only this rule removes.

    ``removed`` is what the whole policy removes. The ledger is first reduced to the count of each
    set of failed rules, so any number of policies costs one pass.
    """
    spark = ledger.sparkSession
    parts = [
        (version, names_mask, rule.name, 1 << i)
        for version, names in (policies or POLICIES).items()
        for names_mask in [rule_mask(names, rules)]
        for i, rule in enumerate(rules)
        if rule.name in names
    ]
    masks = spark.createDataFrame(parts, "version int, policy long, rule string, bit long")
    counts = ledger.groupBy("failed").agg(F.count("*").alias("n"))
    hit = F.col("failed").bitwiseAND(F.col("policy"))
    return (
        counts.join(F.broadcast(masks), hit != 0)
        .groupBy("version", "rule")
        .agg(
            F.sum(F.when(hit.bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
            F.sum(F.when(hit == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this_rule"),
            F.sum("n").alias("removed"),
        )
    )
