"""Mixing sources to target weights by temperature.

Source token shares are raised to an exponent and normalised: 1 keeps the shares, 0 makes all
sources equal. The exponent is bisected until the weights reach a target entropy, and no further
than a limit on repetition allows. The weights are then realised in blocks: each source's documents
are put in random order, repeated in full passes while its budget lasts, and spread evenly over
the blocks, so that every block holds the mix.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.sinks.staging import stage

_CUTS = 16
_PASSES = 8
BUCKET_TOKENS = 500_000
GROUP_BUCKETS = 4_096


def mix_sources(
    docs: DataFrame, *, budget: int | None = None, target_entropy: float = 0.95, most_repeats: float = 4.0,
    block_tokens: int = 4_000_000, tokens: Column | None = None, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The drawn documents with ``copy``, ``block`` and ``place``: read blocks in order, each by place.

    Weights are those of ``source_weights``; ``tokens`` counts a row's tokens, by default a quarter
    of its bytes. Each source fills its quota of ``budget`` tokens to within one document, copy by
    copy, each in an order of its own, and every block of about ``block_tokens`` tokens gets the
    same share of it. Rows without tokens are never drawn. A null source counts as the empty name.
    Columns named like the new ones are replaced, others are passed on. An empty table stays so.
    """
    count = F.ceil(F.octet_length(F.col(text_col)) / 4).cast("long") if tokens is None else tokens.cast("long")
    # a row stays whole, so that its columns can have any names
    rows = docs.select(
        F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        count.alias("tokens"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("content"),
    ).where("tokens > 0")
    sizes = stage(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-sizes")
    weights = stage(
        source_weights(sizes, budget=budget, target_entropy=target_entropy, most_repeats=most_repeats), "source-weights"
    )
    blocks = max(1, -(-(weights.agg(F.sum("quota")).first()[0] or 0) // block_tokens))
    plan = weights.select(
        "source", "quota", F.ceil(F.col("quota") / F.col("tokens")).cast("int").alias("copies"),
        F.ceil(F.col("tokens") / BUCKET_TOKENS).cast("int").alias("buckets"),
    ).where("copies > 0")
    draws = (
        rows.join(plan, "source")
        .withColumn("copy", F.explode(F.expr("sequence(0, copies - 1)")))
        .withColumn("place", F.xxhash64(F.lit(seed), F.col("copy"), F.col("content")))
        .withColumn("bucket", F.pmod(F.xxhash64("place"), F.col("buckets")).cast("int"))
    )
    bucket = ["source", "copy", "bucket"]
    offsets = _offsets(draws.groupBy(*bucket).agg(F.sum("tokens").alias("sum")))
    inside = Window.partitionBy(*bucket).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("offset") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    return (
        draws.join(offsets, bucket).where("offset < quota")
        .withColumn("at", at).where("at < quota")
        .withColumn("block", F.floor(F.col("at") / F.col("quota") * blocks).cast("long"))
        .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("copy", "block", "place")], "copy", "block", "place")
    )


def _offsets(sums: DataFrame) -> DataFrame:
    """``(source, copy, bucket, offset)``: the tokens of a source before each bucket.

    Buckets are added up in groups first, so a large source takes no single task.
    """
    group = F.floor(F.col("bucket") / GROUP_BUCKETS)
    sums = sums.withColumn("group", group)
    upto = (Window.unboundedPreceding, -1)
    groups = sums.groupBy("source", "copy", "group").agg(F.sum("sum").alias("all")).select(
        "source", "copy", "group", F.sum("all").over(Window.partitionBy("source").orderBy("copy", "group").rowsBetween(*upto)).alias("before")
    )
    inside = F.sum("sum").over(Window.partitionBy("source", "copy", "group").orderBy("bucket").rowsBetween(*upto))
    return sums.withColumn("inside", inside).join(groups, ["source", "copy", "group"]).select(
        "source", "copy", "bucket", (F.coalesce("before", F.lit(0)) + F.coalesce("inside", F.lit(0))).alias("offset")
    )


def source_weights(
    sizes: DataFrame, *, budget: int | None = None, target_entropy: float = 0.95, most_repeats: float = 4.0
) -> DataFrame:
    """``(source, tokens, exponent, weight, quota)`` from ``sizes(source, tokens)``.

    ``target_entropy`` is a share of the largest possible entropy, that of equal weights. The
    exponent is the largest from 0 to 1 that reaches it, raised where some source would otherwise
    be repeated more than ``most_repeats`` times within ``budget`` tokens (default: all tokens).
    At 1 all sources are repeated alike. Sources without tokens are left out.
    """
    rows = sizes.where("tokens > 0").select("source", "tokens")
    total, sources = rows.agg(F.sum("tokens"), F.count("*")).first()
    if not total:
        return rows.selectExpr("source", "tokens", "1D AS exponent", "0D AS weight", "0L AS quota")
    budget = int(total) if budget is None else budget
    shares = rows.withColumn("share", F.col("tokens") / F.lit(float(total)))
    flat_enough = _boundary(shares, lambda m: m["entropy"] >= target_entropy * log(sources) - 1e-9)[0]
    rare_enough = _boundary(shares, lambda m: m["top"] * budget / total > most_repeats)[1]
    exponent = max(flat_enough, rare_enough)
    norm = _moments(shares, [exponent])[0]["norm"]
    weight = F.pow("share", F.lit(exponent)) / F.lit(norm)
    return shares.select(
        "source", "tokens", F.lit(exponent).alias("exponent"), weight.alias("weight"), F.round(weight * budget).cast("long").alias("quota")
    )


def _moments(shares: DataFrame, exponents: list[float]) -> list[dict[str, float]]:
    """For each exponent the norm of the weights, their entropy and the largest weight over share."""
    powered = shares.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("exponent")).withColumn(
        "power", F.pow("share", "exponent")
    )
    found = powered.groupBy("exponent").agg(
        F.sum("power").alias("norm"), F.sum(F.col("power") * F.log("power")).alias("logs"), F.max(F.col("power") / F.col("share")).alias("top")
    ).orderBy("exponent").collect()
    return [{"norm": m["norm"], "entropy": log(m["norm"]) - m["logs"] / m["norm"], "top": m["top"] / m["norm"]} for m in found]


def _boundary(shares: DataFrame, holds: Callable[[dict[str, float]], bool]) -> tuple[float, float]:
    """Exponents just below and above the point up to which ``holds``.

    (0, 0) if it holds nowhere and (1, 1) if everywhere. Each pass over the sources tries several
    exponents at once, as good as four bisections.
    """
    low, high = 0.0, 1.0
    ends = [holds(m) for m in _moments(shares, [low, high])]
    if ends[0] == ends[1] or not ends[0]:
        return (high, high) if ends[0] else (low, low)
    for _ in range(_PASSES):
        tried = [low + (high - low) * i / _CUTS for i in range(1, _CUTS)]
        good = sum(map(holds, _moments(shares, tried)))
        bounds = [low, *tried, high]
        low, high = bounds[good], bounds[good + 1]
    return low, high
