"""Connected components of a link table, computed with joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.sinks.fs import remove_own
from tidewell.session import run_dir


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Alternating stars: nodes hand their larger neighbours, then their smaller ones, to the
    smallest neighbour, until every node points at the smallest of its component. That takes a
    few passes even for long chains; each pass is written to the shared work folder, so no pass
    depends on the plans of earlier ones. Links with a null end and self-links say nothing.
    """
    spark = links.sparkSession
    stars = links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    before, written = None, None
    while True:
        path = run_dir(spark, "components")
        stars.write.parquet(path)
        if written:
            remove_own(spark, written)
        written, stars = path, spark.read.parquet(path)
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.selectExpr("a AS node", "b AS component").union(stars.selectExpr("b", "b").distinct())
        before = state
        stars = _small_star(_large_star(stars))


def _large_star(stars: DataFrame) -> DataFrame:
    """Every larger neighbour of a node now points at the node's smallest neighbour or itself."""
    both = stars.union(stars.selectExpr("b", "a"))
    least = stars.groupBy("a").agg(F.min("b").alias("m"))
    return (
        both.join(least, "a", "left").where("b > a")
        .selectExpr("b AS a", "coalesce(m, a) AS b").distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node, now points at the smallest of them."""
    least = stars.groupBy("a").agg(F.min("b").alias("m"))
    moved = stars.join(least, "a").where("b <> m").selectExpr("b AS a", "m AS b")
    return moved.union(least).distinct()
