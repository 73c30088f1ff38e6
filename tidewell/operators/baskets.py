"""Sets of items that often stand in the same basket."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.sinks.staging import stage


def frequent_sets(baskets: DataFrame, *, basket_col: str, item_col: str, one_in: int = 1000) -> DataFrame:
    """``(items, baskets, share)`` of all sets of two or more items that one basket in ``one_in`` holds.

    Repeated items of a basket count once; null items and baskets without an item don't count. Frequent
    pattern growth finds sets of any size: it passes baskets to the items that end them, not pairs or
    larger sets.
    """
    sets = stage(baskets.where(F.col(item_col).isNotNull()).groupBy(basket_col).agg(F.collect_set(item_col).alias("items")).select("items"), "baskets")
    total = sets.count()
    if not total:
        found = sets.select("items", F.lit(0).cast("long").alias("freq"))
    else:
        # half a basket less than needed, so that rounding the share can't ask for one more
        least = -(-total // one_in)
        found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(sets).freqItemsets
    return found.where(F.size("items") > 1).select(
        F.array_sort("items").alias("items"), F.col("freq").alias("baskets"), (F.col("freq") / F.lit(total)).alias("share")
    )
