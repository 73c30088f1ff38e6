"""Skew-safe ordered scans: lag, running aggregates and ranks within groups.

A plain ``Window.partitionBy(group).orderBy(...)`` puts every row of a group in one task, so a
device that sends a third of all messages would be processed by a single core. Here the rows
are globally sorted by (group, order) with a range partitioning, which splits a large group
over many partitions. Each partition holds one contiguous *segment* of a group; windows run per
(partition, group) segment, and a small per-segment summary (one row per segment, at most
groups + partitions rows) carries values across segment borders.

The order columns must make the order total within a group (add a unique tie-breaker such as
the message position). The partition count follows the row count (``range_partitions``), so the
size of a partition doesn't grow with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.session import run_dir
from tidewell.sinks import fs

PID, MID = "_pid", "_mid"
# Rows per range partition aimed at; narrow scan rows make this roughly 50 to 100 MB.
ROWS_PER_PARTITION = 1_000_000


def range_partitions(df: DataFrame) -> int:
    """Range partitions for ``df``: one per ``ROWS_PER_PARTITION`` rows, at least one a core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_PARTITION))


class OrderedGroups:
    def __init__(
        self,
        df: DataFrame,
        group_cols: list[str],
        order_cols: list[Column | str],
        num_partitions: int | None = None,
        stage_input: bool = True,
    ):
        self.group_cols = list(group_cols)
        keys = [F.col(c) for c in self.group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
        spark = df.sparkSession
        self._staging = run_dir(spark, "ordered-scan")
        # The range partitioner samples its input in a separate pass; staging the (narrow) input
        # first keeps that pass from evaluating an expensive plan such as payload decoding twice.
        # Inputs that are cheap to read again (stored columns) skip it.
        if stage_input:
            df.write.parquet(f"{self._staging}/input")
            source = spark.read.parquet(f"{self._staging}/input")
        else:
            source = df
        n = num_partitions or range_partitions(source)
        ordered = source.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        tagged = ordered.withColumn(PID, F.spark_partition_id()).withColumn(MID, F.monotonically_increasing_id())
        # Range bounds come from sampling, so two evaluations of the sort could cut segments
        # differently. The tagged rows are written once to the shared work folder and every
        # later step reads that copy; this also cuts the lineage.
        tagged.write.parquet(f"{self._staging}/tagged")
        if stage_input:
            fs.remove_own(spark, f"{self._staging}/input")
        self.df = spark.read.parquet(f"{self._staging}/tagged")

    # -- windows -------------------------------------------------------------------------
    def _seg_window(self):
        return Window.partitionBy(F.col(PID), *[F.col(c) for c in self.group_cols]).orderBy(F.col(MID))

    def _carry_window(self):
        part = [F.col(c) for c in self.group_cols]
        w = Window.partitionBy(*part) if part else Window.partitionBy(F.lit(0))
        return w.orderBy(F.col(PID))

    def _attach(self, seg: DataFrame, cols: list[str]) -> None:
        """Join per-segment values back to the rows of each segment."""
        keys = [PID] + self.group_cols
        renamed = seg.select(*[F.col(k).alias(f"_s{i}") for i, k in enumerate(keys)], *cols)
        cond = reduce(lambda a, b: a & b, [self.df[k].eqNullSafe(renamed[f"_s{i}"]) for i, k in enumerate(keys)])
        self.df = self.df.join(renamed, cond, "left").drop(*[f"_s{i}" for i in range(len(keys))])

    def _segments(self, *aggs: Column) -> DataFrame:
        return self.df.groupBy(PID, *self.group_cols).agg(*aggs)

    # -- operations ----------------------------------------------------------------------
    def lag(self, column: str, alias: str) -> "OrderedGroups":
        """Value of ``column`` on the previous row of the group (null on its first row)."""
        seg = self._segments(F.min(MID).alias("_first"), F.max_by(F.col(column), F.col(MID)).alias("_last"))
        seg = seg.withColumn("_carry", F.lag("_last").over(self._carry_window())).drop("_last")
        self.df = self.df.withColumn("_in", F.lag(column).over(self._seg_window()))
        self._attach(seg, ["_first", "_carry"])
        self.df = self.df.withColumn(alias, F.when(F.col(MID) == F.col("_first"), F.col("_carry")).otherwise(F.col("_in"))).drop(
            "_in", "_first", "_carry"
        )
        return self

    def running(self, column: Column | str, how: str, alias: str) -> "OrderedGroups":
        """Running ``max``, ``min``, ``sum`` or ``last`` (last non-null) of a column up to and
        including each row."""
        col = F.col(column) if isinstance(column, str) else column
        upto = self._seg_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = self._carry_window().rowsBetween(Window.unboundedPreceding, -1)
        self.df = self.df.withColumn("_v", col)
        v = F.col("_v")
        if how == "max":
            inner, total, carry = F.max(v).over(upto), F.max(v), F.max("_t").over(before)
        elif how == "min":
            inner, total, carry = F.min(v).over(upto), F.min(v), F.min("_t").over(before)
        elif how == "sum":
            inner, total, carry = F.sum(v).over(upto), F.sum(v), F.sum("_t").over(before)
        elif how == "last":
            inner = F.last(v, ignorenulls=True).over(upto)
            total = F.max_by(v, F.when(v.isNotNull(), F.col(MID)))
            carry = F.last("_t", ignorenulls=True).over(before)
        else:
            raise ValueError(how)
        seg = self._segments(total.alias("_t")).withColumn("_carry", carry).drop("_t")
        self.df = self.df.withColumn("_in", inner)
        self._attach(seg, ["_carry"])
        if how == "max":
            out = F.greatest("_in", "_carry")
        elif how == "min":
            out = F.least("_in", "_carry")
        elif how == "sum":
            out = F.when(F.col("_in").isNull() & F.col("_carry").isNull(), F.lit(None)).otherwise(
                F.coalesce("_in", F.lit(0)) + F.coalesce("_carry", F.lit(0))
            )
        else:
            out = F.coalesce("_in", "_carry")
        self.df = self.df.withColumn(alias, out).drop("_in", "_carry", "_v")
        return self

    def rank(self, alias: str, from_end: bool = False) -> "OrderedGroups":
        """1-based position of each row in its group, from the start or from the end."""
        seg = self._segments(F.min(MID).alias("_first"), F.max(MID).alias("_lastm"), F.count(F.lit(1)).alias("_n"))
        frame = (Window.currentRow + 1, Window.unboundedFollowing) if from_end else (Window.unboundedPreceding, -1)
        seg = seg.withColumn("_carry", F.coalesce(F.sum("_n").over(self._carry_window().rowsBetween(*frame)), F.lit(0)))
        self._attach(seg, ["_first", "_lastm", "_carry"])
        local = (F.col("_lastm") - F.col(MID) + 1) if from_end else (F.col(MID) - F.col("_first") + 1)
        self.df = self.df.withColumn(alias, (local + F.col("_carry")).cast("bigint")).drop("_first", "_lastm", "_carry")
        return self

    def result(self) -> DataFrame:
        return self.df.drop(PID, MID)

    def release(self) -> None:
        """Remove the staged copy once every result built from it has been written."""
        fs.remove_own(self.df.sparkSession, self._staging)
