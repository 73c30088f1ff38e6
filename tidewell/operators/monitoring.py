"""Consumer-lag and message-log monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.time import truncate_to
from tidewell.operators.ordered import OrderedGroups

LAG_ALERT_THRESHOLD = 10


def log_end_offsets(messages: DataFrame) -> DataFrame:
    """Next offset to be written per topic partition: greatest offset + 1."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("latest_offset"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """The latest commit per group and partition: greatest commit time, then greatest offset."""
    order = F.struct("commit_ts", "committed_offset")
    return commits.groupBy("consumer_group", "topic", "partition").agg(
        F.max_by("committed_offset", order).alias("committed_offset")
    )


def consumer_lag(commits: DataFrame, messages: DataFrame, alert_above: int = LAG_ALERT_THRESHOLD) -> DataFrame:
    """Per consumer group and partition of every topic the group committed on: latest offset
    minus committed offset, with ``ok``, ``alert`` (lag above the threshold) or ``no_commit``."""
    group_topics = commits.select("consumer_group", "topic").distinct()
    # The log ends come from one aggregation of the message log, which also names its partitions.
    ends = log_end_offsets(messages)
    partitions = (
        ends.select("topic", "partition")
        .unionByName(commits.select("topic", "partition").distinct())
        .distinct()
    )
    lag = F.col("latest_offset") - F.col("committed_offset")
    return (
        group_topics.join(partitions, "topic")
        .join(latest_commits(commits), ["consumer_group", "topic", "partition"], "left")
        .join(ends, ["topic", "partition"], "left")
        .withColumn("latest_offset", F.coalesce("latest_offset", F.lit(0)).cast("bigint"))
        .select(
            "consumer_group", "topic", "partition",
            F.concat_ws("-", "topic", F.col("partition").cast("string")).alias("topic_partition"),
            "committed_offset", "latest_offset",
            lag.alias("lag"),
            F.when(F.col("committed_offset").isNull(), "no_commit")
            .when(lag > alert_above, "alert").otherwise("ok").alias("status"),
        )
    )


def lag_history(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Lag of every distinct commit against the log end at commit time.

    An as-of lookup that neither pairs rows nor sorts the log. Whole minutes of the log are reduced
    to their greatest offset, which stands at the minute's end; single messages are read only for
    minutes with a commit. These and the commits are merged into one time-ordered sequence
    (messages first at equal times), whose running maximum is the log end seen by each commit.
    """
    c = commits.distinct()
    log = messages.select("topic", "partition", "msg_ts", "offset", truncate_to("msg_ts", 60).alias("_minute"))
    minutes = log.groupBy("topic", "partition", "_minute").agg(F.max("offset").alias("offset"))
    with_commits = c.select("topic", "partition", truncate_to("commit_ts", 60).alias("_minute")).distinct()
    seen_offsets = minutes.select("topic", "partition", (F.col("_minute") + F.expr("INTERVAL 1 MINUTE")).alias("msg_ts"), "offset").unionByName(
        log.join(with_commits, ["topic", "partition", "_minute"], "left_semi").drop("_minute")
    )
    m = seen_offsets.select(
        "topic", "partition", F.col("msg_ts").alias("_t"), F.lit(0).alias("_kind"),
        F.col("offset").alias("_off"), F.lit(None).cast("string").alias("consumer_group"),
        F.lit(None).cast("bigint").alias("committed_offset"),
    )
    k = c.select(
        "topic", "partition", F.col("commit_ts").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("bigint").alias("_off"), "consumer_group", "committed_offset",
    )
    scan = OrderedGroups(
        m.unionByName(k), ["topic", "partition"], ["_t", "_kind", "_off", "consumer_group", "committed_offset"]
    )
    seen = scan.running("_off", "max", "_max_off").result().where(F.col("_kind") == 1)
    log_end = (F.col("_max_off") + 1).cast("bigint")
    return seen.select(
        "consumer_group", "topic", "partition", F.col("_t").alias("commit_ts"), "committed_offset",
        log_end.alias("log_end"), (log_end - F.col("committed_offset")).alias("lag"),
    )


def offset_resets(commits: DataFrame) -> DataFrame:
    """Commits that move a group's offset backwards on a partition."""
    scan = OrderedGroups(
        commits.distinct(), ["consumer_group", "topic", "partition"], ["commit_ts", "committed_offset"], stage_input=False
    )
    prev = scan.lag("committed_offset", "previous_offset").result()
    return prev.where(F.col("committed_offset") < F.col("previous_offset")).select(
        "consumer_group", "topic", "partition", "commit_ts", "committed_offset", "previous_offset"
    )


# Offsets are checked in blocks of this many positions; only blocks with holes are sorted.
GAP_BLOCK = 1 << 20


def offset_gaps(messages: DataFrame, block: int = GAP_BLOCK) -> DataFrame:
    """Runs of missing offsets between neighbouring offsets of a topic partition.

    Offsets are grouped into fixed blocks and each block is summarised (lowest, highest, distinct
    count) in one aggregation. A block whose distinct count fills its range has no hole inside;
    gaps between blocks come from the block summaries, and only the rows of blocks with holes
    are sorted to find the holes inside them. Repeated positions never form a gap.
    """
    pos = messages.select("topic", "partition", "offset").withColumn("_blk", F.floor(F.col("offset") / F.lit(block)))
    blocks = pos.groupBy("topic", "partition", "_blk").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"), F.count_distinct("offset").alias("_n")
    )
    between = (
        OrderedGroups(blocks, ["topic", "partition"], ["_blk"], stage_input=False)
        .lag("_hi", "_prev_hi")
        .result()
        .where(F.col("_lo") - F.col("_prev_hi") > 1)
        .select("topic", "partition", (F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end"))
    )
    holed = blocks.where(F.col("_hi") - F.col("_lo") + 1 > F.col("_n")).select("topic", "partition", "_blk")
    inside_rows = pos.join(holed, ["topic", "partition", "_blk"], "left_semi")
    inside = (
        OrderedGroups(inside_rows, ["topic", "partition", "_blk"], ["offset"], stage_input=False)
        .lag("offset", "_prev")
        .result()
        .where(F.col("offset") - F.col("_prev") > 1)
        .select("topic", "partition", (F.col("_prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    )
    return between.unionByName(inside).withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def lag_trend_hourly(history: DataFrame) -> DataFrame:
    """Per group, topic, partition and hour of commit time: commits, largest lag and the lag of
    the hour's last commit (greatest commit time, then offset), for lag trend dashboards."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("commit_ts") / F.lit(3_600_000_000)).cast("bigint") * F.lit(3_600_000_000))
    return history.groupBy("consumer_group", "topic", "partition", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("commits"),
        F.max("lag").alias("max_lag"),
        F.max_by("lag", F.struct("commit_ts", "committed_offset")).alias("last_lag"),
    )
