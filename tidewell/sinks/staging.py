"""Staged copies: a DataFrame written once to the shared work folder and read back, so later
steps that use it several times neither recompute an expensive plan nor carry its lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewell.session import run_dir

FREE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str, *, free_shuffles: bool = False) -> DataFrame:
    """The staged copy of ``df``. With ``free_shuffles`` Spark deletes the shuffle files of the write at
    its end, not at some later time, which keeps the disk of jobs with many large steps low."""
    spark = df.sparkSession
    path = run_dir(spark, label)
    before = spark.conf.get(FREE_SHUFFLES_KEY, None)
    if free_shuffles:
        spark.conf.set(FREE_SHUFFLES_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        if free_shuffles:
            spark.conf.unset(FREE_SHUFFLES_KEY) if before is None else spark.conf.set(FREE_SHUFFLES_KEY, before)
    return spark.read.parquet(path)
