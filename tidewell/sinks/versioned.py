"""Versioned tables on plain files: each write creates a new complete version.

Readers take the newest committed version, so a writer never overwrites the version being read.
Versions are numbered by the caller (for streams: the micro-batch id), which makes a replayed
batch rewrite its own version instead of adding a second one. A table has three places for
versions and writes them in turn, so it keeps the newest three however often its job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.sinks import fs

KEPT_VERSIONS = 3
# Written last into a place: the number of the version there.
_COMMITTED = "_version"


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/place={version % KEPT_VERSIONS}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    marks = [f"{version_path(root, place)}/{_COMMITTED}" for place in range(KEPT_VERSIONS)]
    return sorted(int(fs.read_text(spark, mark)) for mark in marks if fs.exists(spark, mark))


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    versions = [v for v in committed_versions(spark, root) if below is None or v < below]
    return versions[-1] if versions else None


def write_version(df: DataFrame, root: str, version: int) -> str:
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    fs.write_text(spark=df.sparkSession, path=f"{path}/{_COMMITTED}", text=str(version))
    return path


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    v = latest_version(spark, root)
    if v is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(root, v))


def upsert_version(spark: SparkSession, root: str, merge, updates: DataFrame, version: int | None = None) -> int:
    """Write a new version: ``merge(previous or None, updates)`` over the newest committed
    version. The version being read is never overwritten; returns the new version number."""
    before = latest_version(spark, root) if version is None else latest_version(spark, root, below=version)
    previous = spark.read.parquet(version_path(root, before)) if before is not None else None
    new_version = (before + 1 if before is not None else 0) if version is None else version
    write_version(merge(previous, updates), root, new_version)
    return new_version


def replace_all_versions(rows: DataFrame, root: str) -> None:
    """Write ``rows`` as new versions until no older one is left. They must not be read from the table."""
    for _ in range(KEPT_VERSIONS):
        upsert_version(rows.sparkSession, root, lambda _previous, new: new, rows)
