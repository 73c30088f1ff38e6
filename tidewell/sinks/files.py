"""File sinks: CSV folders, single named CSV files, stamped archives and JSON snapshots."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.sinks import fs

# Keep text exactly as it is: Spark's CSV writer trims white space unless told otherwise.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A CSV folder with header, written in parallel by every partition."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def export_single_csv(df: DataFrame, target_file: str, replace: bool = False) -> str:
    """Exactly one named CSV file (for outputs that must be one file).

    The rows are gathered into one writer task, sorted by all columns (so that a re-run writes the
    same file), written to a fresh temporary folder next to the
    target, and the single part file is moved to ``target_file``. An existing target is an error
    unless ``replace``, when the move replaces it atomically (a re-run writes the same file).
    """
    spark = df.sparkSession
    if fs.exists(spark, target_file) and not replace:
        raise FileExistsError(target_file)
    staging = f"{target_file}.staging-{uuid.uuid4().hex[:8]}"
    df.repartition(1).sortWithinPartitions(*[F.col(f"`{c}`") for c in df.columns]).write.options(**CSV_WRITE_OPTIONS).csv(staging)
    parts = [n for n in fs.list_names(spark, staging) if n.startswith("part-")]
    if len(parts) != 1:
        raise OSError(f"expected one part file in {staging}, found {parts}")
    if replace:
        fs.replace(spark, f"{staging}/{parts[0]}", target_file)
    else:
        fs.rename(spark, f"{staging}/{parts[0]}", target_file)
    fs.remove_own(spark, staging)
    return target_file


def stamp(at: dt.datetime, pattern: str = "%Y%m%d_%H%M%S") -> str:
    """UTC time stamp used in archive names."""
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc)
    return at.strftime(pattern)


def archive_csv_snapshot(
    df: DataFrame, folder: str, at: dt.datetime, prefix: str = "iot_data", single_file: bool = False, replace: bool = False
) -> str | None:
    """``<folder>/<prefix>_<yyyyMMdd_HHmmss>.csv`` in UTC; nothing is written for empty input.

    Emptiness is probed with a one-row read, not a count. An archive of the same time is an error,
    unless a job that is run again may ``replace`` it.
    """
    if df.isEmpty():
        return None
    target = f"{folder.rstrip('/')}/{prefix}_{stamp(at)}.csv"
    if single_file:
        return export_single_csv(df, target, replace=replace)
    write_csv(df, target, mode="overwrite" if replace else "errorifexists")
    return target


def archive_json_snapshot(df: DataFrame, zone: str, table: str, at: dt.datetime) -> str:
    """``<zone>/<table>/<yyyyMMddHHmmss>.json``: JSON lines, splittable, null fields omitted."""
    target = f"{zone.rstrip('/')}/{table}/{stamp(at, '%Y%m%d%H%M%S')}.json"
    df.write.mode("errorifexists").json(target)
    return target


def land_table(df: DataFrame, zone_path: str, fmt: str = "csv") -> None:
    """Unchanged copy of a data set in a landing zone."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    writer.save(zone_path)
