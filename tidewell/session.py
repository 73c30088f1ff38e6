"""Session helpers: a UTC session for local runs and the shared work folder of a job."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "tidewell", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def command_session(app_name: str) -> SparkSession:
    """The session of a command: the running one, else one on the cluster that ``spark-submit`` names."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name).config("spark.sql.session.timeZone", "UTC").getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach; the jobs keep stream
    checkpoints, sinks, staged tables and lineage cuts under it. Only when it is unset (local
    runs and tests) a fresh local folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_KEY, None)
    registered = sc._jsc.sc().getCheckpointDir()
    if not current and registered.isDefined():
        current = registered.get()
    if not current:
        if not re.match(r"local($|\[)", sc.master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="tidewell-work-")
    if not registered.isDefined():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


_SHIPPED_KEY = "spark.tidewell.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Operators that run pandas code on executors reference their functions by module; when the
    package is not installed on the executors, a zip of it is distributed with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    import zipfile

    here = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tidewell-pkg-")
    archive = os.path.join(staging, "tidewell.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(here):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(here)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")
