"""The sensor message log: one row per message with its position (topic, partition, offset).

Batch jobs read a stored copy of the log; streaming jobs read it as a stream, either from a
message bus (``format="kafka"``, given the connector on the classpath) or from a folder of
Parquet files carrying the same columns, with an explicit schema so nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.sinks import fs

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a stored message log (Parquet file or folder)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_messages(
    spark: SparkSession,
    path: str | None = None,
    *,
    file_name: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of the message log.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``, ...) the bus is read and
    its ``timestamp`` becomes ``msg_ts``. Otherwise ``path`` is a folder of Parquet files with
    the log's columns, or a single such file; ``file_name`` restricts the stream to matching files
    in that folder.
    """
    if kafka_options:
        raw = spark.readStream.format("kafka").options(**kafka_options).load()
        return raw.select(
            "topic", "partition", "offset", F.col("timestamp").alias("msg_ts"), "value"
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_file(spark, path):
        # a stream takes folders or patterns, so a single file becomes a pattern that only it matches
        folder, name = path.rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    return reader.load(path)
