"""Enrichment stream: each reading with a device id and a value is enriched with the device's
current features (reloaded from the feature store snapshot in every micro-batch), published as
JSON to the output topic and appended to a first-in first-out backlog.

Without a message-bus connector the topic is a folder of JSON-lines files, one folder per
micro-batch; the backlog is a Parquet table with one folder per micro-batch. Both are keyed by
the batch id, so a replayed batch replaces its own records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewell.operators.enrichment import enrich_readings, to_json_messages
from tidewell.operators.sensor import decode_messages, has_device_and_reading
from tidewell.streaming.runner import batch_sink

DEFAULT_TOPIC = "processed_readings"


def start_enrichment_stream(
    source: DataFrame,
    features: Callable[[], DataFrame],
    out_dir: str,
    topic: str = DEFAULT_TOPIC,
    kafka_options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    out = out_dir.rstrip("/")
    readings = decode_messages(source).where(has_device_and_reading())

    def _batch(batch: DataFrame, batch_id: int) -> None:
        enriched = enrich_readings(batch, features())
        enriched.write.mode("overwrite").parquet(f"{out}/backlog/batch_id={batch_id}")
        stored = batch.sparkSession.read.parquet(f"{out}/backlog/batch_id={batch_id}")
        messages = to_json_messages(stored)
        if kafka_options:
            messages.select("value").write.format("kafka").options(**kafka_options).option("topic", topic).save()
        else:
            messages.write.mode("overwrite").json(f"{out}/topics/{topic}/batch_id={batch_id}")

    return batch_sink(readings, _batch, f"{out}/_checkpoints/enrichment", trigger)


def read_backlog(spark, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/backlog").drop("batch_id")


def read_topic(spark, out_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return spark.read.schema("partition int, offset bigint, value string").json(f"{out_dir.rstrip('/')}/topics/{topic}").select(
        "partition", "offset", "value"
    )


