"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Process everything available, possibly in several micro-batches, then stop.
AVAILABLE_NOW = {"availableNow": True}


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, fmt: str = "parquet", partition_by: list[str] | None = None) -> StreamingQuery:
    """Append-only file sink with its own checkpoint (exactly-once through the sink's log)."""
    writer = df.writeStream.format(fmt).outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, trigger).start()


def batch_sink(df: DataFrame, fn, checkpoint: str, trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """``foreachBatch`` sink with its own checkpoint; ``fn(batch_df, batch_id)`` must be
    idempotent per batch id."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def finish(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an available-now trigger; re-raise their failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
