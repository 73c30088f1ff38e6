"""Structured Streaming jobs. Each job takes a streaming DataFrame of the message log, writes
checkpointed sinks (one checkpoint per sink) and returns the started queries.

Sinks are either Spark's exactly-once file sinks, or ``foreachBatch`` writers that key every
write by the micro-batch id, so a batch replayed after a failure replaces its own output.
"""
