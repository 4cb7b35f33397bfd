"""Structured Streaming jobs over the topic and over landed feed documents.

Every job takes a checkpoint folder and a trigger.  Sinks are replay-safe:
Parquet file sinks (exactly-once through their commit log), or
``foreachBatch`` writers that overwrite by batch id or by window, so a batch
re-run after a crash leaves the same output.
"""
