"""Structured Streaming jobs that incrementally update tables as files and trips arrive.

Trips can arrive months late and must still be counted, so no watermark can safely evict streaming
state. The jobs store state in partitioned Parquet tables instead, and read only the buckets affected
by each batch. Progress is tracked in Spark's checkpoint, and every batch is safe to replay.
"""
