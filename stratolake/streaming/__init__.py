"""Structured Streaming jobs that update tables incrementally as files of readings arrive.

Readings can be months late and none may be dropped, so no watermark could safely evict state from
Spark's state store. State is kept in time-partitioned tables instead, and each batch touches only
the partitions for its own days. Every sink is idempotent, so a stream can be stopped at any point.
"""
