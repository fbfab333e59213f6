"""Structured Streaming jobs that keep tables up to date as intraday data arrives.

Events can arrive days late and must not be dropped, so no watermark could safely evict per-event
state from Spark's state store. A stateful operator would also disable adaptive query execution,
which handles join skew from high-volume accounts. State is therefore kept in tables partitioned by
day. Each micro-batch reads only the affected partitions and appends only the changed rows. All
writes are idempotent, so a restart causes no data loss or duplicates.
"""
