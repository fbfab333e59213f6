"""Hourly ingestion into bronze and compaction of the resulting small files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, pmod

from playledger.plans.store import Store
from playledger.schemas import Feed
from playledger.session import run_concurrently

TARGET_FILE_BYTES = 128 << 20

_HOURS_PER_DAY = 24


def write_hourly_bronze(store: Store, feed: Feed, rows: DataFrame) -> None:
    """Append typed rows to bronze, with each file holding one date and one ingestion hour."""
    store.claim()
    shuffle_partitions = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    buckets_per_hour = max(1, shuffle_partitions // (_HOURS_PER_DAY + 1))
    hour = coalesce(F.hour("ingest_ts"), lit(_HOURS_PER_DAY))
    partition_id = hour * buckets_per_hour + pmod(
        F.hash(*rows.columns), lit(buckets_per_hour)
    )
    store.bronze(feed).append(
        store.without_erased(rows).repartitionById(
            (_HOURS_PER_DAY + 1) * buckets_per_hour, partition_id
        )
    )


def compact_bronze(
    store: Store, end_date: date, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, list[date]]:
    """Compact completed date partitions through `end_date` into files of about `target_bytes`.

    Rows are unchanged. A partition is skipped if it has no more files than its size requires and
    none exceeds twice the target. Rerun if interrupted. Returns the rewritten dates per feed.

    Raises:
        CopyDiffers: the new files failed verification against the originals, which are kept.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be positive")
    store.claim()

    def compact_feed(feed: Feed) -> list[date]:
        bronze = store.bronze(feed)
        bronze.recover()
        files_by_date = (
            bronze.file_sizes()
            .filter(col("event_date") <= end_date)
            .groupBy("event_date")
        )
        file_stats = files_by_date.agg(
            ceil(F.sum("length") / target_bytes).alias("wanted"),
            count("*").alias("files"),
            F.max("length").alias("largest"),
        )
        to_compact = file_stats.filter(
            f"files > wanted OR largest > {2 * target_bytes:d}"
        ).collect()
        if to_compact:
            bronze.compact({row.event_date: row.wanted for row in to_compact})
        return sorted(row.event_date for row in to_compact)

    return dict(
        zip(
            store.feeds,
            run_concurrently(store.spark, compact_feed, store.feeds.values()),
        )
    )
