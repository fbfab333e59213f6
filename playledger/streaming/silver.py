"""Streaming updates to silver events (accepted and quarantined) and the daily data products."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from playledger.operators.frames import semi_join
from playledger.operators.in_place import (
    DayPartitionedEvents,
    KeyBloomFilter,
    repartition_by_day,
)
from playledger.operators.periods import collect_distinct_dates
from playledger.operators.products import Product, ProductInputs, with_normalized_query
from playledger.operators.validation import (
    Masters,
    accepted,
    classified_schema,
    classify,
)
from playledger.operators.versions import latest_versions, version_rank
from playledger.schemas import FEEDS, SEARCH, Feed
from playledger.session import materialize
from playledger.sources.keyed import KeyedTable, build_changeset
from playledger.sources.parquet import empty_dataframe
from playledger.streaming.job import StreamJob


class SilverChanges(NamedTuple):
    """A batch's changes to a silver table: affected `dates`, and inserted and `retired` versions."""

    feed: Feed
    table: KeyedTable
    dates: list[date]
    change: DataFrame


def get_silver_table(spark: SparkSession, base_dir: str, feed: Feed) -> KeyedTable:
    """Return the feed's table of classified events under a streaming job's `base_dir`."""
    path = f"{base_dir}/silver/{feed.name}"
    return KeyedTable(
        spark, path, classified_schema(feed), feed.key, by_day="event_date"
    )


def upsert_latest_versions(
    table: KeyedTable, feed: Feed, batch: DataFrame, masters: Masters, step_id: str
) -> SilverChanges:
    """Upsert a batch's new and superseding event versions. No other stored row is rewritten.

    In a large batch, only events that may have another version are shuffled for ranking.
    """

    def deduplicate_and_classify(events: DataFrame) -> DataFrame:
        return materialize(classify(latest_versions(events, feed), feed, masters))

    def resolve_conflicts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
        versions = build_changeset(incoming, semi_join(existing, incoming, feed.key))
        is_latest = version_rank(feed, desc("retired")) == 1
        return (
            versions.withColumn("wins", is_latest)
            .filter("wins <> retired")
            .drop("wins")
        )

    partitioned_batch = DayPartitionedEvents(batch, feed)
    if partitioned_batch.few:
        incoming = deduplicate_and_classify(batch)
        dates = collect_distinct_dates(incoming)
        changeset = resolve_conflicts(incoming, table.read_for_update(dates))
    else:
        dates = list(partitioned_batch.sizes)
        existing = table.read_for_update(dates)
        bloom_filter = KeyBloomFilter(feed.key, batch, existing)
        (unique_events, incoming_candidates), (_, existing_candidates) = (
            bloom_filter.split(batch),
            bloom_filter.split(existing),
        )
        inserts = classify(
            unique_events, feed, masters, join=partitioned_batch.lookup
        ).withColumn("retired", lit(False))
        changeset = inserts.unionByName(
            repartition_by_day(
                resolve_conflicts(
                    deduplicate_and_classify(incoming_candidates), existing_candidates
                )
            )
        )
    table.change(changeset, step_id, rebalance=partitioned_batch.few, days=dates)
    return SilverChanges(feed, table, dates, table.last_change(dates))


class SilverUpsertSink(StreamJob):
    """Upserts a feed into silver. A newer version may move an event into or out of quarantine."""

    def __init__(
        self, spark: SparkSession, base_dir: str, masters: Masters, feed: Feed
    ) -> None:
        super().__init__(spark, base_dir)
        self.feeds = (feed,)
        self.masters = masters
        self.silver = get_silver_table(spark, base_dir, feed)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upsert_latest_versions(
            self.silver, *self.feeds, batch, self.masters, str(batch_id)
        )

    def result(self) -> DataFrame:
        return self.silver.read().select(
            *self.feeds[0].schema.names, "rejection_reason"
        )


class DailyProductSink(SilverUpsertSink):
    """Maintains a daily data product by recomputing each batch's affected rows from silver.

    Distinct counts can't be decremented, so rows are recomputed to fully remove superseded
    versions. A single Bloom filter selects both the affected rows and their source events without
    a shuffle. False positives are recomputed to the same values.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, masters: Masters, product: Product
    ) -> None:
        if not product.daily:
            raise ValueError(f"{product.name} isn't built date by date")
        super().__init__(spark, base_dir, masters, *product.feeds)
        self.product = product
        path = f"{base_dir}/{product.name}"
        self.gold = KeyedTable(
            spark, path, product.schema, product.key, by_day="event_date"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        feed, _, dates, changeset = upsert_latest_versions(
            self.silver, *self.feeds, batch, self.masters, str(batch_id)
        )

        def prepare_events(events: DataFrame) -> DataFrame:
            return (
                with_normalized_query(accepted(events))
                if feed == SEARCH
                else accepted(events)
            )

        bloom_filter = KeyBloomFilter(
            self.product.key, prepare_events(changeset), times=1
        )
        _, source_events = bloom_filter.split(
            prepare_events(self.silver.read_for_update(dates))
        )
        _, stale_keys = bloom_filter.split(
            self.gold.read_for_update(dates).select(*self.product.key)
        )
        feed_inputs = [
            (
                source_events
                if input_feed == feed
                else empty_dataframe(self.spark, input_feed.schema)
            )
            for input_feed in FEEDS
        ]
        recomputed = self.product.build(ProductInputs(*feed_inputs, *self.masters))
        self.gold.change(
            build_changeset(recomputed, stale_keys), str(batch_id), days=dates
        )

    def result(self) -> DataFrame:
        return self.gold.read()
