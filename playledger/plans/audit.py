"""Audit a store by comparing its tables with a rebuild from bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playledger.operators.frames import union_all
from playledger.operators.in_place import DayPartitionedEvents, flag_possible_duplicates
from playledger.operators.products import ProductInputs
from playledger.operators.reconciliation import count_row_differences
from playledger.operators.validation import Masters, accepted, classify, quarantined
from playledger.operators.versions import latest_versions
from playledger.plans.store import Store
from playledger.schemas import FEEDS, Feed
from playledger.session import TABLE_CODEC, materialize, run_concurrently


def audit(store: Store, masters: Masters, strict: bool | None = None) -> DataFrame:
    """Count the rows a reload would remove from and add to each silver table and product.

    The store is not modified. With the master data it was loaded with, any difference indicates
    corruption. With newer master data, the differences show whether a reload is worth its cost.
    """
    strict = store.strict if strict is None else strict

    def classify_feed(feed: Feed) -> DataFrame:
        raw = store.bronze(feed).read()
        latest = latest_versions(flag_possible_duplicates(raw, feed.key), feed)
        classified = classify(
            latest, feed, masters, strict, join=DayPartitionedEvents(raw, feed).enrich
        )
        return materialize(classified, TABLE_CODEC)

    feeds = [store.feeds.get(feed.name, feed) for feed in FEEDS]
    classified_events = run_concurrently(store.spark, classify_feed, feeds)
    inputs = ProductInputs(*map(accepted, classified_events), *masters)
    rebuilt = {product.name: product.build(inputs) for product in store.products}
    for feed, events in zip(feeds, classified_events):
        rebuilt[f"{feed.name}_accepted"] = accepted(events)
        rebuilt[f"{feed.name}_quarantined"] = quarantined(events)
    return union_all(
        count_row_differences(stored, rebuilt[name]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, stored in store.tables().items()
        if name in rebuilt
    )
