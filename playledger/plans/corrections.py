"""Correct or erase stored events without re-reading the raw input."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from playledger.functions.times import event_date_filter
from playledger.operators.frames import lookup, union_feeds, semi_join, anti_join
from playledger.operators.in_place import DayPartitionedEvents
from playledger.operators.periods import collect_distinct_dates
from playledger.operators.validation import VALIDATION_POLICIES, Masters, classify
from playledger.plans.loading import write_silver
from playledger.plans.publishing import DEFAULT_OPTIONS, RunOptions, publish
from playledger.plans.runs import RunMode, Report, Run, UnfinishedRunError
from playledger.plans.store import Store
from playledger.schemas import Feed
from playledger.session import (
    TABLE_CODEC,
    interim_scope,
    materialize,
    short_scans,
    run_concurrently,
)
from playledger.sources.silver import ACCEPTED, QUARANTINED


def restate_catalog(
    store: Store, masters: Masters, options: RunOptions = DEFAULT_OPTIONS
) -> Report:
    """Restate stored events against a corrected catalog and publish the result.

    Only dates containing an event with stale title data are rewritten. Their events are
    revalidated, so they may move into or out of quarantine.
    """
    store.claim(options.strict)
    stale_dates = {
        feed: _find_stale_dates(store, feed, masters.titles)
        for feed in store.feeds.values()
    }
    run = _begin_correction(store, RunMode.RESTATEMENT, stale_dates.values())

    def restate_feed(feed: Feed) -> None:
        stored = store.silver(feed).read_for_update(stale_dates[feed])
        partitioned = DayPartitionedEvents(stored, feed)
        classified = classify(
            stored, feed, masters, store.strict, join=partitioned.enrich
        )
        store.silver(feed, rebalance=partitioned.few).rewrite(
            classified, stale_dates[feed]
        )

    with interim_scope(), short_scans(store.spark):
        run_concurrently(
            store.spark,
            restate_feed,
            [feed for feed, dates in stale_dates.items() if dates],
        )
    return publish(store, run, masters, options)


def reprocess_quarantine(
    store: Store, masters: Masters, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Revalidate quarantined events against newer master data, release valid ones, and publish.

    Returns each event's `old_reason` and `new_reason`. Accepted events are not revalidated and
    their files are not rewritten: released events are appended.
    """
    store.claim(options.strict)

    def reclassify_feed(feed: Feed) -> DataFrame:
        quarantined = store.silver(feed).only(QUARANTINED).read_for_update()
        quarantined = quarantined.withColumnRenamed("rejection_reason", "old_reason")
        classified = classify(
            quarantined, feed, masters, store.strict, keep=["old_reason"]
        )
        return materialize(classified, TABLE_CODEC)

    reclassified = {feed: reclassify_feed(feed) for feed in store.feeds.values()}
    changed_dates = {
        feed: collect_distinct_dates(
            events.filter("rejection_reason IS DISTINCT FROM old_reason")
        )
        for feed, events in reclassified.items()
    }
    run = _begin_correction(store, RunMode.QUARANTINE_RELEASE, changed_dates.values())

    def release_valid_events(feed: Feed) -> None:
        silver = store.silver(feed)
        dates = changed_dates[feed]
        released = reclassified[feed].filter("rejection_reason IS NULL")
        # A run interrupted between the two writes may have appended some of these events already.
        already_accepted = semi_join(silver.accepted(dates), released, feed.key)
        silver.only(ACCEPTED).append(anti_join(released, already_accepted, feed.key))
        silver.only(QUARANTINED).rewrite(
            reclassified[feed].filter(event_date_filter(dates)), dates
        )

    run_concurrently(
        store.spark,
        release_valid_events,
        [feed for feed, dates in changed_dates.items() if dates],
    )
    publish(store, run, masters, options)

    def select_outcomes(feed: Feed) -> DataFrame:
        return reclassified[feed].selectExpr(
            "event_date",
            f"{feed.id_column} AS record_id",
            "old_reason",
            "rejection_reason AS new_reason",
            "rejection_reason IS NULL AS released",
        )

    return union_feeds(select_outcomes, reclassified)


def erase_customers(
    store: Store, customers: DataFrame, options: RunOptions = DEFAULT_OPTIONS
) -> Report:
    """Remove the `customer_id`s in `customers` from every table, release and export of the store.

    Affected dates are rebuilt from the remaining bronze rows, so a version superseded by an erased
    one may become the latest. The IDs are recorded so that later loads exclude their rows. Raw
    input is not modified. Rerun if interrupted.

    Raises:
        UnfinishedRunError: the store has no release, or another run must be retried first.
    """
    if not store.runs.last_release().number:
        raise UnfinishedRunError(f"{store.root} has no release to erase customers from")
    store.claim(options.strict)
    with interim_scope():
        new_ids = materialize(
            store.without_erased(customers.select("customer_id").dropna().distinct())
        )
        erased_ids = store.erased.read().union(new_ids)
        affected_dates = [
            collect_distinct_dates(
                lookup(
                    store.bronze(feed).read_for_update(),
                    erased_ids,
                    "customer_id",
                    "left_semi",
                )
            )
            for feed in store.feeds.values()
        ]
        run = _begin_correction(store, RunMode.ERASURE, affected_dates)
        if not new_ids.isEmpty():
            store.erased.append(new_ids)

    def erase_from_feed(feed: Feed, dates: list[date]) -> DataFrame:
        if dates:
            bronze = store.bronze(feed)
            partitions = {"event_date": dates}
            raw = bronze.read_for_update(partitions)
            remaining = DayPartitionedEvents(raw, feed).lookup(
                raw, store.erased.read(), "customer_id", "left_anti"
            )
            bronze.rewrite(remaining, partitions)
        return write_silver(store, run, feed, masters)

    masters = store.masters()
    options = replace(options, export=True)
    with interim_scope(), short_scans(store.spark):
        feed_dates = zip(store.feeds.values(), affected_dates)
        deduplicated = run_concurrently(
            store.spark, lambda pair: erase_from_feed(*pair), feed_dates
        )
        return publish(
            store, run, masters, options, dict(zip(store.feeds, deduplicated))
        )


def _find_stale_dates(store: Store, feed: Feed, titles: DataFrame) -> list[date]:
    """Return the dates with events whose denormalized title columns differ from the catalog."""
    title_columns = VALIDATION_POLICIES[feed.name].title_columns
    stored = store.silver(feed).read_for_update()
    stored_titles = stored.select(
        "event_date", feed.title_column, *title_columns
    ).distinct()
    catalog = titles.select(
        col("content_id").alias(feed.title_column),
        struct(*title_columns.values()).alias("catalog"),
    )
    mismatch_conditions = [
        f"{name} IS DISTINCT FROM catalog.{source}"
        for name, source in title_columns.items()
    ]
    return collect_distinct_dates(
        lookup(stored_titles, catalog, feed.title_column).filter(
            " OR ".join(mismatch_conditions)
        )
    )


def _begin_correction(
    store: Store, mode: RunMode, dates_per_feed: Iterable[list[date]]
) -> Run:
    """Begin a correction run, including dates an interrupted run changed but did not release."""
    unfinished_run = store.runs.unfinished()
    dates = set(unfinished_run.dates if unfinished_run else ()).union(*dates_per_feed)
    run = store.runs.next_run(mode, store.feeds, dates)
    store.runs.begin(run)
    return run
