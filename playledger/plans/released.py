"""Expose a store's latest release as source tables, so reports can run on either."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playledger.operators.validation import classify
from playledger.plans.runs import UnfinishedRunError
from playledger.plans.store import Store
from playledger.schemas import SEARCH, WATCH, Feed
from playledger.sources.tables import SourceTables


def open_tables(spark: SparkSession, folder: str) -> SourceTables:
    """Open `folder` as a store if it has recorded runs, otherwise as a folder of source tables."""
    store = Store(spark, folder)
    return ReleasedTables(store) if store.runs.exists() else SourceTables(spark, folder)


class ReleasedTables(SourceTables):
    """A store's events and master data, read without repeating deduplication or validation.

    Raises:
        UnfinishedRunError: the store has no release, or silver contains rows that haven't passed
            the quality gate.
    """

    def __init__(self, store: Store) -> None:
        super().__init__(store.spark, store.root)
        self.store = store
        if not store.runs.last_release().number or store.runs.unfinished():
            raise UnfinishedRunError(
                f"the last run on {store.root} has not been released"
            )
        self.subscribers, self.titles = store.masters()

    @cached_property
    def views(self) -> DataFrame:
        """The accepted watch events in silver."""
        return self.store.silver(WATCH).accepted()

    @cached_property
    def searches(self) -> DataFrame:
        """The accepted search events in silver."""
        return self.store.silver(SEARCH).accepted()

    def events(self, feed: Feed) -> DataFrame:
        """Return a feed's bronze rows."""
        return self.store.bronze(feed).read()

    def classified(self, feed: Feed, strict: bool = False) -> DataFrame:
        """Return a feed's silver rows, revalidating them only if `strict` is set."""
        silver_df = self.store.silver(feed).read()
        return classify(silver_df, feed, self.masters, strict) if strict else silver_df
