"""The service's source tables, stored as `<name>.parquet` in one directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playledger.operators.validation import Masters, accepted, classify
from playledger.operators.versions import latest_versions
from playledger.schemas import SEARCH, SUBSCRIBERS, TITLES, WATCH, Feed, Master
from playledger.sources.csv_logs import LINE_SCHEMA


class SourceTables:
    """Lazy DataFrames over a directory of source tables, read with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @cached_property
    def subscribers(self) -> DataFrame:
        """The current customer master table."""
        return self._read(SUBSCRIBERS.name, SUBSCRIBERS.schema)

    @cached_property
    def titles(self) -> DataFrame:
        """The current title catalog."""
        return self._read(TITLES.name, TITLES.schema)

    @property
    def masters(self) -> Masters:
        """The subscriber and title master tables."""
        return Masters(self.subscribers, self.titles)

    @cached_property
    def views(self) -> DataFrame:
        """The accepted watch events."""
        return accepted(self.classified(WATCH))

    @cached_property
    def searches(self) -> DataFrame:
        """The accepted search events."""
        return accepted(self.classified(SEARCH))

    def events(self, feed: Feed) -> DataFrame:
        """Read a feed's typed event log, including duplicates, old versions and invalid rows."""
        return self._read(f"{feed.name}_events", feed.schema)

    def latest(self, feed: Feed) -> DataFrame:
        """Return the latest version of each event."""
        return latest_versions(self.events(feed), feed)

    def classified(self, feed: Feed, strict: bool = False) -> DataFrame:
        """Return each event's latest version, enriched and tagged with any rejection reason."""
        return classify(self.latest(feed), feed, self.masters, strict)

    def redeliveries(self, feed: Feed) -> DataFrame:
        """Read the full days of a feed that were corrected upstream and redelivered."""
        return self._read(f"{feed.name}_redeliveries", feed.schema)

    def csv_lines(self, feed: Feed) -> DataFrame:
        """Read the days of a feed that are still unparsed CSV, as numbered lines."""
        return self._read(f"{feed.name}_csv_lines", LINE_SCHEMA)

    def deliveries(self, master: Master) -> DataFrame:
        """Read incoming master data files that have not been validated or applied yet."""
        return self._read(master.deliveries, master.delivery_schema)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
