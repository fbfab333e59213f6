"""Storage layout and accessors for the bronze, silver and gold tables.

<root>/store.json                                  settings shared by all runs
<root>/bronze/<feed>/event_date=.../               typed copy of every raw row
<root>/silver/<feed>/outcome=.../event_date=.../   accepted and quarantined events
<root>/gold/<table>/slot=.../part=.../             products and their input tables
<root>/gold/published.json                         manifest of each product's live files
<exports>/<product>/slot=.../part=.../             sorted CSV part files
<exports>/published.json                           ordered manifest of each export's live files
<root>/erased/                                     customers whose rows are never stored again
<root>/runs/                                       run records, reports, and latest.json
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from playledger import __version__
from playledger.operators.frames import lookup
from playledger.operators.products import MONTHLY_SEARCH_TRENDS, PRODUCTS, Product
from playledger.operators.snapshot import AGGREGATE_SCHEMA, ACTIVITY_SCHEMA
from playledger.operators.validation import Masters
from playledger.plans.runs import Release, RunLog
from playledger.schemas import DATE, FEEDS, MASTERS, TEXT, Feed, schema_of
from playledger.session import run_concurrently
from playledger.sources.files import Folder
from playledger.sources.parquet import ParquetTable
from playledger.sources.silver import SilverTable
from playledger.sources.slots import SlottedTable

log = logging.getLogger(__name__)

EXPORT_MANIFEST = "published.json"

# Intermediate state saved with each release so the next one doesn't rescan earlier events.
TRACES = "customer_traces"
TALLIES = "customer_tallies"
MONTH_SHARES = "month_shares"

# The schema and partition column of each gold table.
_GOLD_TABLES = {
    **{product.name: (product.schema, product.period) for product in PRODUCTS},
    **{master.name: (master.schema, None) for master in MASTERS},
    TRACES: (ACTIVITY_SCHEMA, "event_date"),
    TALLIES: (AGGREGATE_SCHEMA, None),
    MONTH_SHARES: (
        schema_of(MONTHLY_SEARCH_TRENDS.schema, event_date=DATE),
        "event_date",
    ),
}
_SETTINGS_FILE = "store.json"
_MANAGED_FOLDERS_GLOB = "{bronze,silver,gold,exports,erased,refused_files,runs}"


class UnmanagedFolderError(RuntimeError):
    """An output folder is not managed by this store."""


def export_name(product: Product) -> str:
    """Return the table name of a product's export within a release."""
    return f"exports/{product.name}"


def _log_write(table: str) -> None:
    log.info("writing %s", table)


class Store:
    """The tables under one root folder. Only one job may write to them at a time.

    The store persists its added fields, export folder and `strict` setting.

    Args:
        feeds: the feeds to store. Only products that depend solely on these feeds are built.
        before_write: called with a name such as `silver/watch` just before a run writes that
            table. It can report progress, or cancel the run by raising.
        export_folder: the CSV export location, by default `<root>/exports`. It can't be changed
            after the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feeds: Sequence[Feed] = FEEDS,
        before_write: Callable[[str], None] = _log_write,
        export_folder: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.before_write = before_write
        self.runs = RunLog(spark, f"{root}/runs")
        self.erased = ParquetTable(spark, f"{root}/erased", schema_of(customer_id=TEXT))

        settings = self._settings()
        added_fields = settings.get("added_fields", {})
        self.feeds = {
            feed.name: feed.with_earlier_fields(*added_fields.get(feed.name, ()))
            for feed in feeds
        }
        self.products = [
            product
            for product in PRODUCTS
            if all(feed.name in self.feeds for feed in product.feeds)
        ]
        self._chosen_export_folder = settings.get("export_folder", export_folder)
        self.export_folder = self._chosen_export_folder or f"{root}/exports"
        if export_folder not in (None, self.export_folder):
            raise UnmanagedFolderError(
                f"{root} exports to {self.export_folder}, not to {export_folder}"
            )

    @property
    def strict(self) -> bool:
        """Whether events with a null in a required field are quarantined."""
        return self._settings().get("strict", False)

    def claim(self, strict: bool | None = None) -> None:
        """Mark the root as a store and save its settings, updating `strict` only if provided.

        Raises:
            UnmanagedFolderError: the store was created with different feeds, or it is new and its
                folders are already in use.
        """
        stored = self._settings()
        if not stored:
            export_names = ",".join(
                [EXPORT_MANIFEST, *(product.name for product in PRODUCTS)]
            )
            for path, pattern in (
                (self.root, _MANAGED_FOLDERS_GLOB),
                (self.export_folder, f"{{{export_names}}}"),
            ):
                if conflicts := Folder(self.spark, path).names(pattern):
                    raise UnmanagedFolderError(
                        f"{path} is not this store's, but holds: {', '.join(conflicts)}"
                    )
        added_fields = {
            name: list(feed.added_fields) for name, feed in self.feeds.items()
        }
        if stored.get("added_fields", added_fields).keys() != added_fields.keys():
            raise UnmanagedFolderError(
                f"{self.root} keeps the feeds: {', '.join(stored['added_fields'])}"
            )
        settings = {
            "created_by": stored.get("created_by", f"playledger {__version__}"),
            "strict": stored.get("strict", False) if strict is None else strict,
            "added_fields": added_fields,
            "export_folder": self._chosen_export_folder,
        }
        if settings != stored:
            Folder(self.spark, self.root).put_json(_SETTINGS_FILE, settings)

    def bronze(self, feed: Feed) -> ParquetTable:
        """Return a feed's typed raw table. Rows come grouped by day, so writes need no shuffle."""
        path = f"{self.root}/bronze/{feed.name}"
        return ParquetTable(
            self.spark, path, feed.schema, ["event_date"], rebalance=False
        )

    def silver(self, feed: Feed, rebalance: bool = True) -> SilverTable:
        """Return a feed's table of accepted and quarantined events."""
        return SilverTable(
            self.spark, f"{self.root}/silver/{feed.name}", feed, rebalance=rebalance
        )

    def gold(self, name: str) -> SlottedTable:
        """Return the storage for a gold table. Readers should use `published` instead."""
        return SlottedTable(self.spark, f"{self.root}/gold/{name}", *_GOLD_TABLES[name])

    def export(self, product: Product) -> SlottedTable:
        """Return the storage for a product's CSV export."""
        path = f"{self.export_folder}/{product.name}"
        return SlottedTable(
            self.spark, path, product.schema, product.period, product.key
        )

    def without_erased(self, df: DataFrame) -> DataFrame:
        """Filter out the rows of erased customers."""
        return lookup(df, self.erased.read(), "customer_id", "left_anti")

    def published(self) -> dict[str, DataFrame]:
        """Return the products of the latest release, keyed by name."""
        return self._released([product.name for product in self.products])

    def masters(self) -> Masters:
        """Return the subscribers and titles that the latest release was built with."""
        return Masters(*self._released([master.name for master in MASTERS]).values())

    def tables(self) -> dict[str, DataFrame]:
        """Return the bronze, silver and published tables by name, such as `watch_bronze`."""
        layers = {}
        for name, feed in self.feeds.items():
            layers[f"{name}_bronze"] = self.bronze(feed).read()
            layers[f"{name}_accepted"] = self.silver(feed).accepted()
            layers[f"{name}_quarantined"] = self.silver(feed).quarantined()
        return layers | self.published()

    def announce(self, release: Release) -> None:
        """Update the manifests used by external readers to list the files of `release`."""
        gold = {product.name: self.gold(product.name) for product in self.products}
        exports = {
            export_name(product): self.export(product) for product in self.products
        }
        for path, tables in (
            (f"{self.root}/gold", gold),
            (self.export_folder, exports),
        ):
            manifest = {
                name.rpartition("/")[2]: {
                    "columns": table.schema.names,
                    "pieces": table.pieces(release.parts(name)),
                }
                for name, table in tables.items()
                if name in release.tables
            }
            folder = Folder(self.spark, path)
            if manifest != (folder.read_json(EXPORT_MANIFEST) or {}):
                folder.put_json(EXPORT_MANIFEST, manifest)

    def forget_all_but(self, release: Release) -> None:
        """Purge every slot that `release` doesn't reference."""
        exports = {
            export_name(product): self.export(product) for product in self.products
        }
        tables = {name: self.gold(name) for name in _GOLD_TABLES} | exports
        run_concurrently(
            self.spark,
            lambda name: tables[name].empty_standby(release.parts(name)),
            tables,
        )

    def _released(self, names: Sequence[str]) -> dict[str, DataFrame]:
        release = self.runs.last_release()
        return {name: self.gold(name).read(release.parts(name)) for name in names}

    def _settings(self) -> dict[str, Any]:
        return Folder(self.spark, self.root).read_json(_SETTINGS_FILE) or {}
