"""Load daily raw logs into the store as an incremental load, a backfill or a full reload.

A date range runs as one set of Spark jobs regardless of its length. Raw rows are parsed once into
bronze, silver is built in one pass over bronze, and the products are built once at the end. Every
write replaces whole date partitions, so replaying corrected dates or recovering from a failure
only requires rerunning the load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from playledger.functions.times import date_range
from playledger.operators.in_place import DayPartitionedEvents, flag_possible_duplicates
from playledger.operators.periods import collect_distinct_dates
from playledger.operators.validation import Masters, classify
from playledger.operators.versions import latest_versions
from playledger.plans.gate import QualityGateError
from playledger.plans.publishing import DEFAULT_OPTIONS, RunOptions, publish
from playledger.plans.raw_logs import RawLogs
from playledger.plans.runs import FAIL, LOAD_MODES, RunMode, Report, Run
from playledger.plans.store import Store
from playledger.schemas import Feed
from playledger.session import interim_scope, short_scans, run_concurrently
from playledger.sources.csv_logs import summarize_files, validate_headers, parse_rows
from playledger.sources.parquet import ParquetTable


@dataclass(frozen=True)
class Loader:
    """Loads dates from raw `logs` through bronze and silver, then publishes a `store` release."""

    store: Store
    logs: RawLogs
    masters: Masters
    options: RunOptions = DEFAULT_OPTIONS

    def load_range(
        self, start: date, days: int = 1, mode: RunMode = RunMode.INCREMENTAL
    ) -> Report:
        """Load `days` consecutive dates from `start`; see `load`."""
        if days < 1:
            raise ValueError("a range needs at least one day")
        return self.load(date_range(start, days), mode)

    def load(
        self,
        dates: Sequence[date],
        mode: RunMode = RunMode.BACKFILL,
        only: Feed | None = None,
    ) -> Report:
        """Replace `dates` in every layer, publish the products and return the quality report.

        A full reload also drops all other dates. If `only` is set, the other feed is unchanged.

        Raises:
            ForeignFolder: the root contains tables that don't belong to the store.
            QualityGateError: raw files were missing or rejected, or a quality check failed.
            UnfinishedRunError: an earlier run must be retried first.
        """
        if mode not in LOAD_MODES or (only and mode == RunMode.FULL_RELOAD):
            raise ValueError(
                f"can't load {only.name if only else 'raw days'} in mode {mode}"
            )
        self.store.claim(self.options.strict)
        feeds = (
            [self.store.feeds[only.name]] if only else list(self.store.feeds.values())
        )
        faults_per_feed = run_concurrently(
            self.store.spark, lambda feed: self.logs.faults([feed], dates), feeds
        )
        faults = sorted(
            dict.fromkeys(chain(*faults_per_feed)), key=lambda fault: fault.event_date
        )
        skipped_faults = faults if self.options.skip_faulty_days else []
        dates_to_load = set(dates).difference(
            fault.event_date for fault in skipped_faults
        )
        run = self.store.runs.next_run(
            mode, [feed.name for feed in feeds], dates_to_load
        )
        if faults and not skipped_faults:
            report_fields = {
                "checks": [],
                "faults": [asdict(fault) for fault in faults],
            }
            raise QualityGateError(self.store.runs.finish(run, FAIL, **report_fields))

        self.store.runs.begin(run)
        with interim_scope(), short_scans(self.store.spark):
            latest = run_concurrently(
                self.store.spark, partial(self._write_layers, run), feeds
            )
            latest_by_feed = dict(zip(run.feeds, latest))
            return publish(
                self.store,
                run,
                self.masters,
                self.options,
                latest_by_feed,
                skipped_faults,
            )

    def _write_layers(self, run: Run, feed: Feed) -> DataFrame:
        self.store.before_write(f"bronze/{feed.name}")
        raw = self.store.without_erased(self.logs.rows(feed, run.dates))
        if run.mode is RunMode.FULL_RELOAD:
            self.store.bronze(feed).overwrite(raw)
        else:
            self.store.bronze(feed).replace(raw, {"event_date": run.dates})
        return write_silver(self.store, run, feed, self.masters)


def write_silver(store: Store, run: Run, feed: Feed, masters: Masters) -> DataFrame:
    """Build silver from bronze for the run's dates and return the deduplicated rows."""
    store.before_write(f"silver/{feed.name}")
    raw = store.bronze(feed).read({"event_date": run.dates})
    partitioned = DayPartitionedEvents(raw, feed)
    latest = latest_versions(flag_possible_duplicates(raw, feed.key), feed)
    classified = classify(latest, feed, masters, store.strict, join=partitioned.enrich)
    silver = store.silver(feed, rebalance=partitioned.few)
    if run.mode is RunMode.FULL_RELOAD:
        silver.overwrite(classified)
    else:
        silver.replace(classified, run.dates)
    return latest


def land_csv(store: Store, feed: Feed, lines: DataFrame) -> DataFrame:
    """Write the compatible files in numbered `lines` to bronze and return the rejected files.

    Unlike a load, this ingests a date's valid files even if others are rejected, and stops at bronze.
    It replaces the dates that receive rows and records rejections under `<root>/refused_files`.
    """
    store.claim()
    rejected_files = validate_headers(summarize_files(lines), feed).filter(
        "NOT compatible"
    )
    path = f"{store.root}/refused_files/{feed.name}"
    rejections_table = ParquetTable(
        store.spark, path, rejected_files.schema, ["event_date"]
    )
    partitions = {"event_date": collect_distinct_dates(lines)}
    rejections_table.replace(rejected_files, partitions)
    store.bronze(feed).replace(store.without_erased(parse_rows(lines, feed)))
    return rejections_table.read(partitions)
