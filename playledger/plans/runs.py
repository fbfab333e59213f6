"""The store's run log: the scope and quality report of each run.

A run that passes its quality gate is released atomically by writing its report. Readers resolve
products through the latest passing report, so they never see a mix of two runs or a partial write.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from enum import StrEnum
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.files import Folder
from playledger.sources.slots import Part, Parts

PASS, FAIL = "PASS", "FAIL"
LATEST_REPORT = "latest.json"

REPORT_SCHEMA = """
    number INT, mode STRING, status STRING, started_at TIMESTAMP, finished_at TIMESTAMP,
    feeds ARRAY<STRING>, dates ARRAY<DATE>,
    faults ARRAY<STRUCT<event_date DATE, feed STRING, cause STRING, detail STRING>>,
    ledger ARRAY<STRUCT<
        feed STRING, event_date DATE, raw BIGINT, duplicates BIGINT, deduplicated BIGINT,
        accepted BIGINT, quarantined BIGINT, reconciles BOOLEAN>>,
    products MAP<STRING, STRUCT<row_count BIGINT, events BIGINT, rows_with_events BIGINT>>,
    checks ARRAY<STRUCT<check_name STRING, expected BIGINT, actual BIGINT, passed BOOLEAN>>
"""

Report = dict[str, Any]


class RunMode(StrEnum):
    """The type of change a run makes to the store."""

    INCREMENTAL = "incremental"
    BACKFILL = "backfill"
    FULL_RELOAD = "full-reload"
    RESTATEMENT = "restatement"
    QUARANTINE_RELEASE = "quarantine-release"
    ERASURE = "erasure"


LOAD_MODES = (RunMode.INCREMENTAL, RunMode.BACKFILL, RunMode.FULL_RELOAD)


class UnfinishedRunError(RuntimeError):
    """An earlier run left unreleased changes on dates that this run would not reprocess."""


@dataclass(frozen=True)
class Run:
    """A single attempt to update a set of feeds and dates."""

    number: int
    mode: RunMode
    feeds: tuple[str, ...]
    dates: tuple[date, ...]
    started_at: str

    def redoes(self, other: Run) -> bool:
        """Return whether this run overwrites everything `other` may have partially written."""
        if RunMode.FULL_RELOAD in (self.mode, other.mode):
            return self.mode is RunMode.FULL_RELOAD
        covers_scope = set(self.feeds) >= set(other.feeds) and set(self.dates) >= set(
            other.dates
        )
        # A load can't complete an erasure: it would leave erased rows in the standby slots.
        retry_modes = (
            (other.mode,)
            if other.mode is RunMode.ERASURE
            else (*LOAD_MODES, other.mode)
        )
        return covers_scope and self.mode in retry_modes


@dataclass(frozen=True)
class Release:
    """The published state after a run passes its quality gate. Defaults represent an empty store.

    Attributes:
        number: the number of the run that created the release.
        tables: the live partitions of each gold table and export.
        done_dates: the dates for which all feeds have been loaded together.
    """

    number: int = 0
    tables: Mapping[str, Parts] = field(default_factory=dict)
    done_dates: frozenset[date] = frozenset()

    def parts(self, table: str) -> Parts:
        """Return a table's live partitions, or an empty mapping if it was never built."""
        return self.tables.get(table, {})


class RunLog:
    """Numbered `begun`, `release` and `report` records, and a copy of the latest report."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any run has been recorded."""
        return self._folder.any_name("[0-9]*.json") is not None

    def next_run(
        self, mode: RunMode, feeds: Iterable[str], dates: Iterable[date]
    ) -> Run:
        """Create the next run. Nothing is persisted until it begins or writes a report."""
        number = max(self._numbers("*"), default=0) + 1
        return Run(
            number,
            RunMode(mode),
            tuple(feeds),
            tuple(sorted(set(dates))),
            _utc_now_iso(),
        )

    def begin(self, run: Run) -> None:
        """Record that `run` is about to write; raise if it doesn't cover an unfinished run."""
        pending = self.unfinished()
        if pending and not run.redoes(pending):
            dates = ", ".join(map(str, pending.dates))
            raise UnfinishedRunError(
                f"first repeat {pending.mode} run {pending.number} for: {dates}"
            )
        self._folder.add_json(_record_file_name(run.number, "begun"), asdict(run))

    def finish(self, run: Run, status: str, **report_fields: Any) -> Report:
        """Write the run's report, and return it as stored."""
        name = _record_file_name(run.number, "report")
        report = {
            "status": status,
            **asdict(run),
            "finished_at": _utc_now_iso(),
            **report_fields,
        }
        self._folder.add_json(name, report)
        self._folder.put_json(LATEST_REPORT, report)
        return self._folder.read_json(name)

    def release(self, run: Run, release: Release, **report_fields: Any) -> Report:
        """Record `release` and commit it with a passing report, making it visible to readers."""
        record = asdict(release) | {"done_dates": sorted(release.done_dates)}
        self._folder.add_json(_record_file_name(run.number, "release"), record)
        return self.finish(run, PASS, **report_fields)

    def unfinished(self) -> Run | None:
        """Return the last run that began writing, if it was interrupted or failed its gate."""
        number = max(self._numbers("begun"), default=None)
        if number is None or self._passing_report(number):
            return None
        record = self._folder.read_json(_record_file_name(number, "begun"))
        dates = tuple(map(date.fromisoformat, record["dates"]))
        return Run(
            number,
            RunMode(record["mode"]),
            tuple(record["feeds"]),
            dates,
            record["started_at"],
        )

    def last_release(self) -> Release:
        """Return the latest committed release, or an empty release if there is none."""
        run_numbers = sorted(self._numbers("report"), reverse=True)
        report = next(filter(None, map(self._passing_report, run_numbers)), None)
        if report is None:
            return Release()
        record = self._folder.read_json(_record_file_name(report["number"], "release"))
        tables = {
            table: {name: Part(**part) for name, part in parts.items()}
            for table, parts in record["tables"].items()
        }
        done_dates = frozenset(map(date.fromisoformat, record["done_dates"]))
        return Release(record["number"], tables, done_dates)

    def reports(self) -> DataFrame:
        """Return all reports, one row per run."""
        reader = self._spark.read.option("pathGlobFilter", "*.report.json")
        return reader.json(
            self._folder.path, REPORT_SCHEMA, multiLine=True, mode="FAILFAST"
        )

    def _passing_report(self, number: int) -> Report | None:
        report = self._folder.read_json(_record_file_name(number, "report"))
        return report if report and report["status"] == PASS else None

    def _numbers(self, kind: str) -> list[int]:
        return [
            int(name.partition(".")[0])
            for name in self._folder.names(f"[0-9]*.{kind}.json")
        ]


def _record_file_name(number: int, kind: str) -> str:
    return f"{number:06d}.{kind}.json"


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat()
