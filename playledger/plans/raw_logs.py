"""Raw inputs for a load: logs as typed tables or as unparsed CSV text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, when

from playledger.functions.times import event_date_filter
from playledger.operators.frames import union_all
from playledger.schemas import Feed
from playledger.sources.csv_files import RawFolder
from playledger.sources.csv_logs import summarize_files, validate_headers, parse_rows

MISSING_FEED = "missing_feed"
SCHEMA_MISMATCH = "schema_mismatch"
UNREAD_FILE = "unread_file"


@dataclass(frozen=True)
class DayLoadError:
    """An error that prevents an entire date from being loaded."""

    event_date: date
    feed: str | None
    cause: str
    detail: str


class RawLogs(Protocol):
    """The interface for a load's input source."""

    def faults(
        self, feeds: Sequence[Feed], dates: Sequence[date]
    ) -> list[DayLoadError]:
        """Return the load errors, at most one per date and feed. An error's feed may be None."""

    def rows(self, feed: Feed, dates: Sequence[date]) -> DataFrame:
        """Return the typed rows for the given dates without scanning other dates."""


@dataclass(frozen=True)
class TypedLogs:
    """Logs backed by typed tables. A date without rows is treated as empty, not as an error."""

    events: Callable[[Feed], DataFrame]

    def faults(
        self, feeds: Sequence[Feed], dates: Sequence[date]
    ) -> list[DayLoadError]:
        """Return no errors, since a table has no files that could be missing or malformed."""
        return []

    def rows(self, feed: Feed, dates: Sequence[date]) -> DataFrame:
        """Return the rows for the given dates."""
        return self.events(feed).filter(event_date_filter(dates))


@dataclass(frozen=True)
class CsvLogs:
    """Logs as CSV text. Each date needs files for every feed, all with compatible headers.

    Attributes:
        headers: returns the `header` of each file for a feed and dates.
        rows: parses the records for a feed and dates into typed rows.
        unread_files: lists a date's files that match no feed.
    """

    headers: Callable[[Feed, Sequence[date]], DataFrame]
    rows: Callable[[Feed, Sequence[date]], DataFrame]
    unread_files: Callable[[date], Sequence[str]] = lambda day: ()

    @classmethod
    def in_folder(cls, raw: RawFolder) -> CsvLogs:
        """Create a source from the daily folders. Reading rows reuses the load's header scan."""
        file_summaries: dict[str, DataFrame] = {}

        def read_headers(feed: Feed, dates: Sequence[date]) -> DataFrame:
            file_summaries[feed.name] = raw.outline(feed, dates)
            return raw.headers(feed, dates, file_summaries[feed.name])

        def read_rows(feed: Feed, dates: Sequence[date]) -> DataFrame:
            return raw.rows(feed, dates, file_summaries.pop(feed.name, None))

        return cls(read_headers, read_rows, raw.unread_files)

    @classmethod
    def in_tables(cls, lines: Callable[[Feed], DataFrame]) -> CsvLogs:
        """Create a source from one table of numbered CSV lines per feed."""
        return cls(
            headers=lambda feed, dates: summarize_files(
                lines(feed).filter(event_date_filter(dates))
            ),
            rows=lambda feed, dates: parse_rows(
                lines(feed).filter(event_date_filter(dates)), feed
            ),
        )

    def faults(
        self, feeds: Sequence[Feed], dates: Sequence[date]
    ) -> list[DayLoadError]:
        """Return errors for dates with a missing feed, incompatible header or unrecognized file."""
        files = union_all(
            validate_headers(self.headers(feed, dates), feed) for feed in feeds
        )
        header_error = when(~col("compatible"), concat_ws(": ", "file_name", "verdict"))
        daily = files.groupBy("event_date", "feed").agg(
            count(header_error).alias("refused"), F.min(header_error).alias("example")
        )
        summaries = {(row.event_date, row.feed): row for row in daily.collect()}
        errors = []
        for day in dates:
            for feed in feeds:
                summary = summaries.get((day, feed.name))
                if summary is None:
                    errors.append(
                        DayLoadError(day, feed.name, MISSING_FEED, "no files")
                    )
                elif summary.refused:
                    detail = f"{summary.refused} refused, such as {summary.example}"
                    errors.append(DayLoadError(day, feed.name, SCHEMA_MISMATCH, detail))
            if unread := self.unread_files(day):
                errors.append(
                    DayLoadError(
                        day, None, UNREAD_FILE, f"{len(unread)}, such as {unread[0]}"
                    )
                )
        return errors
