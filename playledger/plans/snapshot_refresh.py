"""Refresh the customer snapshot incrementally by date, writing only changed customers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from playledger.functions.times import event_date_filter
from playledger.operators.frames import union_all
from playledger.operators.periods import collect_distinct_dates
from playledger.operators.products import CUSTOMER_SNAPSHOT
from playledger.operators.snapshot import (
    AGGREGATE_SCHEMA,
    ACTIVITY_SCHEMA,
    find_changed_customers,
    merge_aggregates,
    compute_aggregate_deltas,
    recompute_changed_aggregates,
    build_snapshot_from_aggregates,
    build_activity_records,
)
from playledger.plans.runs import UnfinishedRunError
from playledger.schemas import SUBSCRIBERS
from playledger.session import materialize
from playledger.sources.files import Folder
from playledger.sources.keyed import KeyedTable, build_changeset
from playledger.sources.parquet import ParquetTable

_KEY = "customer_id"
_PROGRESS_FILE = "progress.json"


class HistoryChangedError(ValueError):
    """Events changed for an already processed date that was not listed as corrected."""


class IncrementalSnapshot:
    """The snapshot and its state: unrounded per-customer aggregates and daily activity records."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark, f"{folder}/snapshot", CUSTOMER_SNAPSHOT.schema, [_KEY]
        )
        self._tallies = KeyedTable(spark, f"{folder}/tallies", AGGREGATE_SCHEMA, [_KEY])
        self._traces = ParquetTable(
            spark, f"{folder}/traces", ACTIVITY_SCHEMA, ["event_date"]
        )
        self._folder = Folder(spark, folder)

    def advance(
        self,
        end_date: date,
        subscribers: DataFrame,
        views: DataFrame,
        searches: DataFrame,
        corrected: Sequence[date] = (),
    ) -> DataFrame:
        """Apply accepted events up to and including `end_date`, and any subscriber changes.

        Only dates since the last refresh are required. Events on the `corrected` dates replace
        those applied earlier. Returns the customers with events on new dates and their `new_views`.

        Raises:
            HistoryChangedError: events changed for a processed date that is not in `corrected`.
            UnfinishedRunError: a different refresh was interrupted and must be retried first.
        """
        progress = self._folder.read_json(_PROGRESS_FILE) or {
            "number": 0,
            "done": None,
            "begun": None,
        }
        request = [str(day) for day in (end_date, *sorted(corrected))]
        if progress["begun"] not in (None, request):
            raise UnfinishedRunError(
                f"first repeat the refresh through {progress['begun'][0]}"
            )

        activity = materialize(
            build_activity_records(views, searches).filter(
                col("event_date") <= end_date
            )
        )
        dates = set(collect_distinct_dates(activity))
        new_dates = {day for day in dates if str(day) > (progress["done"] or "")}
        dates_to_write = new_dates.union(corrected)
        self._require_unchanged(activity, dates - dates_to_write)

        self._folder.put_json(_PROGRESS_FILE, progress | {"begun": request})
        batch_id = str(progress["number"])
        activity = activity.filter(event_date_filter(dates_to_write))
        if not self._tallies.has_applied(batch_id):
            self._tallies.change(
                self._tally_change(activity, dates_to_write, corrected), batch_id
            )
        self.table.change(self._snapshot_change(subscribers))
        # Write activity last: until the aggregates are stored, a retry needs the old records.
        self._traces.replace(activity, {"event_date": dates_to_write})
        watermark = max(str(end_date), progress["done"] or "")
        self._folder.put_json(
            _PROGRESS_FILE,
            {"number": int(batch_id) + 1, "done": watermark, "begun": None},
        )
        by_customer = activity.filter(event_date_filter(new_dates)).groupBy(_KEY)
        return by_customer.agg(count("content_id").alias("new_views"))

    def _require_unchanged(self, activity: DataFrame, dates: set[date]) -> None:
        applied = self._traces.read({"event_date": dates})
        if (
            dates
            and not find_changed_customers(
                applied, activity.filter(event_date_filter(dates))
            ).isEmpty()
        ):
            raise HistoryChangedError(
                f"events between {min(dates)} and {max(dates)} have changed"
            )

    def _tally_change(
        self, activity: DataFrame, dates: set[date], corrected: Sequence[date]
    ) -> DataFrame:
        history = self._traces.read().filter(~event_date_filter(dates))
        if corrected:
            replaced = self._traces.read({"event_date": corrected})
            changed_keys, aggregates = recompute_changed_aggregates(
                history, replaced, activity
            )
            return build_changeset(aggregates, changed_keys)
        current = self._tallies.read_for_update().join(
            activity.select(_KEY), _KEY, "left_semi"
        )
        aggregates = merge_aggregates(
            current, compute_aggregate_deltas(history, activity)
        )
        return build_changeset(aggregates, current.select(_KEY).distinct())

    def _snapshot_change(self, subscribers: DataFrame) -> DataFrame:
        """Build the changeset for changed aggregates and new, updated or deleted subscribers."""
        stored = self.table.read_for_update().to(SUBSCRIBERS.schema)
        changed_keys = self._tallies.last_change().select(_KEY)
        affected = union_all(
            [
                changed_keys,
                find_changed_customers(stored, subscribers.to(SUBSCRIBERS.schema)),
            ]
        )
        affected = materialize(affected.distinct())

        def filter_affected(df: DataFrame) -> DataFrame:
            return df.join(affected, _KEY, "left_semi")

        refreshed = build_snapshot_from_aggregates(
            filter_affected(subscribers), filter_affected(self._tallies.read())
        )
        return build_changeset(refreshed, filter_affected(stored).select(_KEY))
