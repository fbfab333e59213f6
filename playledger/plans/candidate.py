"""Build the next release in the standby slots from the previous release and a run's dates.

Only events for those dates are read. Daily products are partitioned by date. The monthly product
is re-aggregated for the affected months from stored per-date partial aggregates. The snapshot is
built from running per-customer aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, isnull, lit

from playledger.operators.frames import is_broadcastable, union_all
from playledger.operators.products import (
    CUSTOMER_SNAPSHOT,
    Product,
    ProductInputs,
    monthly_search_trends,
)
from playledger.operators.snapshot import (
    update_aggregates,
    recompute_changed_aggregates,
    build_snapshot_from_aggregates,
    aggregate_activity,
    build_activity_records,
)
from playledger.operators.validation import Masters
from playledger.plans.runs import LOAD_MODES, RunMode, Release, Run
from playledger.plans.store import MONTH_SHARES, TALLIES, TRACES, Store, export_name
from playledger.schemas import FEEDS, MASTERS
from playledger.session import interim_scope, run_concurrently
from playledger.sources.slots import UNPARTITIONED_PART, Parts

_SIZE_METRICS = ("row_count", "events", "rows_with_events")
# Aggregating one date incrementally shuffles about as much as recomputing this many dates.
_INCREMENTAL_COST_FACTOR = 4


class ReleaseCandidate:
    """A run's staged release, not yet visible to readers."""

    def __init__(self, store: Store, run: Run, masters: Masters, live: Release) -> None:
        self.store = store
        self.run = run
        self._live = live
        # State carried over for the dates and feeds outside this run.
        self._base = Release() if run.mode is RunMode.FULL_RELOAD else live
        self._tables: dict[str, Parts] = dict(self._base.tables)
        self._days = set(map(str, run.dates))
        events = run_concurrently(
            store.spark, lambda feed: store.silver(feed).accepted(run.dates), FEEDS
        )
        self._inputs = ProductInputs(*events, *masters)
        self._traces = build_activity_records(*events)

    def build(self) -> None:
        """Stage the run's changes to each product and a copy of the master tables."""
        product_tasks = [
            partial(self._build, product) for product in self.store.products
        ]
        master_tables = zip(MASTERS, (self._inputs.subscribers, self._inputs.titles))
        master_tasks = [
            partial(self._stage, master.name, rows) for master, rows in master_tables
        ]
        with interim_scope():
            run_concurrently(self.store.spark, call, product_tasks + master_tasks)

    def measure(self) -> dict[str, dict[str, int]]:
        """Compute size metrics for the staged partitions as stored; return totals per product."""

        def select_event_counts(product: Product) -> DataFrame:
            part = coalesce(
                expr(product.period or "NULL").cast("string"), lit(UNPARTITIONED_PART)
            )
            columns = lit(product.name), part, product.event_count
            return (
                self._staged(product.name).select(*columns).toDF("product", "part", "n")
            )

        grouped = union_all(map(select_event_counts, self.store.products)).groupBy(
            "product", "part"
        )
        metrics = grouped.agg(count("*"), F.sum("n"), count_if(col("n") > 0))
        for name, part, *values in metrics.collect():
            updated_part = replace(
                self._tables[name][part], sizes=dict(zip(_SIZE_METRICS, values))
            )
            self._tables[name] = {**self._tables[name], part: updated_part}
        return {
            product.name: {
                metric: sum(
                    part.sizes[metric] for part in self._tables[product.name].values()
                )
                for metric in _SIZE_METRICS
            }
            for product in self.store.products
        }

    def export(self, product: Product) -> None:
        """Stage CSV files for the product partitions whose exports are missing or stale."""
        name = export_name(product)
        parts = self._tables[product.name]
        live = self._live.parts(name)
        up_to_date = {
            key: live[key]
            for key in parts
            if key in live and live[key].run >= parts[key].run
        }
        pending = {key: part for key, part in parts.items() if key not in up_to_date}
        rows = self.store.gold(product.name).read(pending)
        self.store.before_write(name)
        staged = self.store.export(product).stage(rows, pending, live, self.run.number)
        self._tables[name] = up_to_date | staged

    def release(self) -> Release:
        """Return the release metadata describing the store once this run is published."""
        run, base = self.run, self._base
        loads_all_feeds = run.mode in LOAD_MODES and set(run.feeds) == set(
            self.store.feeds
        )
        done_dates = base.done_dates.union(run.dates if loads_all_feeds else ())
        return Release(run.number, self._tables, done_dates)

    def _build(self, product: Product) -> None:
        is_affected = any(feed.name in self.run.feeds for feed in product.feeds)
        if product.name in self._tables and not is_affected:
            return
        if product == CUSTOMER_SNAPSHOT:
            run_concurrently(
                self.store.spark, call, [self._stage_tallies, self._stage_traces]
            )
            aggregates = self._read(TALLIES, self._tables[TALLIES])
            self._stage(
                product.name,
                build_snapshot_from_aggregates(self._inputs.subscribers, aggregates),
            )
        elif product.daily:
            self._stage(product.name, product.build(self._inputs), self._days)
        else:
            self._stage_months(product)

    def _stage_traces(self) -> None:
        """Stage activity records. Silver is date-partitioned, so shuffle only to merge small files."""
        self._stage(
            TRACES, self._traces, self._days, rebalance=is_broadcastable(self._traces)
        )

    def _stage_tallies(self) -> None:
        self._stage(TALLIES, self._next_tallies())

    def _next_tallies(self) -> DataFrame:
        """Aggregate new dates incrementally, or recompute the customers affected by replaced dates.

        Falls back to a full recompute when that is cheaper: most dates are replaced, the affected
        customers are too many to broadcast, or a large new range is a sizable share of all dates.
        """
        new_activity = self._traces
        base_aggregates = self._read(TALLIES, self._base.parts(TALLIES))
        replaced = self._replaced(TRACES)
        retained = _exclude_parts(self._base.parts(TRACES), self._days)
        retained_activity = self._read(TRACES, retained)
        if not replaced:
            if is_broadcastable(new_activity) or _INCREMENTAL_COST_FACTOR * len(
                self._days
            ) <= len(self._days) + len(retained):
                return update_aggregates(
                    base_aggregates, retained_activity, new_activity
                )
        elif len(replaced) <= len(retained):
            changed_customers, recomputed = recompute_changed_aggregates(
                retained_activity, self._read(TRACES, replaced), new_activity
            )
            if is_broadcastable(changed_customers):
                return union_all(
                    [
                        base_aggregates.join(
                            changed_customers, "customer_id", "left_anti"
                        ),
                        recomputed,
                    ]
                )
        return aggregate_activity(union_all([retained_activity, new_activity]))

    def _stage_months(self, product: Product) -> None:
        partial_aggregates = monthly_search_trends(
            self._inputs.searches, per=["event_date"]
        )
        self._stage(MONTH_SHARES, partial_aggregates, self._days)
        replaced = self._read(MONTH_SHARES, self._replaced(MONTH_SHARES))
        changed = self._staged(MONTH_SHARES).union(replaced)
        month = coalesce("month", lit(UNPARTITIONED_PART))
        months = [row[0] for row in changed.select(month).distinct().collect()]
        partial_aggregates = self._read(
            MONTH_SHARES, self._tables[MONTH_SHARES]
        ).filter(
            col("month").isin(months)
            | (isnull("month") & lit(UNPARTITIONED_PART in months))
        )
        self._stage(product.name, product.add_up(partial_aggregates), months)

    def _stage(
        self,
        name: str,
        rows: DataFrame,
        parts: Iterable[str] = (UNPARTITIONED_PART,),
        rebalance: bool = True,
    ) -> None:
        self.store.before_write(f"gold/{name}")
        table = replace(self.store.gold(name), rebalance=rebalance)
        staged = table.stage(rows, parts, self._live.parts(name), self.run.number)
        self._tables[name] = _exclude_parts(self._base.parts(name), parts) | staged

    def _staged(self, name: str) -> DataFrame:
        parts = self._tables[name].items()
        return self._read(
            name, {key: part for key, part in parts if part.run == self.run.number}
        )

    def _replaced(self, name: str) -> Parts:
        return {
            day: part
            for day, part in self._base.parts(name).items()
            if day in self._days
        }

    def _read(self, name: str, parts: Parts) -> DataFrame:
        return self.store.gold(name).read(parts)


def _exclude_parts(parts: Parts, excluded_keys: Iterable[str]) -> dict:
    return {key: parts[key] for key in sorted(parts.keys() - excluded_keys)}
