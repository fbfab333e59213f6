"""The final step of every run: stage the products, run the quality gate, export and release."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from operator import call
from typing import Any

from pyspark.sql import DataFrame

from playledger.operators.frames import union_feeds
from playledger.operators.in_place import flag_possible_duplicates
from playledger.operators.reconciliation import COUNT_COLUMNS, reconcile
from playledger.operators.validation import Masters
from playledger.operators.versions import latest_versions
from playledger.plans.candidate import ReleaseCandidate
from playledger.plans.gate import (
    QualityGateError,
    nonempty_checks,
    reconciliation_checks,
)
from playledger.plans.raw_logs import DayLoadError
from playledger.plans.runs import FAIL, RunMode, Report, Run
from playledger.plans.store import Store
from playledger.schemas import Feed
from playledger.session import interim_scope, short_scans, run_concurrently


@dataclass(frozen=True)
class RunOptions:
    """Options for a run.

    Attributes:
        strict: whether to also quarantine events with a null in a required field, in this run and
            all later ones. None keeps the store's current setting.
        skip_faulty_days: skip dates with a missing feed or rejected file instead of failing.
        require_rows: fail the quality gate if a product is empty.
        export: refresh the CSV exports.
    """

    strict: bool | None = None
    skip_faulty_days: bool = False
    require_rows: bool = True
    export: bool = True


DEFAULT_OPTIONS = RunOptions()


def publish(
    store: Store,
    run: Run,
    masters: Masters,
    options: RunOptions = DEFAULT_OPTIONS,
    kept: Mapping[str, DataFrame] | None = None,
    skipped: Sequence[DayLoadError] = (),
) -> Report:
    """Release the silver rows that `run` wrote, and return its report.

    `kept` maps feed names to their deduplicated rows, if the run performed deduplication.

    Raises:
        QualityGateError: a check failed. The report is stored; products and exports are unchanged.
    """
    live_release = store.runs.last_release()
    # If the last run stopped right after its release, the manifests still point readers to the
    # slots this run is about to overwrite.
    store.announce(live_release)
    filtered_masters = masters._replace(
        subscribers=store.without_erased(masters.subscribers)
    )
    candidate = ReleaseCandidate(store, run, filtered_masters, live_release)
    jobs = [candidate.build, partial(_reconcile_run, store, run, kept or {})]
    with interim_scope(), short_scans(store.spark):
        _, ledger = run_concurrently(store.spark, call, jobs)
    product_counts = candidate.measure()

    checks = reconciliation_checks(run.feeds, ledger)
    if options.require_rows:
        checks += nonempty_checks(product_counts)
    report_fields = {
        "checks": [asdict(check) for check in checks],
        "faults": [asdict(error) for error in skipped],
        "products": product_counts,
        "ledger": ledger,
    }
    if not all(check.passed for check in checks):
        raise QualityGateError(store.runs.finish(run, FAIL, **report_fields))

    if options.export:
        run_concurrently(store.spark, candidate.export, store.products)
    release = candidate.release()
    report = store.runs.release(run, release, **report_fields)
    store.announce(release)
    if run.mode in (RunMode.FULL_RELOAD, RunMode.ERASURE):
        store.forget_all_but(release)
    return report


def _reconcile_run(
    store: Store, run: Run, kept: Mapping[str, DataFrame]
) -> list[dict[str, Any]]:
    """Reconcile the stored bronze and silver rows; return one entry per feed and date of `run`."""

    def reconcile_feed(feed: Feed) -> DataFrame:
        raw = store.bronze(feed).read({"event_date": run.dates})
        latest = kept.get(feed.name)
        if latest is None:
            latest = latest_versions(flag_possible_duplicates(raw, feed.key), feed)
        return reconcile(raw, latest, store.silver(feed).read(run.dates), feed)

    rows = union_feeds(
        reconcile_feed, [store.feeds[name] for name in run.feeds]
    ).collect()
    entries = {(row.feed, row.event_date): row.asDict() for row in rows}
    empty_entry = {**dict.fromkeys(COUNT_COLUMNS, 0), "reconciles": True}
    return [
        entries.get((feed, day), {"feed": feed, "event_date": day, **empty_entry})
        for feed in run.feeds
        for day in run.dates
    ]
