"""Catch up on missed daily loads after downtime."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable
from datetime import date, timedelta

from playledger.plans.loading import Loader
from playledger.plans.runs import Report, UnfinishedRunError

log = logging.getLogger(__name__)


def catch_up(
    loader: Loader,
    scheduled_dates: Iterable[date],
    retries: int = 2,
    pause: timedelta = timedelta(minutes=5),
) -> list[Report]:
    """Load the `scheduled_dates` not covered by a released run, oldest first, one run per date.

    A date that still fails after its retries aborts the catch-up, so releases never skip a day.
    """
    release = loader.store.runs.last_release()
    loader.store.announce(release)
    pending_dates = sorted(set(scheduled_dates) - release.done_dates)
    return [_load_with_retries(loader, day, retries, pause) for day in pending_dates]


def _load_with_retries(
    loader: Loader, day: date, retries: int, pause: timedelta
) -> Report:
    for attempt in range(1, retries + 1):
        try:
            return loader.load_range(day)
        except UnfinishedRunError:
            raise
        except Exception:
            log.exception("attempt %d to load %s failed", attempt, day)
            time.sleep(pause.total_seconds())
    return loader.load_range(day)
