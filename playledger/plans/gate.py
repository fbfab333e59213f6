"""Data quality checks that a run must pass before it is published."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from playledger.plans.runs import Report

# Each rule names the expected total and the two counts that must sum to it.
_RECONCILIATION_RULES = {
    "raw": ("raw", ("deduplicated", "duplicates")),
    "classification": ("deduplicated", ("accepted", "quarantined")),
}


class QualityGateError(RuntimeError):
    """A run failed the quality gate. Its `report` is stored; readers still see the last release."""

    def __init__(self, report: Report) -> None:
        failed_checks = [
            check["check_name"] for check in report["checks"] if not check["passed"]
        ]
        causes = failed_checks or [
            "{cause} ({feed}, {event_date})".format(**f) for f in report["faults"]
        ]
        super().__init__(
            f"run {report['number']} was not published: {', '.join(causes)}"
        )
        self.report = report


@dataclass(frozen=True)
class CheckResult:
    """The result of a single data quality check."""

    check_name: str
    expected: int | None
    actual: int
    passed: bool


def reconciliation_checks(
    feeds: Iterable[str], ledger: Sequence[Mapping[str, Any]]
) -> list[CheckResult]:
    """Reconcile row counts per feed. Every date must match, so errors can't cancel out."""
    checks = []
    for feed in feeds:
        entries = [entry for entry in ledger if entry["feed"] == feed]
        for name, (total, components) in _RECONCILIATION_RULES.items():
            expected = [entry[total] for entry in entries]
            actual = [
                sum(entry[component] for component in components) for entry in entries
            ]
            check_name = f"{feed}_{name}_reconciles"
            checks.append(
                CheckResult(check_name, sum(expected), sum(actual), expected == actual)
            )
    return checks


def nonempty_checks(sizes: Mapping[str, Mapping[str, int]]) -> list[CheckResult]:
    """Check that every product has at least one row."""
    return [
        CheckResult(f"{name}_nonempty", None, size["row_count"], size["row_count"] > 0)
        for name, size in sizes.items()
    ]
