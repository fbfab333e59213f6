"""Reading physical plans."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

# Operators that compare all rows with all others, or call Python once per row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan; once `rows` have been fetched, the one that was really run."""
    plans = rows._jdf.queryExecution().executedPlan().toString()
    return plans.partition("== Initial Plan ==")[0]


def assert_scalable(rows: DataFrame) -> None:
    """Require a plan without operators that can't work on large tables."""
    plan = get_physical_plan(rows)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@contextmanager
def only_scalable_writes() -> Iterator[None]:
    """Hold every frame that gets written, in any thread, to `assert_scalable`."""
    create = DataFrameWriter.__init__

    def check_and_create(writer: DataFrameWriter, rows: DataFrame) -> None:
        assert_scalable(rows)
        create(writer, rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", check_and_create)
        yield
