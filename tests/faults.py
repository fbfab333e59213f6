"""Stopping jobs between any two of their writes, and taking finished work away from them."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from functools import wraps
from typing import TypeVar

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from playledger.sources.parquet import ParquetTable

Result = TypeVar("Result")


class PowerCut(Exception):
    """Stands for the loss of the whole application."""


def run_with_crashes_after_writes(job: Callable[[], Result]) -> Result:
    """Run `job` again and again, stopping it once after its first write to each table."""
    written = set()

    def stopping(write):
        @wraps(write)
        def write_then_stop(table, *arguments, **options):
            write(table, *arguments, **options)
            if table.path not in written and ".staging" not in table.path:
                written.add(table.path)
                raise PowerCut(table.path)

        return write_then_stop

    with pytest.MonkeyPatch.context() as patch:
        for name in ("overwrite", "append", "replace", "rewrite"):
            patch.setattr(ParquetTable, name, stopping(getattr(ParquetTable, name)))
        while True:
            try:
                result = job()
            except (PowerCut, StreamingQueryException) as stop:
                assert isinstance(stop, PowerCut) or PowerCut.__name__ in str(stop)
            else:
                assert written
                return result


def run_with_shuffle_loss(spark: SparkSession, job: Callable[[], Result]) -> Result:
    """Run `job`, and report the machine as lost whenever a Spark job starts on earlier output.

    Spark then computes that output again, as it does on a cluster after losing an executor.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    struck = {}
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(job)
        while wait([running], timeout=0.005).not_done:
            for number in set(tracker.getActiveJobsIds()) - struck.keys():
                struck[number] = list(tracker.getJobInfo(number).stageIds)
                if len(struck[number]) > 1:
                    context.dagScheduler().workerRemoved(
                        "worker", host, "lost for the test"
                    )
    result = running.result()
    stages = [
        tracker.getStageInfo(stage) for found in struck.values() for stage in found
    ]
    assert any(stage and stage.currentAttemptId for stage in stages)
    return result
