"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from playledger.sources.files import file_system, hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Backfills and streams rerun the same plans, and the default codegen cache is too small.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM round trips for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Compresses Parquet event files much better than Spark's default codec.
TABLE_CODEC = "zstd"

_SCAN_SETTING = "spark.sql.files.maxPartitionBytes"
_SCAN_BYTES = 32 << 20

_interim_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "interim_tables"
)
_interim_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. Master, memory and parallelism come from spark-submit."""
    builder = SparkSession.builder.appName("playledger")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for local mode."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(cores),
            # Listing local directories on the driver is cheaper than a parallel listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            # File-open overhead dominates on small data, so spread the work across all cores.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
            **(settings or {}),
        }
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory, which is shared by all executors and survives executor loss."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _single_machine_folder()


@cache
def _single_machine_folder() -> str:
    return tempfile.mkdtemp(prefix="playledger-")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, codec: str | None = None) -> DataFrame:
    """Write `frame` to an interim Parquet table in the scratch directory and read it back.

    The result survives executor loss and gives Spark accurate size statistics for join planning.
    """
    spark = frame.sparkSession
    path = new_temp_path(spark, "interim")
    _interim_tables.get([]).append((spark, path))
    frame.write.parquet(path, compression=codec)
    materialized = spark.read.schema(frame.schema).parquet(path)
    _interim_paths[materialized] = path
    return materialized


def advance_checkpoint(state: DataFrame, next_state: DataFrame) -> DataFrame:
    """Materialize `next_state`, then delete the files for `state` if `materialize` wrote them."""
    checkpoint = materialize(next_state)
    spark = state.sparkSession
    if path := _interim_paths.pop(state, None):
        file_system(spark, path).delete(hadoop_path(spark, path), True)
    return checkpoint


@contextmanager
def interim_scope() -> Iterator[None]:
    """On exit, delete only the interim tables that `materialize` created within this scope."""
    created_tables: list[tuple[SparkSession, str]] = []
    token = _interim_tables.set(created_tables)
    try:
        yield
    finally:
        _interim_tables.reset(token)
        for spark, path in created_tables:
            file_system(spark, path).delete(hadoop_path(spark, path), True)


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input partition size so each task can sort by day without spilling.

    Events take about ten times as much space in memory as on disk.
    """
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if max_partition_bytes <= _SCAN_BYTES:
        yield
        return
    original_setting = spark.conf.get(_SCAN_SETTING)
    spark.conf.set(_SCAN_SETTING, _SCAN_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_SCAN_SETTING, original_setting)


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that stragglers don't leave the cluster idle.

    All jobs finish before this returns or raises, so a retry never races an in-flight write.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
