"""Entry points that run each streaming job on the logs in a directory of source tables.

Each job replays the logs in several batches, restarts from its checkpoint for each batch, and
returns its final table. It runs in a new directory under the session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.operators.products import CONTENT_KPIS, SEARCH_TRENDS
from playledger.schemas import WATCH
from playledger.session import new_temp_path
from playledger.sources.tables import SourceTables
from playledger.streaming.click_to_play import ClickToPlay
from playledger.streaming.job import StreamJob
from playledger.streaming.monitor import QualityMonitor
from playledger.streaming.profiles import LiveProfiles
from playledger.streaming.silver import DailyProductSink, SilverUpsertSink
from playledger.streaming.sittings import SessionMergeSink
from playledger.streaming.trending import TrendingQueriesSink


def stream_watch_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the watch stream and return each play's latest version with its rejection reason."""
    tables = SourceTables(spark, data_dir)
    return _replay_events(
        tables, SilverUpsertSink(spark, _folder(spark), tables.masters, WATCH)
    )


def stream_content_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily content KPIs incrementally, retracting superseded event versions."""
    tables = SourceTables(spark, data_dir)
    return _replay_events(
        tables, DailyProductSink(spark, _folder(spark), tables.masters, CONTENT_KPIS)
    )


def stream_search_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily search trends incrementally, including late-arriving clicks."""
    tables = SourceTables(spark, data_dir)
    return _replay_events(
        tables, DailyProductSink(spark, _folder(spark), tables.masters, SEARCH_TRENDS)
    )


def stream_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active customer's totals and engagement segment from both streams."""
    tables = SourceTables(spark, data_dir)
    return _replay_events(tables, LiveProfiles(spark, _folder(spark), tables.masters))


def stream_trending_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five queries per 24-hour window, sliding every 6 hours."""
    tables = SourceTables(spark, data_dir)
    return _replay_events(
        tables, TrendingQueriesSink(spark, _folder(spark), tables.subscribers)
    )


def stream_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's plays, splitting on inactivity gaps longer than three hours."""
    tables = SourceTables(spark, data_dir)
    return _replay_events(
        tables, SessionMergeSink(spark, _folder(spark), tables.subscribers)
    )


def stream_click_to_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each search click to the same customer's plays of that title in the next 30 minutes."""
    return _replay_events(
        SourceTables(spark, data_dir), ClickToPlay(spark, _folder(spark))
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected and late watch rows per ingestion hour, alerting if over 20% are rejected."""
    tables = SourceTables(spark, data_dir)
    return _replay_events(tables, QualityMonitor(spark, _folder(spark), tables.masters))


def _folder(spark: SparkSession) -> str:
    return new_temp_path(spark, "stream")


def _replay_events(tables: SourceTables, job: StreamJob) -> DataFrame:
    return job.replay(tables.events, inbox=f"{job.folder}/inbox")
