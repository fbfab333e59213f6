"""Registry of streaming jobs by name."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from playledger.operators.products import CONTENT_KPIS, SEARCH_TRENDS
from playledger.operators.validation import Masters
from playledger.schemas import SEARCH, WATCH
from playledger.streaming.click_to_play import ClickToPlay
from playledger.streaming.job import StreamJob
from playledger.streaming.monitor import QualityMonitor
from playledger.streaming.profiles import LiveProfiles
from playledger.streaming.silver import DailyProductSink, SilverUpsertSink
from playledger.streaming.sittings import SessionMergeSink
from playledger.streaming.trending import TrendingQueriesSink

# Each factory takes a Spark session, the job's directory and the master tables.
STREAM_JOBS: dict[str, Callable[[SparkSession, str, Masters], StreamJob]] = {
    "watch_silver": partial(SilverUpsertSink, feed=WATCH),
    "search_silver": partial(SilverUpsertSink, feed=SEARCH),
    "content_kpis": partial(DailyProductSink, product=CONTENT_KPIS),
    "search_trends": partial(DailyProductSink, product=SEARCH_TRENDS),
    "customer_profile": LiveProfiles,
    "trending_queries": lambda spark, folder, masters: TrendingQueriesSink(
        spark, folder, masters.subscribers
    ),
    "viewing_sessions": lambda spark, folder, masters: SessionMergeSink(
        spark, folder, masters.subscribers
    ),
    "click_to_play": lambda spark, folder, masters: ClickToPlay(spark, folder),
    "quality_monitor": QualityMonitor,
}
