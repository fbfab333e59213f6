"""Join search clicks to subsequent plays, regardless of which side arrives first."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playledger.functions.times import seconds_between, shift_dates
from playledger.operators.frames import union_feeds
from playledger.operators.sequences import join_following_events
from playledger.reports.search import CLICK_TO_PLAY
from playledger.schemas import (
    DOUBLE,
    FEEDS,
    LONG,
    SEARCH,
    TEXT,
    TIMESTAMP,
    WATCH,
    Feed,
    schema_of,
)
from playledger.sources.parquet import ParquetTable
from playledger.streaming.distinct_log import DeduplicatedLog
from playledger.streaming.job import StreamJob

_JOIN_KEYS = ["customer_id", "content_id"]
_ACTION_SCHEMA = schema_of(
    feed=TEXT, id=TEXT, customer_id=TEXT, content_id=TEXT, time=TIMESTAMP
)
_MATCH_SCHEMA = schema_of(
    search_id=TEXT,
    event_id=TEXT,
    customer_id=TEXT,
    content_id=TEXT,
    search_ts=TIMESTAMP,
    event_ts=TIMESTAMP,
    seconds_to_play=DOUBLE,
    batch=LONG,
)


class ClickToPlay(StreamJob):
    """Writes each click-to-play match once, in the micro-batch where its second side arrives."""

    feeds = FEEDS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.actions = DeduplicatedLog(
            spark, f"{folder}/actions", _ACTION_SCHEMA, "time"
        )
        self.matches = ParquetTable(
            spark, f"{folder}/matches", _MATCH_SCHEMA, ["batch"]
        )

    def prepare(self, streams: Mapping[Feed, DataFrame]) -> DataFrame:
        inputs = {WATCH: streams[WATCH], SEARCH: streams[SEARCH].filter("clicked")}

        def select_actions(feed: Feed) -> DataFrame:
            columns = (
                feed.id_column,
                "customer_id",
                feed.title_column,
                feed.time_column,
            )
            return inputs[feed].select(*columns).toDF("id", *_JOIN_KEYS, "time")

        return union_feeds(select_actions).dropna()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = self.actions.admit(batch, batch_id)
        candidates = self.actions.read(shift_dates(days, -1, 0, 1))
        new = candidates.filter(col("batch") == batch_id)
        old = candidates.filter(col("batch") < batch_id)
        matches = _matches(clicks=new, plays=candidates).unionByName(
            _matches(clicks=old, plays=new)
        )
        self.matches.replace(matches.withColumn("batch", lit(batch_id)))

    def result(self) -> DataFrame:
        return self.matches.read().drop("batch")


def _matches(clicks: DataFrame, plays: DataFrame) -> DataFrame:
    def select_feed(actions: DataFrame, feed: Feed) -> DataFrame:
        feed_actions = actions.filter(col("feed") == feed.name)
        return feed_actions.selectExpr(
            *_JOIN_KEYS, f"id AS {feed.id_column}", f"time AS {feed.time_column}"
        )

    pairs = join_following_events(
        select_feed(clicks, SEARCH),
        select_feed(plays, WATCH),
        _JOIN_KEYS,
        "search_ts",
        "event_ts",
        CLICK_TO_PLAY,
    )
    seconds_to_play = seconds_between(col("search_ts"), col("event_ts"))
    return pairs.withColumn("seconds_to_play", seconds_to_play.cast("double"))
