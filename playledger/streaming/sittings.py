"""Sessionize each customer's plays by inactivity gap rather than by the player's session ID."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playledger.functions.times import interval
from playledger.operators.frames import lookup, union_all
from playledger.operators.sequences import merge_intervals
from playledger.schemas import DATE, LONG, TEXT, TIMESTAMP, WATCH, Feed, schema_of
from playledger.session import materialize
from playledger.sources.keyed import KeyedTable, build_changeset
from playledger.streaming.distinct_log import DeduplicatedLog
from playledger.streaming.job import StreamJob

SESSION_GAP = timedelta(hours=3)

_PLAYS_SCHEMA = schema_of(customer_id=TEXT, event_id=TEXT, event_ts=TIMESTAMP)
_SESSIONS_SCHEMA = schema_of(
    customer_id=TEXT,
    first_play_ts=TIMESTAMP,
    last_play_ts=TIMESTAMP,
    plays=LONG,
    last_day=DATE,
)


class SessionMergeSink(StreamJob):
    """Merges new plays into adjacent stored sessions. A late play may merge two sessions."""

    feeds = (WATCH,)

    def __init__(
        self, spark: SparkSession, base_dir: str, subscribers: DataFrame
    ) -> None:
        super().__init__(spark, base_dir)
        self.subscribers = subscribers
        self.plays = DeduplicatedLog(
            spark, f"{base_dir}/plays", _PLAYS_SCHEMA, "event_ts"
        )
        key_columns = ["last_day", "customer_id", "first_play_ts"]
        self.sittings = KeyedTable(
            spark,
            f"{base_dir}/sittings",
            _SESSIONS_SCHEMA,
            key_columns,
            by_day="last_day",
        )

    def prepare(self, streams: Mapping[Feed, DataFrame]) -> DataFrame:
        plays = streams[WATCH].select(*_PLAYS_SCHEMA.names).dropna()
        return lookup(plays, self.subscribers, "customer_id", "left_semi")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        dates = self.plays.admit(batch, batch_id)
        if not dates:
            return
        new_plays = self.plays.read(dates).filter(col("batch") == batch_id)
        merge_bounds = new_plays.groupBy("customer_id").agg(
            (F.min("event_ts") - interval(SESSION_GAP)).alias("earliest"),
            (F.max("event_ts") + interval(SESSION_GAP)).alias("latest"),
        )
        candidate_dates = [
            day for day in self.sittings.days() if (dates[0] - day).days <= 1
        ]
        candidate_sessions = self.sittings.read_for_update(candidate_dates)
        overlap_condition = "last_play_ts >= earliest AND first_play_ts <= latest"
        affected_sessions = materialize(
            lookup(
                candidate_sessions,
                merge_bounds,
                "customer_id",
                "left_semi",
                where=overlap_condition,
            )
        )

        single_play_sessions = new_plays.selectExpr(
            "customer_id",
            "event_ts AS first_play_ts",
            "event_ts AS last_play_ts",
            "1 AS plays",
        )
        intervals = union_all([affected_sessions, single_play_sessions])
        merged_sessions = merge_intervals(
            intervals,
            "customer_id",
            "first_play_ts",
            "last_play_ts",
            "plays",
            gap=SESSION_GAP,
        )
        updated_sessions = merged_sessions.withColumn(
            "last_day", col("last_play_ts").cast("date")
        )
        self.sittings.change(
            build_changeset(updated_sessions, affected_sessions), str(batch_id)
        )

    def result(self) -> DataFrame:
        return self.sittings.read().drop("last_day")
