"""Top-k search queries over sliding event-time windows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, window

from playledger.functions.times import shift_dates
from playledger.operators.frames import lookup, semi_join
from playledger.operators.products import with_normalized_query
from playledger.operators.ranking import top_k
from playledger.schemas import DATE, LONG, SEARCH, TEXT, TIMESTAMP, Feed, schema_of
from playledger.session import materialize
from playledger.sources.keyed import KeyedTable, build_changeset
from playledger.streaming.distinct_log import DeduplicatedLog
from playledger.streaming.job import StreamJob

WINDOW, SLIDE = "24 hours", "6 hours"

_SEARCHES_SCHEMA = schema_of(search_id=TEXT, search_ts=TIMESTAMP, query=TEXT)
_COUNTS_SCHEMA = schema_of(window_start=TIMESTAMP, query=TEXT, searches=LONG, day=DATE)
_KEY_COLUMNS = ["day", "window_start", "query"]


class TrendingQueriesSink(StreamJob):
    """Deduplicates subscriber searches and increments the stored query counts for each window."""

    feeds = (SEARCH,)

    def __init__(
        self, spark: SparkSession, base_dir: str, subscribers: DataFrame, k: int = 5
    ) -> None:
        super().__init__(spark, base_dir)
        self.subscribers = subscribers
        self.k = k
        self.searches = DeduplicatedLog(
            spark, f"{base_dir}/searches", _SEARCHES_SCHEMA, "search_ts"
        )
        self.counts = KeyedTable(
            spark,
            f"{base_dir}/window_counts",
            _COUNTS_SCHEMA,
            _KEY_COLUMNS,
            by_day="day",
        )

    def prepare(self, streams: Mapping[Feed, DataFrame]) -> DataFrame:
        subscriber_searches = lookup(
            streams[SEARCH], self.subscribers, "customer_id", "left_semi"
        )
        return (
            with_normalized_query(subscriber_searches)
            .select(*_SEARCHES_SCHEMA.names)
            .dropna()
            .filter("query <> ''")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        dates = self.searches.admit(batch, batch_id)
        new_searches = self.searches.read(dates).filter(col("batch") == batch_id)
        window_start = window("search_ts", WINDOW, SLIDE)["start"]
        increments = new_searches.select(
            window_start.alias("window_start"), "query"
        ).selectExpr("*", "1L AS searches", "DATE(window_start) AS day")
        candidate_counts = self.counts.read_for_update(shift_dates(dates, -1, 0))
        existing_counts = materialize(
            semi_join(candidate_counts, increments, _KEY_COLUMNS)
        )
        updated_counts = (
            existing_counts.unionByName(increments)
            .groupBy(*_KEY_COLUMNS)
            .agg(F.sum("searches").alias("searches"))
        )
        self.counts.change(
            build_changeset(updated_counts, existing_counts), str(batch_id)
        )

    def result(self) -> DataFrame:
        top_queries = top_k(
            self.counts.read(), self.k, [desc("searches"), "query"], ["window_start"]
        )
        return top_queries.select("window_start", "position", "query", "searches")
