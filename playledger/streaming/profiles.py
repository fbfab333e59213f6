"""Per-customer engagement profiles, updated incrementally from the watch and search feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from playledger.functions.measures import (
    EXACT_TOTAL_TYPE,
    engagement_segment,
    exact_minutes,
    coalesce_zero,
    round_half_up,
)
from playledger.operators.frames import lookup, union_all
from playledger.operators.validation import Masters, accepted
from playledger.schemas import (
    FEEDS,
    LONG,
    SEARCH,
    TEXT,
    TIMESTAMP,
    WATCH,
    Feed,
    schema_of,
)
from playledger.session import materialize, run_concurrently
from playledger.sources.keyed import KeyedTable
from playledger.streaming.job import StreamJob
from playledger.streaming.silver import (
    SilverChanges,
    upsert_latest_versions,
    get_silver_table,
)

_TOTALS_SCHEMA = schema_of(
    view_events=LONG, minutes=EXACT_TOTAL_TYPE, searches=LONG, search_clicks=LONG
)
_LAST_SEEN_COLUMNS = {WATCH: "last_watch_at", SEARCH: "last_search_at"}
_SCHEMA = schema_of(
    _TOTALS_SCHEMA,
    customer_id=TEXT,
    **dict.fromkeys(_LAST_SEEN_COLUMNS.values(), TIMESTAMP),
)


class LiveProfiles(StreamJob):
    """Updates each customer's totals from the event versions that a batch inserts and retracts."""

    feeds = FEEDS

    def __init__(self, spark: SparkSession, base_dir: str, masters: Masters) -> None:
        super().__init__(spark, base_dir)
        self.masters = masters
        self.silver = {feed: get_silver_table(spark, base_dir, feed) for feed in FEEDS}
        self.profiles = KeyedTable(
            spark, f"{base_dir}/profiles", _SCHEMA, ["customer_id"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def upsert_feed(feed: Feed) -> SilverChanges:
            feed_events = batch.filter(col("feed") == feed.name)
            return upsert_latest_versions(
                self.silver[feed], feed, feed_events, self.masters, str(batch_id)
            )

        if not self.profiles.has_applied(str(batch_id)):
            revisions = run_concurrently(self.spark, upsert_feed, FEEDS)
            self.profiles.upsert(self._changed_profiles(revisions), str(batch_id))

    def result(self) -> DataFrame:
        watch_minutes = round_half_up(col("minutes"), 2)
        active_profiles = self.profiles.read().filter("view_events + searches > 0")
        return active_profiles.select(
            "customer_id",
            "view_events",
            watch_minutes.alias("watch_minutes"),
            "last_watch_at",
            "searches",
            "search_clicks",
            "last_search_at",
            engagement_segment(watch_minutes).alias("engagement_segment"),
        )

    def _changed_profiles(self, revisions: list[SilverChanges]) -> DataFrame:
        change_predicates = [f"{name} <> 0" for name in _TOTALS_SCHEMA.names]
        change_predicates += [
            f"{name}_before IS DISTINCT FROM {name}_after"
            for name in _LAST_SEEN_COLUMNS.values()
        ]
        deltas = _aggregate_by_customer(union_all(map(_build_event_deltas, revisions)))
        changes = materialize(deltas.filter(" OR ".join(change_predicates)))
        existing = self.profiles.read_for_update().join(
            changes, "customer_id", "left_semi"
        )
        profiles = materialize(_aggregate_by_customer(union_all([existing, changes])))
        for revision in revisions:
            profiles = _with_last_event_time(profiles, revision)
        return profiles


def _build_event_deltas(revision: SilverChanges) -> DataFrame:
    """Return one delta row per accepted version: negative if retracted, positive if inserted."""
    feed = revision.feed
    if feed == WATCH:
        metrics = {"view_events": lit(1), "minutes": exact_minutes()}
    else:
        metrics = {"searches": lit(1), "search_clicks": col("clicked").cast("int")}
    return union_all(
        accepted(revision.change.filter(predicate)).select(
            "customer_id",
            col(feed.time_column).alias(f"{_LAST_SEEN_COLUMNS[feed]}_{suffix}"),
            *[(metric * sign).alias(name) for name, metric in metrics.items()],
        )
        for suffix, predicate, sign in (
            ("before", "retired", -1),
            ("after", "NOT retired", 1),
        )
    )


def _aggregate_by_customer(df: DataFrame) -> DataFrame:
    timestamp_columns = [
        field.name for field in df.schema if field.dataType == TIMESTAMP
    ]
    return df.groupBy("customer_id").agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in _TOTALS_SCHEMA.names],
        *[F.max(name).alias(name) for name in timestamp_columns],
    )


def _with_last_event_time(profiles: DataFrame, revision: SilverChanges) -> DataFrame:
    """Update a feed's last-seen timestamp.

    Silver is read only for customers whose latest event was retracted.
    """
    feed = revision.feed
    last_seen = _LAST_SEEN_COLUMNS[feed]
    needs_recompute = expr(
        f"{last_seen}_before = {last_seen} AND ({last_seen}_after < {last_seen}) IS NOT FALSE"
    )
    stale_customers = profiles.filter(needs_recompute).select("customer_id")
    if not stale_customers.isEmpty():
        events = accepted(revision.table.read_for_update())
        history = lookup(
            events, materialize(stale_customers), "customer_id", "left_semi"
        )
        latest_times = history.groupBy("customer_id").agg(
            F.max(feed.time_column).alias("found")
        )
        corrected_time = when(needs_recompute, col("found")).otherwise(col(last_seen))
        profiles = profiles.join(latest_times, "customer_id", "left").withColumn(
            last_seen, corrected_time
        )
    return profiles.withColumn(
        last_seen, greatest(last_seen, f"{last_seen}_after")
    ).drop("found")
