"""Playback reports: sessions, concurrency, co-viewing, title transitions and linked accounts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    sequence,
    stack,
    struct,
    when,
)

from playledger.functions.measures import coalesce_zero, total_minutes
from playledger.functions.times import from_epoch, time_bucket
from playledger.operators.frames import lookup
from playledger.operators.graphs import page_rank, with_components
from playledger.operators.ranking import top_k
from playledger.operators.sequences import pair_consecutive_events
from playledger.operators.similarity import count_shared_viewers
from playledger.session import materialize

SESSION = ["customer_id", "session_id"]
MINUTES_PER_DAY = 24 * 60


def session_summary(views: DataFrame) -> DataFrame:
    """Summarize each customer session: time range, viewing totals, and first and last title."""
    per_title = (
        views.dropna(subset="session_id")
        .groupBy(*SESSION, "content_id")
        .agg(
            count("*").alias("views"),
            total_minutes().alias("minutes"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    first_play, last_play = (
        when(isnotnull(ts_col), struct(ts_col, "content_id"))
        for ts_col in ("first_ts", "last_ts")
    )
    return per_title.groupBy(*SESSION).agg(
        F.sum("views").alias("views"),
        count("*").alias("titles"),
        coalesce_zero(F.sum("minutes")).cast("double").alias("watch_minutes"),
        F.min("first_ts").alias("first_play_ts"),
        F.max("last_ts").alias("last_play_ts"),
        F.min(first_play)["content_id"].alias("first_content_id"),
        F.max(last_play)["content_id"].alias("last_content_id"),
    )


def peak_concurrency(views: DataFrame) -> DataFrame:
    """Compute peak concurrent streams at minute granularity, per region and UTC date.

    Uses a sweep line: each play emits +1 at its start and -1 at its end on every date it spans.
    Deltas are summed per minute first, so each running sum partition has at most 1,441 rows.
    """
    start = time_bucket(col("event_ts"), timedelta(minutes=1))
    plays = views.dropna(subset=["event_ts", "watched_minutes"]).select(
        "region", start.alias("start"), (start + ceil("watched_minutes")).alias("stop")
    )
    first_day = floor(col("start") / MINUTES_PER_DAY)
    last_day = floor((col("stop") - 1) / MINUTES_PER_DAY)
    day_start = col("day") * MINUTES_PER_DAY
    clipped_start = greatest("start", day_start)
    clipped_stop = least("stop", day_start + MINUTES_PER_DAY)
    deltas = plays.withColumn("day", explode(sequence(first_day, last_day))).select(
        "region",
        "day",
        stack(lit(2), clipped_start, lit(1), clipped_stop, lit(-1)).alias(
            "minute", "step"
        ),
    )
    day_window = Window.partitionBy("region", "day").orderBy("minute")
    concurrency = (
        deltas.groupBy("region", "day", "minute")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "load": F.sum("step").over(day_window),
                "lasts": lead("minute").over(day_window) - col("minute"),
            }
        )
    )
    peak_minute = min_by("minute", struct(-col("load"), "minute"))
    peaks = concurrency.groupBy("region", "day").agg(
        date_from_unix_date(col("day").cast("int")).alias("play_date"),
        F.max("load").alias("peak_streams"),
        from_epoch("MINUTE", peak_minute).alias("peak_minute"),
        F.sum(col("load") * col("lasts")).alias("stream_minutes"),
    )
    return peaks.drop("day")


def co_viewed_titles(views: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """Return the top `k` related titles for each title, by Jaccard similarity of their viewers."""
    title_viewers = views.select("content_id", "customer_id").distinct()
    viewer_counts = title_viewers.groupBy("content_id").agg(count("*").alias("size"))
    overlaps = count_shared_viewers(title_viewers).filter(
        col("shared_viewers") >= min_shared
    )
    pairs = lookup(overlaps, viewer_counts, "content_id")
    pairs = lookup(
        pairs, viewer_counts.toDF("other_content_id", "other_size"), "other_content_id"
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, content_id, other_content_id, other_content_id, content_id)"
        " AS (content_id, other_content_id)",
        "shared_viewers",
        "shared_viewers / (size + other_size - shared_viewers) AS similarity",
    )
    ranked = top_k(
        symmetric_pairs, k, [desc("similarity"), "other_content_id"], per=["content_id"]
    )
    return ranked.select("content_id", "position", *symmetric_pairs.columns[1:])


def title_transitions(views: DataFrame) -> DataFrame:
    """Count direct transitions between different titles within a session.

    Returns an edge list with `source`, `target` and the transition count as `weight`.
    """
    session_views = views.dropna(subset="session_id")
    pairs = pair_consecutive_events(session_views, SESSION, "event_ts", ["content_id"])
    edges = pairs.selectExpr(
        "earlier.content_id AS source", "later.content_id AS target"
    )
    transitions = edges.filter("source <> target")
    return transitions.groupBy("source", "target").agg(count("*").alias("weight"))


def title_flow_rank(views: DataFrame) -> DataFrame:
    """Run PageRank on session transitions to find the titles that viewers tend to move to."""
    return page_rank(title_transitions(views)).withColumnRenamed("node", "content_id")


def linked_accounts(subscribers: DataFrame, views: DataFrame) -> DataFrame:
    """Group subscribers into households using connected components over shared sessions.

    Each account is linked only to the session's minimum customer ID, so the edge count stays
    linear in the number of accounts per session.
    """
    view_counts = materialize(views.groupBy(*SESSION).agg(count("*").alias("views")))
    session_accounts = view_counts.dropna(subset="session_id")
    sessions = session_accounts.groupBy("session_id").agg(
        F.min("customer_id").alias("anchor"), count("*").alias("accounts")
    )
    edges = lookup(
        session_accounts, sessions.filter("accounts > 1"), "session_id", "inner"
    )

    customer_totals = view_counts.groupBy("customer_id").agg(
        F.sum("views").alias("views")
    )
    accounts = subscribers.select("customer_id").join(
        customer_totals, "customer_id", "left"
    )
    members = with_components(
        accounts, "customer_id", edges.select("customer_id", "anchor")
    )
    households = members.groupBy("component").agg(
        count("*").alias("household_size"),
        coalesce_zero(F.sum("views")).alias("household_views"),
    )
    return lookup(members, households, "component").selectExpr(
        "customer_id", "component AS household_id", "household_size", "household_views"
    )
