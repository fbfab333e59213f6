"""Record deduplication and latest-version selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct

from playledger.operators.in_place import MAYBE_DUPLICATE, repartition_by_day
from playledger.operators.ranking import build_group_window, top_k
from playledger.schemas import Feed


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_by` values per key. Null sorts lowest, NaN highest."""
    return top_k(df, 1, [desc(column) for column in order_by], per=keys).drop(
        "position"
    )


def latest_versions(events: DataFrame, feed: Feed) -> DataFrame:
    """Keep the last ingested version of each event per day; null ids count as one id.

    Ties on ingest time are broken by the other columns, so the result never depends on row order.
    If a `KeyBloomFilter` has flagged the events, only the possible duplicates are shuffled.
    """
    order_by = ["ingest_ts", *_tie_breakers(feed)]
    if MAYBE_DUPLICATE not in events.columns:
        return greatest_per_key(events, feed.key, order_by)
    deduped = greatest_per_key(events.filter(MAYBE_DUPLICATE), feed.key, order_by)
    return (
        events.filter(~col(MAYBE_DUPLICATE))
        .unionByName(repartition_by_day(deduped))
        .drop(MAYBE_DUPLICATE)
    )


def version_rank(feed: Feed, *extra_order_by: Column) -> Column:
    """Rank each event's versions, assumed to be few. Rank 1 is the one `latest_versions` keeps."""
    order_by = [desc(column) for column in ("ingest_ts", *_tie_breakers(feed))]
    return row_number().over(
        build_group_window(*feed.key).orderBy(*order_by, *extra_order_by)
    )


def deduplicate_across_days(events: DataFrame, feed: Feed) -> DataFrame:
    """Keep the last ingested version of each event across all days.

    Rows have a `first_event_date`, and the retained row gets the earliest one. The result can be
    merged with more rows by the same function, in any order and any number of times.
    """
    # A leading hash speeds up this sort-based aggregation; see `build_group_window`.
    merged = events.groupBy(F.hash(feed.id_column), feed.id_column).agg(
        F.max(struct("ingest_ts", "event_date", *_tie_breakers(feed))).alias("winner"),
        F.min("first_event_date").alias("first_event_date"),
    )
    return merged.select("*", "winner.*").select(*feed.schema.names, "first_event_date")


def _tie_breakers(feed: Feed) -> list[str]:
    return [name for name in feed.schema.names if name not in (*feed.key, "ingest_ts")]
