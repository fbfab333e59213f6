"""Operators on time-ordered events.

A plain window per customer would send all events of a hot key to a single task. To avoid that skew,
these operators split each key's events into time buckets first, and process only a few rows per
bucket across bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from playledger.functions.times import interval, time_bucket
from playledger.operators.frames import lookup, union_all
from playledger.operators.ranking import build_group_window
from playledger.session import materialize

_TIME_BUCKET_WIDTH = timedelta(minutes=10)


def pair_consecutive_events(
    events: DataFrame, keys: Sequence[str], time_col: str, detail_cols: Sequence[str]
) -> DataFrame:
    """Pair each event with the next one in its group, ordered by `time_col`, then `detail_cols`.

    Returns the `keys` and two structs of the ordering columns, `earlier` and `later`. Events with
    a null timestamp are dropped.
    """
    bucketed = events.filter(isnotnull(time_col)).select(
        *keys,
        time_bucket(col(time_col), _TIME_BUCKET_WIDTH).alias("slot"),
        struct(time_col, *detail_cols).alias("later"),
    )
    bucket_window = build_group_window(*keys, "slot").orderBy("later")
    pairs = bucketed.withColumns(
        {
            "earlier": lag("later").over(bucket_window),
            "closes": lead("slot").over(bucket_window).isNull(),
        }
    )
    boundary_window = build_group_window(*keys).orderBy("slot", "closes")
    prev_bucket_event = when(isnull("earlier"), lag("later").over(boundary_window))
    boundary_pairs = pairs.filter("earlier IS NULL OR closes").withColumn(
        "earlier", prev_bucket_event
    )
    return (
        pairs.unionByName(boundary_pairs)
        .filter("earlier IS NOT NULL")
        .select(*keys, "earlier", "later")
    )


def with_next_event_time(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start_col: str,
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add the `time_col` of the next event with the same keys to each probe (forward as-of join).

    It is null if no event falls between `start_col` and `start_col + tolerance`. Probes and events
    are unioned and sorted instead of joined, so the cost doesn't grow with the number of pairs.
    """
    bucket_width = 4 * tolerance
    bucketed_probes = probes.withColumn(
        "_slot", time_bucket(col(start_col), bucket_width)
    )
    bucketed_events = events.select(
        *keys,
        time_col,
        _explode_time_buckets(
            col(time_col) - interval(tolerance), col(time_col), bucket_width
        ).alias("_slot"),
    )
    descending_window = (
        build_group_window(*keys, "_slot")
        .orderBy(coalesce(start_col, time_col).desc(), isnull(time_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    combined = union_all(
        [bucketed_probes.dropna(subset=[*keys, start_col]), bucketed_events]
    )
    matched = combined.withColumn(
        time_col, F.min(time_col).over(descending_window)
    ).filter(isnotnull(start_col))
    within_tolerance = col(time_col) <= col(start_col) + interval(tolerance)
    return matched.withColumn(time_col, when(within_tolerance, col(time_col))).drop(
        "_slot"
    )


def join_following_events(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start_col: str,
    time_col: str,
    tolerance: timedelta,
    pairs_per_salt: int = 1_000_000,
) -> DataFrame:
    """Range-join each probe to all events with its keys from `start_col` to `tolerance` later.

    The time bucket is part of the join key, so only rows that are close in time are compared.
    Buckets with more than `pairs_per_salt` pairs are salted: events are spread over salt values
    (`_lane`) and probes are replicated to each. Adaptive query execution can't handle this skew,
    because it looks at a join's input size and not its output size.
    """
    end_time = col(start_col) + interval(tolerance)
    bucket_keys = [*keys, "_slot"]
    bucketed_probes = probes.withColumn(
        "_slot", _explode_time_buckets(col(start_col), end_time, tolerance)
    )
    bucketed_events = events.withColumn("_slot", time_bucket(col(time_col), tolerance))

    required_salts = least(
        ceil(count(start_col) / pairs_per_salt * count(time_col)), count(time_col)
    )
    salt_counts = (
        union_all([bucketed_probes, bucketed_events])
        .groupBy(*bucket_keys)
        .agg(required_salts.alias("_lanes"))
    )
    salt_counts, num_salts = materialize(salt_counts.filter("_lanes > 1")), coalesce(
        "_lanes", lit(1)
    )
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            lookup(df, salt_counts, bucket_keys)
            .withColumn("_lane", salt)
            .drop("_lanes")
        )
        return salted.repartition(num_partitions, *bucket_keys, "_lane")

    bucketed_probes = salt_and_repartition(
        bucketed_probes, explode(sequence(lit(0), num_salts - 1))
    )
    bucketed_events = salt_and_repartition(
        bucketed_events, pmod(xxhash64(*events.columns), num_salts)
    )
    pairs = bucketed_probes.join(bucketed_events, [*bucket_keys, "_lane"]).drop(
        "_slot", "_lane"
    )
    return pairs.filter(col(time_col).between(col(start_col), end_time))


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    size_col: str,
    gap: timedelta,
) -> DataFrame:
    """Merge each key's time intervals that are at most `gap` apart, summing `size_col`.

    Intervals that start in the same bucket of width `gap` always merge, so a plain aggregation does
    most of the work, and the window processes at most one row per bucket.
    """
    merge_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        F.sum(size_col).alias(size_col),
    ]
    buckets = intervals.groupBy(
        key, time_bucket(col(start_col), gap).alias("slot")
    ).agg(*merge_exprs)
    window = Window.partitionBy(key).orderBy("slot")
    merge_cutoff = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval(gap)
    numbered = buckets.withColumn("opens", col(start_col) > merge_cutoff).withColumn(
        "number", count_if("opens").over(window)
    )
    return numbered.groupBy(key, "number").agg(*merge_exprs).drop("number")


def _explode_time_buckets(start: Column, end: Column, width: timedelta) -> Column:
    return explode(sequence(time_bucket(start, width), time_bucket(end, width)))
