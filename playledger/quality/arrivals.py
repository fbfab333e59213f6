"""Reports on whether the feeds arrive complete, well-formed and on time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    isnotnull,
    size,
    sort_array,
    when,
)

from playledger.functions.measures import coalesce_zero
from playledger.functions.times import seconds_between
from playledger.operators.frames import lookup, union_all
from playledger.operators.percentiles import exact_percentiles, logarithmic_bins
from playledger.operators.periods import fill_missing_dates
from playledger.schemas import Feed
from playledger.sources.csv_logs import (
    FILE_KEY,
    summarize_files,
    validate_headers,
    malformed_lines,
)

BASELINE_DAYS = 7
VOLUME_FACTOR = 2
# Alert when the rejection rate exceeds 1 / REJECT_ALERT_DENOMINATOR.
REJECT_ALERT_DENOMINATOR = 5


def delivery_calendar(
    events: Mapping[str, DataFrame], lines: Mapping[str, DataFrame]
) -> DataFrame:
    """Count typed rows and CSV files per feed and date, over the feeds' combined date range."""
    row_markers = [
        df.selectExpr("event_date", f"1 AS {feed}_rows") for feed, df in events.items()
    ]
    file_markers = [
        df.dropDuplicates(FILE_KEY).selectExpr("event_date", f"1 AS {feed}_files")
        for feed, df in lines.items()
    ]
    combined = union_all(row_markers + file_markers)
    totals = [coalesce_zero(F.sum(name)).alias(name) for name in combined.columns[1:]]
    daily = fill_missing_dates(combined.groupBy("event_date").agg(*totals))
    stack_args = ", ".join(f"'{feed}', {feed}_rows, {feed}_files" for feed in events)
    return daily.selectExpr(
        "event_date",
        f"stack({len(events)}, {stack_args}) AS (feed, typed_rows, csv_files)",
    ).selectExpr(
        "feed",
        "event_date",
        "typed_rows",
        "csv_files",
        "typed_rows + csv_files = 0 AS missing",
    )


def file_health(lines: DataFrame, feed: Feed) -> DataFrame:
    """Validate each CSV file's header, and count the malformed lines that ingestion would repair.

    Lines in rejected files are not checked.
    """
    malformed_by_file = malformed_lines(lines, feed).groupBy(*FILE_KEY)
    counts = malformed_by_file.agg(
        count("*").alias("malformed_lines"),
        F.min("line_no").alias("first_malformed_line"),
    )
    header_results = validate_headers(summarize_files(lines), feed)
    return lookup(header_results, counts, FILE_KEY).fillna(0, subset="malformed_lines")


def lag_profile(raw: DataFrame, feed: Feed) -> DataFrame:
    """Profile daily ingestion lag in seconds, and count events stored under a later date."""
    event_time = col(feed.time_column)
    lags = raw.withColumn("lag", seconds_between(event_time, col("ingest_ts")))
    daily = lags.groupBy("event_date").agg(
        count("*").alias("row_count"),
        count("lag").alias("measured"),
        F.max("lag").alias("max"),
        count_if(col("lag") < 0).alias("clock_ahead"),
        count_if(event_time.cast("date") < col("event_date")).alias("from_earlier_day"),
    )
    bins = logarithmic_bins(col("lag"))
    percentiles = exact_percentiles(lags, ["event_date"], "lag", [50, 99], bins)
    return daily.join(percentiles, "event_date", "left").select(
        "event_date",
        "row_count",
        "measured",
        *[
            col(name).cast("double").alias(f"{name}_lag")
            for name in ("p50", "p99", "max")
        ],
        "clock_ahead",
        "from_earlier_day",
    )


def volume_anomalies(classified: DataFrame) -> DataFrame:
    """Compare a feed's daily volume with the prior week's median, and flag high rejection rates."""
    daily = classified.groupBy("event_date").agg(
        count("*").alias("events"), count("rejection_reason").alias("rejected")
    )
    baseline_window = Window.orderBy("event_date").rowsBetween(-BASELINE_DAYS, -1)
    prior_counts = sort_array(collect_list("events").over(baseline_window))
    median = when(
        size(prior_counts) == BASELINE_DAYS, get(prior_counts, BASELINE_DAYS // 2)
    )
    volume = (
        when(col("events") * VOLUME_FACTOR < col("usual_events"), "low")
        .when(col("events") > col("usual_events") * VOLUME_FACTOR, "high")
        .when(isnotnull("usual_events"), "normal")
    )
    alert = col("rejected") * REJECT_ALERT_DENOMINATOR > col("events")
    with_baseline = fill_missing_dates(daily).withColumn("usual_events", median)
    return with_baseline.withColumns({"volume": volume, "rejection_alert": alert})
