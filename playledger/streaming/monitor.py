"""Counts of rejected and late rows per ingestion hour, with alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from playledger.functions.times import from_epoch, interval, time_bucket
from playledger.operators import validation
from playledger.quality.arrivals import REJECT_ALERT_DENOMINATOR
from playledger.schemas import BOOLEAN, LONG, TIMESTAMP, WATCH, schema_of
from playledger.sources.parquet import ParquetTable
from playledger.streaming.job import StreamJob

LATENESS_THRESHOLD = timedelta(hours=1)

_REJECT_COUNTS = {
    "unknown_customer": validation.UNKNOWN_CUSTOMER,
    "unknown_content": validation.UNKNOWN_CONTENT,
    "non_positive": validation.NON_POSITIVE_DURATION,
    "over_tolerance": validation.OVER_TOLERANCE,
}
_COUNT_COLUMNS = ("row_count", *_REJECT_COUNTS, "late_rows")
_METRICS_SCHEMA = schema_of(
    ingest_hour=TIMESTAMP, **dict.fromkeys(_COUNT_COLUMNS, LONG), alert=BOOLEAN
)


class QualityMonitor(StreamJob):
    """Incrementally aggregates raw watch events into hourly data quality metrics."""

    feeds = (WATCH,)

    def __init__(
        self, spark: SparkSession, folder: str, masters: validation.Masters
    ) -> None:
        super().__init__(spark, folder)
        self.masters = masters
        self.metrics = ParquetTable(spark, f"{folder}/metrics", _METRICS_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts = hourly_counts(validation.classify(batch, WATCH, self.masters))
        counts = self.metrics.read_for_update().drop("alert").unionByName(batch_counts)
        totals = counts.groupBy("ingest_hour").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
        alert = sum(map(col, _REJECT_COUNTS)) * REJECT_ALERT_DENOMINATOR > col(
            "row_count"
        )
        self.metrics.rewrite(totals.withColumn("alert", alert), {}, step=str(batch_id))

    def result(self) -> DataFrame:
        return self.metrics.read()


def hourly_counts(classified: DataFrame) -> DataFrame:
    """Count total rows, rejected rows per rule and late rows for each `ingest_hour`."""
    ingest_ts = col("ingest_ts")
    reason = col("rejection_reason")
    hour = from_epoch("HOUR", time_bucket(ingest_ts, timedelta(hours=1)))
    return classified.groupBy(hour.alias("ingest_hour")).agg(
        count("*").alias("row_count"),
        *[
            count_if(reason == value).alias(name)
            for name, value in _REJECT_COUNTS.items()
        ],
        count_if(ingest_ts > col("event_ts") + interval(LATENESS_THRESHOLD)).alias(
            "late_rows"
        ),
    )
