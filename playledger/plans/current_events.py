"""Deduplicate events across dates so that readers don't double-count redelivered plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from playledger.operators.periods import collect_distinct_dates
from playledger.operators.versions import deduplicate_across_days
from playledger.schemas import DATE, TEXT, Feed, schema_of
from playledger.sources.parquet import ParquetTable


class CurrentEvents:
    """Current events partitioned by `event_date`, with idempotent, order-independent upserts.

    Rows with a null ID can't be merged and are written to the `unidentified` side table.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: Feed) -> None:
        self.feed = feed
        current_schema = schema_of(feed.schema, first_event_date=DATE)
        self.table = ParquetTable(
            spark, f"{folder}/current", current_schema, ["event_date"]
        )
        unidentified_schema = schema_of(feed.schema, batch=TEXT)
        self.unidentified = ParquetTable(
            spark, f"{folder}/unidentified", unidentified_schema, ["batch"]
        )

    def merge(self, batch: DataFrame, label: str) -> None:
        """Upsert a batch identified by a simple `label` such as 2025-03.

        Rewrites the batch's date partitions and any that hold another version of one of its events.
        """
        id_column = self.feed.id_column
        unidentified = batch.filter(isnull(id_column)).withColumn("batch", lit(label))
        self.unidentified.replace(unidentified, {"batch": [label]})

        identified = batch.filter(isnotnull(id_column))
        ids = identified.select(id_column).distinct()
        existing_versions = self.table.read_for_update().join(
            ids, id_column, "left_semi"
        )
        affected_partitions = {
            "event_date": collect_distinct_dates(identified, existing_versions)
        }
        incoming = identified.withColumn("first_event_date", col("event_date"))
        versions = self.table.read_for_update(affected_partitions).unionByName(incoming)
        self.table.rewrite(
            deduplicate_across_days(versions, self.feed), affected_partitions
        )
