"""A feed's accepted and quarantined tables, written together in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from playledger.operators import validation
from playledger.schemas import TEXT, Feed, schema_of
from playledger.sources.parquet import ParquetTable, Partitions

ACCEPTED, QUARANTINED = "accepted", "quarantined"
OUTCOMES = (ACCEPTED, QUARANTINED)

Dates = Sequence[date]


class SilverTable:
    """Classified events, stored under `<path>/outcome=<outcome>/event_date=<date>`.

    Each outcome directory can be read as a standalone table. An instance reads and writes only
    the given `outcomes`. For `rebalance`, see `ParquetTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed: Feed,
        outcomes: Sequence[str] = OUTCOMES,
        rebalance: bool = True,
    ) -> None:
        self.feed = feed
        self._outcomes = list(outcomes)
        schema = schema_of(validation.classified_schema(feed), outcome=TEXT)
        self._table = ParquetTable(
            spark, path, schema, ["outcome", "event_date"], rebalance
        )

    def only(self, outcome: str) -> SilverTable:
        """Return this table restricted to a single outcome."""
        table = self._table
        return SilverTable(
            table.spark, table.path, self.feed, [outcome], table.rebalance
        )

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Return the classified events, optionally limited to `dates`."""
        return self._table.read(self._partitions(dates)).drop("outcome")

    def accepted(self, dates: Dates | None = None) -> DataFrame:
        """Return the accepted events, optionally limited to `dates`."""
        return self.only(ACCEPTED).read(dates).drop("rejection_reason")

    def quarantined(self, dates: Dates | None = None) -> DataFrame:
        """Return the quarantined events, optionally limited to `dates`."""
        return validation.quarantined(self.only(QUARANTINED).read(dates))

    def overwrite(self, classified: DataFrame) -> None:
        """Overwrite the entire table with these events."""
        self._table.overwrite(self._filed(classified))

    def append(self, classified: DataFrame) -> None:
        """Append events, which must not already be in the table."""
        self._table.append(self._filed(classified))

    def replace(self, classified: DataFrame, dates: Dates) -> None:
        """Overwrite date partitions, clearing the quarantine of any date with no rejected rows."""
        self._table.replace(self._filed(classified), self._partitions(dates))

    def read_for_update(self, dates: Dates | None = None) -> DataFrame:
        """Return the events to base a `rewrite` on."""
        return self._table.read_for_update(self._partitions(dates)).drop("outcome")

    def rewrite(
        self, classified: DataFrame, dates: Dates, step: str | None = None
    ) -> None:
        """Overwrite date partitions with events derived from this table. Idempotent per `step`."""
        self._table.rewrite(self._filed(classified), self._partitions(dates), step)

    def _filed(self, classified: DataFrame) -> DataFrame:
        outcome = when(isnull("rejection_reason"), ACCEPTED).otherwise(QUARANTINED)
        with_outcome = classified.withColumn("outcome", outcome)
        return with_outcome.filter(col("outcome").isin(self._outcomes))

    def _partitions(self, dates: Dates | None) -> Partitions:
        return {"outcome": self._outcomes} | (
            {} if dates is None else {"event_date": dates}
        )
