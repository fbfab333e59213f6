"""Stream deduplication with no limit on how late a duplicate may arrive."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from playledger.operators.frames import anti_join
from playledger.operators.periods import collect_distinct_dates
from playledger.schemas import DATE, LONG, schema_of
from playledger.sources.parquet import ParquetTable


class DeduplicatedLog:
    """A stream's distinct rows, partitioned by event `day` and tagged with their first `batch`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time: str
    ) -> None:
        self._columns = schema.names
        self._time = time
        self._table = ParquetTable(
            spark, path, schema_of(schema, batch=LONG, day=DATE), ["day"]
        )

    def admit(self, rows: DataFrame, batch_id: int) -> list[date]:
        """Append the rows that aren't in the log yet and return all distinct days in `rows`."""
        with_day = rows.withColumn("day", col(self._time).cast("date"))
        days = collect_distinct_dates(with_day, column="day")
        new_rows = anti_join(with_day.distinct(), self.read(days), self._columns)
        self._table.append(new_rows.withColumn("batch", lit(batch_id)))
        return days

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for the given days."""
        return self._table.read({"day": days})
