"""Validate and ingest master data files, and maintain the stored master tables."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from playledger.operators.deliveries import (
    FAILED,
    validate_deliveries,
    merge_deliveries,
    filter_valid_deliveries,
)
from playledger.schemas import Master
from playledger.session import materialize
from playledger.sources.csv_files import RawFolder
from playledger.sources.keyed import KeyedTable
from playledger.sources.parquet import overwrite_and_read

# Substrings of Spark CSV reader errors that indicate a malformed file, not a cluster failure.
_PARSE_ERROR_MESSAGES = {
    "CSV header": "the header isn't the declared one",
    "MALFORMED_RECORD_IN_PARSING": "a line doesn't fit the declared columns",
}


class InvalidMasterError(ValueError):
    """Master data is malformed, has duplicate ids or is missing a required value."""


def load_master(raw: RawFolder, master: Master) -> DataFrame:
    """Parse and validate a master file once, so the whole run uses the same valid version."""
    try:
        df = materialize(raw.master(master))
    except Py4JJavaError as error:
        for marker, message in _PARSE_ERROR_MESSAGES.items():
            if marker in str(error):
                raise InvalidMasterError(f"{master.name}: {message}") from error
        raise
    return validate_master(df, master)


def validate_master(df: DataFrame, master: Master) -> DataFrame:
    """Return a full master dataset unchanged if valid; otherwise raise `InvalidMasterError`."""
    result = validate_deliveries(df.withColumn("delivery_id", lit(0)), master).first()
    if result and result.status == FAILED:
        raise InvalidMasterError(
            f"{master.name}: {result.repeated_keys} repeated ids, "
            f"{result.incomplete_rows} rows without a required value"
        )
    return df


def ingest_deliveries(deliveries: DataFrame, master: Master, folder: str) -> DataFrame:
    """Ingest incoming master files and return the validation result for each.

    Writes three outputs under `folder`: `verdicts` (validation results), `rows` (rows of the valid
    deliveries) and `failed` (a JSON report of the failed deliveries and their causes).
    """
    results = overwrite_and_read(
        validate_deliveries(deliveries, master), f"{folder}/verdicts"
    )
    overwrite_and_read(
        filter_valid_deliveries(deliveries, master, results), f"{folder}/rows"
    )
    causes = [
        when(col(check) > 0, check) for check in ("repeated_keys", "incomplete_rows")
    ]
    failed = results.filter(col("status") == FAILED)
    failure_report = failed.withColumn("cause", concat_ws(",", *causes))
    failure_report.write.json(f"{folder}/failed", "overwrite")
    return results


class MasterTable:
    """A master table that deliveries are merged into. Its key stays unique."""

    def __init__(self, spark: SparkSession, folder: str, master: Master) -> None:
        self.master = master
        self._table = KeyedTable(
            spark, f"{folder}/{master.name}", master.schema, [master.key]
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read()

    def start_from(self, df: DataFrame) -> None:
        """Overwrite the table with existing master data, which must have one row per id."""
        self._table.overwrite(df)

    def merge(self, deliveries: DataFrame) -> DataFrame:
        """Upsert the valid deliveries, writing only changes; return every row with its action."""
        current = self._table.read_for_update()
        merged = materialize(merge_deliveries(current, deliveries, self.master))
        self._table.upsert(merged.filter("action <> 'unchanged'"))
        return merged
