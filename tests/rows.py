"""Test row factories with valid, overridable defaults, and helpers for reading results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DAY = date(2025, 2, 1)
NEXT_DAY = date(2025, 2, 2)
THIRD_DAY = date(2025, 2, 3)


def minutes_after_noon(minutes: float) -> datetime:
    """Return the timestamp `minutes` minutes after noon on `DAY`."""
    return datetime(2025, 2, 1, 12) + timedelta(minutes=minutes)


def subscriber(customer_id: str | None, **changes) -> dict:
    return {
        "customer_id": customer_id,
        "full_name": "Some Name",
        "plan_type": "Basic",
        "contract_months": 1,
        "monthly_fee_usd": 7.5,
        "region": "North",
        "signup_date": date(2024, 5, 1),
        "status": "active",
    } | changes


def title(content_id: str | None, **changes) -> dict:
    return {
        "content_id": content_id,
        "title": f"The {content_id}",
        "category": "Drama",
        "duration_minutes": 40,
        "release_year": 2020,
    } | changes


def play(event_id: str | None, **changes) -> dict:
    return {
        "event_id": event_id,
        "customer_id": "ann",
        "content_id": "drama",
        "session_id": "s1",
        "event_ts": minutes_after_noon(0),
        "device": "phone",
        "watched_minutes": 20.0,
        "ingest_ts": minutes_after_noon(1),
        "event_date": DAY,
    } | changes


def search(search_id: str | None, **changes) -> dict:
    return {
        "search_id": search_id,
        "customer_id": "ann",
        "query": "drama",
        "result_content_id": "drama",
        "clicked": True,
        "search_ts": minutes_after_noon(0),
        "device": "phone",
        "ingest_ts": minutes_after_noon(1),
        "event_date": DAY,
    } | changes


def create_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    table = df.select(*columns or ["*"]).toArrow()
    tuples = zip(*table.to_pydict().values())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(directory: Path) -> set[Path]:
    """Return the data files of all tables under `directory`. Each write uses new file names."""
    return set(directory.rglob("part-*"))


def dump_data_files(directory: Path) -> str:
    """Return all Parquet and CSV rows under `directory` as text, including unreferenced files."""
    parquet_dumps = [
        str(pq.ParquetFile(path).read().to_pylist())
        for path in directory.rglob("*.parquet")
    ]
    return "".join(
        parquet_dumps + [path.read_text() for path in directory.rglob("*.csv")]
    )


def count_parquet_rows(files: set[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(path).num_rows for path in files)


def collect_tables(tables: dict[str, DataFrame]) -> dict[str, list[tuple]]:
    """Collect each DataFrame as sorted tuples, keyed by table name."""
    return {name: collect_sorted(df) for name, df in tables.items()}


def read_latest_report(root: Path) -> dict:
    """Read the latest quality report from the store at `root`."""
    report_json = max((root / "runs").glob("[0-9]*.report.json")).read_text()
    assert (root / "runs/latest.json").read_text() == report_json
    return json.loads(report_json)
