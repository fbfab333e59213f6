"""Schemas for the two event feeds and the two master tables.

Timestamps are UTC values stored without a time zone (TIMESTAMP_NTZ), so results do not depend on
the Spark session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases` followed by `columns`, preserving order."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


@dataclass(frozen=True)
class Feed:
    """An event log delivered in daily partitions.

    Attributes:
        fields: the columns of a raw file, in order.
        id_column: the event ID, shared by all duplicates and versions of an event.
        time_column: the event timestamp.
        title_column: the foreign key to the title catalog.
        strict_fields: columns that strict validation requires beyond the standard rules.
        added_fields: optional string columns that newer files may include after `fields`.
    """

    name: str
    fields: StructType
    id_column: str
    time_column: str
    title_column: str
    strict_fields: tuple[str, ...]
    added_fields: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The schema of a parsed row: the file's columns plus the `event_date` partition column."""
        return schema_of(
            self.fields, **dict.fromkeys(self.added_fields, TEXT), event_date=DATE
        )

    @property
    def key(self) -> list[str]:
        """The deduplication key. Versions supersede each other only within a daily partition."""
        return ["event_date", self.id_column]

    def with_fields(self, *names: str) -> Feed:
        """Return a copy of this feed with `names` appended as optional string columns."""
        return replace(self, added_fields=(*self.added_fields, *names))

    def with_earlier_fields(self, *names: str) -> Feed:
        """Return a copy with previously added optional columns prepended and duplicates removed."""
        return replace(
            self, added_fields=tuple(dict.fromkeys([*names, *self.added_fields]))
        )


@dataclass(frozen=True)
class Master:
    """A table with one row per `key`, updated by the files in the `deliveries` table."""

    name: str
    schema: StructType
    key: str
    required: tuple[str, ...]
    deliveries: str

    @property
    def delivery_schema(self) -> StructType:
        """The full master schema plus the delivery file's ID and effective timestamp."""
        return schema_of(self.schema, delivery_id=LONG, delivered_ts=TIMESTAMP)


WATCH = Feed(
    name="watch",
    fields=schema_of(
        event_id=TEXT,
        customer_id=TEXT,
        content_id=TEXT,
        session_id=TEXT,
        event_ts=TIMESTAMP,
        device=TEXT,
        watched_minutes=DOUBLE,
        ingest_ts=TIMESTAMP,
    ),
    id_column="event_id",
    time_column="event_ts",
    title_column="content_id",
    strict_fields=(
        "event_id",
        "session_id",
        "event_ts",
        "watched_minutes",
        "ingest_ts",
    ),
)

SEARCH = Feed(
    name="search",
    fields=schema_of(
        search_id=TEXT,
        customer_id=TEXT,
        query=TEXT,
        result_content_id=TEXT,
        clicked=BOOLEAN,
        search_ts=TIMESTAMP,
        device=TEXT,
        ingest_ts=TIMESTAMP,
    ),
    id_column="search_id",
    time_column="search_ts",
    title_column="result_content_id",
    strict_fields=("search_id", "search_ts"),
)

SUBSCRIBERS = Master(
    name="subscribers",
    schema=schema_of(
        customer_id=TEXT,
        full_name=TEXT,
        plan_type=TEXT,
        contract_months=INT,
        monthly_fee_usd=DOUBLE,
        region=TEXT,
        signup_date=DATE,
        status=TEXT,
    ),
    key="customer_id",
    required=("customer_id", "plan_type", "contract_months", "region", "signup_date"),
    deliveries="subscriber_deliveries",
)

TITLES = Master(
    name="titles",
    schema=schema_of(
        content_id=TEXT,
        title=TEXT,
        category=TEXT,
        duration_minutes=INT,
        release_year=INT,
    ),
    key="content_id",
    required=("content_id", "title", "category", "duration_minutes"),
    deliveries="title_deliveries",
)

FEEDS = (WATCH, SEARCH)
MASTERS = (SUBSCRIBERS, TITLES)
