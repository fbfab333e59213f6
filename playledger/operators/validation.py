"""Validation of events against master data, splitting them into accepted and quarantined."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playledger.operators.frames import lookup
from playledger.schemas import (
    DOUBLE,
    SEARCH,
    SUBSCRIBERS,
    TEXT,
    TITLES,
    WATCH,
    Feed,
    schema_of,
)

# Rejection reasons, as they are stored in the quarantine.
UNKNOWN_CUSTOMER = "unknown_customer"
UNKNOWN_CONTENT = "unknown_content"
NON_POSITIVE_DURATION = "non_positive_watch_duration"
OVER_TOLERANCE = "watch_duration_exceeds_tolerance"
EMPTY_QUERY = "empty_query"
RESULT_NOT_FOUND = "clicked_result_not_found"
MISSING_REQUIRED_FIELD = "missing_required_field"

# Maximum watch duration, as a multiple of the title's duration.
DURATION_TOLERANCE = 1.25

SUBSCRIBER_COLUMNS = ("plan_type", "region")


class Masters(NamedTuple):
    """The subscriber and title master tables that events are validated against."""

    subscribers: DataFrame
    titles: DataFrame


@dataclass(frozen=True)
class ValidationPolicy:
    """Enrichment and validation rules for one feed.

    Attributes:
        title_columns: maps output name to catalog column.
        rules: maps rejection reason to SQL condition. The first true condition rejects the event;
            a null one doesn't. `customer_found` and `title_found` are null for unmatched ids.
        ratios: maps output name to SQL expression, computed for accepted events only.
    """

    title_columns: Mapping[str, str]
    rules: Mapping[str, str]
    ratios: Mapping[str, str] = field(default_factory=dict)


VALIDATION_POLICIES = {
    WATCH.name: ValidationPolicy(
        title_columns={
            name: name for name in ("title", "category", "duration_minutes")
        },
        rules={
            UNKNOWN_CUSTOMER: "customer_found IS NULL",
            UNKNOWN_CONTENT: "title_found IS NULL",
            NON_POSITIVE_DURATION: "watched_minutes <= 0",
            OVER_TOLERANCE: f"watched_minutes > {DURATION_TOLERANCE}D * duration_minutes",
        },
        # `least` skips nulls, so a play of unknown length counts as complete.
        ratios={
            "completion_ratio": "least(try_divide(watched_minutes, duration_minutes), 1D)"
        },
    ),
    SEARCH.name: ValidationPolicy(
        title_columns={"result_category": "category"},
        rules={
            UNKNOWN_CUSTOMER: "customer_found IS NULL",
            EMPTY_QUERY: "query IS NULL OR trim(query) = ''",
            RESULT_NOT_FOUND: "clicked AND title_found IS NULL",
        },
    ),
}


def classify(
    events: DataFrame,
    feed: Feed,
    masters: Masters,
    strict: bool = False,
    keep: Sequence[str] = (),
    join: Callable[[DataFrame, DataFrame, str], DataFrame] = lookup,
) -> DataFrame:
    """Enrich events from both master tables and add `rejection_reason`, null for valid events.

    Only the feed's own columns and those in `keep` are read, so stored silver rows can be
    revalidated. Supports streaming DataFrames. In `strict` mode a final rule rejects nulls in
    required fields. `join` is the left join function used for master table lookups.
    """
    policy = VALIDATION_POLICIES[feed.name]
    customers = masters.subscribers.selectExpr(
        "customer_id", "true AS customer_found", *SUBSCRIBER_COLUMNS
    )
    catalog = masters.titles.selectExpr(
        f"content_id AS {feed.title_column}",
        "true AS title_found",
        *[f"{source} AS {name}" for name, source in policy.title_columns.items()],
    )
    projected = events.selectExpr(*feed.schema.names, *keep)
    enriched = join(
        join(projected, customers, "customer_id"), catalog, feed.title_column
    )

    rules = dict(policy.rules)
    if strict:
        null_checks = [f"{name} IS NULL" for name in feed.strict_fields]
        rules[MISSING_REQUIRED_FIELD] = " OR ".join(null_checks)
    branches = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
    )
    ratios = policy.ratios.items()
    return enriched.selectExpr(
        "*", f"CASE {branches} END AS rejection_reason"
    ).selectExpr(
        *feed.schema.names,
        *SUBSCRIBER_COLUMNS,
        *policy.title_columns,
        *[
            f"IF(rejection_reason IS NULL, {sql}, NULL) AS {name}"
            for name, sql in ratios
        ],
        "rejection_reason",
        *keep,
    )


def classified_schema(feed: Feed) -> StructType:
    """Return the output schema of `classify`."""
    policy = VALIDATION_POLICIES[feed.name]
    return schema_of(
        feed.schema,
        **{name: SUBSCRIBERS.schema[name].dataType for name in SUBSCRIBER_COLUMNS},
        **{
            name: TITLES.schema[source].dataType
            for name, source in policy.title_columns.items()
        },
        **dict.fromkeys(policy.ratios, DOUBLE),
        rejection_reason=TEXT,
    )


def accepted(classified: DataFrame) -> DataFrame:
    """Return the events that pass all validation rules."""
    return classified.filter("rejection_reason IS NULL").drop("rejection_reason")


def quarantined(classified: DataFrame) -> DataFrame:
    """Return the events that fail validation, with the first failed rule as the reason."""
    ratios = [name for policy in VALIDATION_POLICIES.values() for name in policy.ratios]
    return classified.filter("rejection_reason IS NOT NULL").drop(*ratios)
