"""Validate master data deliveries and derive a master table's current state and history."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from playledger.functions.text import is_blank, is_missing
from playledger.operators.frames import lookup, union_all
from playledger.operators.versions import greatest_per_key
from playledger.schemas import SUBSCRIBERS, Master

LOADED, FAILED = "loaded", "failed"
PLAN_TERMS = ("plan_type", "contract_months", "region", "status")


def validate_deliveries(deliveries: DataFrame, master: Master) -> DataFrame:
    """Count duplicate keys and incomplete rows per delivery, and mark it failed if it has any."""
    is_incomplete = reduce(operator.or_, map(is_missing, master.required))
    key_counts = deliveries.groupBy("delivery_id", master.key).agg(
        count("*").alias("copies"), count_if(is_incomplete).alias("incomplete")
    )
    error_counts = key_counts.groupBy("delivery_id").agg(
        F.sum("copies").alias("row_count"),
        count_if(~is_missing(master.key) & (col("copies") > 1)).alias("repeated_keys"),
        F.sum("incomplete").alias("incomplete_rows"),
    )
    has_errors = expr("repeated_keys > 0 OR incomplete_rows > 0")
    return error_counts.withColumn("status", when(has_errors, FAILED).otherwise(LOADED))


def filter_valid_deliveries(
    deliveries: DataFrame, master: Master, validation_results: DataFrame | None = None
) -> DataFrame:
    """Return rows from deliveries that pass validation, so keys are unique within each delivery."""
    if validation_results is None:
        validation_results = validate_deliveries(deliveries, master)
    failed = validation_results.filter(col("status") == FAILED)
    return lookup(deliveries, failed.select("delivery_id"), "delivery_id", "left_anti")


def repeated_keys(deliveries: DataFrame, master: Master) -> DataFrame:
    """List duplicate keys per delivery, distinguishing exact duplicates from conflicting rows."""
    keyed_rows = deliveries.filter(~is_missing(master.key))
    versions = keyed_rows.groupBy("delivery_id", *master.schema.names).count()
    key_counts = versions.groupBy(
        "delivery_id", col(master.key).alias("record_id")
    ).agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
    return key_counts.filter("row_count > 1").withColumn(
        "conflicting", col("versions") > 1
    )


def missing_values(deliveries: DataFrame, master: Master) -> DataFrame:
    """Count null values, blank values and affected deliveries for each required field."""
    per_delivery = deliveries.groupBy("delivery_id").agg(
        count("*").alias("size"),
        *[count_if(isnull(name)).alias(f"null_{name}") for name in master.required],
        *[count_if(is_blank(name)).alias(f"blank_{name}") for name in master.required],
    )
    field_stats = [
        struct(
            lit(name).alias("field_name"),
            F.sum("size").alias("rows_checked"),
            F.sum(f"null_{name}").alias("null_rows"),
            F.sum(f"blank_{name}").alias("blank_rows"),
            count_if(expr(f"null_{name} + blank_{name} > 0")).alias("deliveries"),
        )
        for name in master.required
    ]
    return (
        per_delivery.agg(array(*field_stats).alias("fields"))
        .select(inline("fields"))
        .fillna(0)
    )


def merge_deliveries(
    current: DataFrame, deliveries: DataFrame, master: Master
) -> DataFrame:
    """Return the master table after upserting the latest row per key from valid deliveries.

    `action` is inserted, updated or unchanged, and `delivery_id` identifies the source delivery.
    """
    latest = greatest_per_key(
        filter_valid_deliveries(deliveries, master),
        [master.key],
        ["delivered_ts", "delivery_id"],
    )
    row_struct = struct(*master.schema.names)
    joined = current.select(master.key, row_struct.alias("old")).join(
        latest.select(master.key, row_struct.alias("new"), "delivery_id"),
        master.key,
        "full",
    )
    action = (
        when(isnull("old"), "inserted")
        .when(col("new") != col("old"), "updated")
        .otherwise("unchanged")
    )
    merged = joined.withColumns({"row": coalesce("new", "old"), "action": action})
    return merged.select("row.*", "action", "delivery_id")


def build_plan_history(
    subscribers: DataFrame, deliveries: DataFrame, terms: tuple[str, ...] = PLAN_TERMS
) -> DataFrame:
    """Build an SCD Type 2 subscriber history with one numbered version per change in `terms`.

    `valid_from` is null for the row already in the master; `valid_to` is exclusive, and null for
    the current version. Each customer's window partition holds at most one row per delivery.
    """
    states = union_all(
        [subscribers, filter_valid_deliveries(deliveries, SUBSCRIBERS)]
    ).select(
        "customer_id",
        struct(*terms).alias("terms"),
        col("delivered_ts").alias("valid_from"),
        "delivery_id",
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        "valid_from", "delivery_id"
    )
    next_valid_from = lead("valid_from").over(customer_window)
    versions = (
        states.withColumn("overruled", next_valid_from == col("valid_from"))
        .filter("overruled IS NOT TRUE")
        .withColumn("same", lag("terms").over(customer_window) == col("terms"))
        .filter("same IS NOT TRUE")
    )
    return versions.select(
        "customer_id",
        row_number().over(customer_window).alias("version"),
        "terms.*",
        "valid_from",
        next_valid_from.alias("valid_to"),
        next_valid_from.isNull().alias("is_current"),
    )
