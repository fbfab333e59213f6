"""Row count reconciliation: every raw row must be a dropped duplicate, accepted or quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, xxhash64

from playledger.functions.measures import coalesce_zero
from playledger.operators.frames import union_all
from playledger.schemas import Feed

COUNT_COLUMNS = ("raw", "duplicates", "deduplicated", "accepted", "quarantined")


def reconcile(
    raw: DataFrame, deduped: DataFrame, classified: DataFrame, feed: Feed
) -> DataFrame:
    """Reconcile a feed's raw row counts with its deduplication and validation outputs.

    Counts are computed independently per `event_date`, so neither check passes by construction.
    The first check fails if deduplication keeps too many or too few rows. The second fails if rows
    are lost in a write or fanned out by a duplicate key in a master table.
    """
    version_counts = raw.groupBy(*feed.key).count()
    stage_counts = [
        version_counts.selectExpr(
            "event_date", "count AS raw", "count - 1 AS duplicates"
        ),
        deduped.selectExpr("event_date", "1 AS deduplicated"),
        classified.selectExpr(
            "event_date",
            "int(rejection_reason IS NULL) AS accepted",
            "1 - accepted AS quarantined",
        ),
    ]
    by_date = union_all(stage_counts).groupBy("event_date")
    daily_counts = by_date.agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in COUNT_COLUMNS]
    )
    counts_match = (
        "raw = deduplicated + duplicates AND deduplicated = accepted + quarantined"
    )
    return daily_counts.withColumn("reconciles", expr(counts_match))


def count_row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of a table as multisets of whole rows, in one shuffle.

    Returns one row of counts, in which a changed row counts as both removed and added. Rows are
    shuffled as 128-bit hashes, which have a negligible collision probability.
    """
    combined = union_all(
        [before.withColumn("_after", lit(False)), after.withColumn("_after", lit(True))]
    )
    # The hash skips nulls, so include a null indicator for each column.
    hash_inputs = [*before.columns, *map(isnull, before.columns)]
    hashes = [
        xxhash64(lit(seed), *hash_inputs).alias(f"_half_{seed}") for seed in (0, 1)
    ]
    hash_counts = combined.groupBy(*hashes).agg(
        count_if(~col("_after")).alias("_old"), count_if("_after").alias("_new")
    )
    count_exprs = {
        "rows_before": "_old",
        "rows_after": "_new",
        "removed_rows": "greatest(_old - _new, 0)",
        "added_rows": "greatest(_new - _old, 0)",
    }
    return hash_counts.agg(
        *[
            coalesce_zero(F.sum(expr(sql))).alias(name)
            for name, sql in count_exprs.items()
        ]
    )
