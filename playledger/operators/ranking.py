"""Top-k and running total operators that avoid shuffling a large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, spark_partition_id

from playledger.session import materialize


def build_group_window(*keys: str) -> WindowSpec:
    """Build a window partitioned by `keys`, optimized for many small groups.

    Spark sorts by the first eight bytes of the leading key, and compares whole rows only on a tie.
    Dates and ids with a common prefix nearly always tie; a hash of the keys rarely does.
    """
    return Window.partitionBy(F.hash(*keys), *keys)


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows by `order_by`, overall or `per` group, ranked in `position`.

    Each task emits only its local top `k` rows per group, so skewed groups are pruned before the
    shuffle. Spark does this for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    candidates = df if per else df.orderBy(*order_by).limit(k)
    window = build_group_window(*per) if per else Window.partitionBy()
    position = row_number().over(window.orderBy(*order_by))
    return candidates.withColumn("position", position).filter(f"position <= {k:d}")


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add each row's global `position` and the `running_total` of `value_col`.

    `order_by` must define a total order. Rows are range-partitioned and summed per partition. Only
    one row per partition is sent to a single task, to compute the partition offsets.
    """
    partitioned = df.repartitionByRange(*order_by)
    ranges = materialize(partitioned.withColumn("_range", spark_partition_id()))
    stats = ranges.groupBy("_range").agg(
        count("*").alias("size"), F.sum(value_col).alias("total")
    )
    cumulative_window = Window.orderBy("_range")
    offsets = stats.select(
        "_range",
        (F.sum("size").over(cumulative_window) - col("size")).alias("position"),
        (F.sum("total").over(cumulative_window) - col("total")).alias("running_total"),
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    cumulative_cols = {
        "position": col("position") + row_number().over(partition_window),
        "running_total": col("running_total") + F.sum(value_col).over(partition_window),
    }
    return ranges.join(offsets, "_range").withColumns(cumulative_cols).drop("_range")
