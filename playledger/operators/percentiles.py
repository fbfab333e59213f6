"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    log1p,
    rint,
    signum,
    when,
)

from playledger.operators.frames import lookup
from playledger.session import materialize


def logarithmic_bins(value: Column) -> Column:
    """Return a log-scale bin index. Bins are 0.001 wide near zero and widen by 0.1% each.

    Any value up to a trillion falls within 28,000 bins of zero.
    """
    number = value.cast("double")
    return rint(1000 * signum(number) * log1p(F.abs(number)))


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    bin_expr: Column,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `value_col` for each group.

    Returns one column per percentile, such as `p50`; nulls are ignored. `bin_expr` must bin the
    value in non-decreasing order. The first pass builds a histogram to find the bins containing
    the target ranks; the second counts values in those bins only. Windows run over a group's bins
    and over one bin's distinct values, never over raw rows.
    """
    binned = df.filter(isnotnull(value_col)).select(
        *group_cols, value_col, bin_expr.alias("bin")
    )
    group_window = Window.partitionBy(*group_cols)
    bin_counts = binned.groupBy(*group_cols, "bin").count()
    histogram = bin_counts.withColumns(
        {
            "below": F.sum("count").over(group_window.orderBy("bin")) - col("count"),
            "total": F.sum("count").over(group_window),
        }
    )
    target_bins = (
        histogram.withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("rank_in_bin", expr("(percent * total + 99) DIV 100 - below"))
        .filter("rank_in_bin BETWEEN 1 AND count")
        .select(*group_cols, "bin", "percent", "rank_in_bin")
    )
    candidates = lookup(binned, materialize(target_bins), [*group_cols, "bin"], "inner")
    value_counts = candidates.groupBy(
        *group_cols, "percent", "rank_in_bin", value_col
    ).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "percent").orderBy(value_col)
    )
    at_or_above_rank = value_counts.withColumn("reached", cumulative_count).filter(
        "reached >= rank_in_bin"
    )
    return at_or_above_rank.groupBy(*group_cols).agg(
        *[
            F.min(when(col("percent") == p, col(value_col))).alias(f"p{p}")
            for p in percentiles
        ]
    )
