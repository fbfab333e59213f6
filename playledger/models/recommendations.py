"""Recommend the unseen titles each customer is most likely to watch next.

This is a mixture model: a customer picks a category by preference, then a title by its popularity
within that category. Preferences are estimated from watch history and smoothed toward the global
category distribution, which dominates when the history is short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    flatten,
    inline,
    lit,
    row_number,
    sequence,
    size,
    struct,
)

from playledger.operators.frames import lookup, union_all
from playledger.operators.ranking import top_k, with_running_total
from playledger.session import materialize

# Smoothing weight of the global category distribution, as a pseudo-count of watched titles.
PRIOR_TITLES = 8


class Recommender:
    """Trains on `views` and recommends `k` titles to each customer with at least one view.

    A customer's history is stored as the popularity ranks of the distinct titles they have watched,
    so its size is bounded by the catalog regardless of their view count.
    """

    def __init__(self, views: DataFrame, titles: DataFrame, k: int = 10) -> None:
        self.k = k
        interactions = materialize(views.select("customer_id", "content_id").distinct())
        self._charts = materialize(_charts(interactions, titles))
        self._histories = materialize(
            _histories(lookup(interactions, self._charts, "content_id", "inner"))
        )

    def personal(self) -> DataFrame:
        """Return each customer's top titles by `score`, the modelled probability of picking the title.

        The score increases with popularity within a category, and also across all categories the
        customer has never watched. Only the first `k` unseen titles in each of these rankings are
        candidates, which avoids scoring every customer against the whole catalog.
        """
        category_histories = self._histories.select(
            "customer_id", size("positions").alias("seen_in_all"), inline("tastes")
        )
        unseen_ranks = category_histories.select(
            "*",
            size("places").alias("seen"),
            self._first_unseen("places").alias("place"),
        )
        seen_category_titles = lookup(
            unseen_ranks, self._charts, ["category", "place"], "inner"
        )
        new_category_titles = self._leading().filter(
            "NOT array_contains(categories, category)"
        )
        candidates = union_all(
            [seen_category_titles, new_category_titles.withColumn("seen", lit(0))]
        )
        preference = expr(
            f"(seen + {PRIOR_TITLES} * general) / (seen_in_all + {PRIOR_TITLES})"
        )
        return self._best(candidates.withColumn("score", preference * col("within")))

    def popular(self) -> DataFrame:
        """Return the popularity baseline: each customer's unseen titles with the most viewers."""
        return self._best(self._leading().withColumn("score", col("viewers")))

    def hit_rates(
        self, holdout_views: DataFrame, *recommendation_dfs: DataFrame
    ) -> tuple[float | None, ...]:
        """Return each recommendation set's hit rate among customers who later watch an unseen title."""
        holdout_titles = holdout_views.groupBy("customer_id").agg(
            collect_set("content_id").alias("later")
        )
        new_titles = array_except("later", "titles").alias("new")
        customers = holdout_titles.join(self._histories, "customer_id").select(
            "customer_id", new_titles
        )
        hit_rate_exprs = []
        for i, df in enumerate(recommendation_dfs):
            titles = collect_list("content_id").alias(f"list_{i}")
            recommended_titles = df.groupBy("customer_id").agg(titles)
            customers = customers.join(recommended_titles, "customer_id", "left")
            hit_rate_exprs.append(f"avg(INT(arrays_overlap(new, list_{i}) IS TRUE))")
        return tuple(
            customers.filter("size(new) > 0").selectExpr(*hit_rate_exprs).first()
        )

    def _leading(self) -> DataFrame:
        """Return each customer's top `k` unseen titles by overall popularity."""
        unseen_ranks = self._histories.select(
            "customer_id",
            size("positions").alias("seen_in_all"),
            col("tastes.category").alias("categories"),
            self._first_unseen("positions").alias("position"),
        )
        return lookup(unseen_ranks, self._charts, "position", "inner")

    def _first_unseen(self, seen_ranks_col: str) -> Column:
        candidate_ranks = sequence(lit(1), size(seen_ranks_col) + self.k)
        return explode(
            F.slice(array_except(candidate_ranks, seen_ranks_col), 1, self.k)
        )

    def _best(self, scored: DataFrame) -> DataFrame:
        top_titles = top_k(
            scored, self.k, [desc("score"), "content_id"], per=["customer_id"]
        )
        return top_titles.select("customer_id", "position", "content_id", "score")


def _charts(interactions: DataFrame, titles: DataFrame) -> DataFrame:
    """Rank titles by viewer count, both overall (`position`) and within their category (`place`)."""
    viewer_counts = interactions.groupBy("content_id").agg(count("*").alias("viewers"))
    title_stats = viewer_counts.join(
        titles.select("content_id", "category"), "content_id"
    )
    ranked = with_running_total(title_stats, [desc("viewers"), "content_id"], "viewers")
    category_window = Window.partitionBy("category")
    category_total = F.sum("viewers").over(category_window)
    return ranked.withColumn("everyone", ranked.agg(F.sum("viewers")).scalar()).select(
        *title_stats.columns,
        col("position").cast("int"),
        row_number().over(category_window.orderBy("position")).alias("place"),
        (col("viewers") / category_total).alias("within"),
        (category_total / col("everyone")).alias("general"),
    )


def _histories(ranked_interactions: DataFrame) -> DataFrame:
    """Collect each customer's `titles`, their overall ranks (`positions`) and their ranks by category."""
    partitioned = ranked_interactions.repartition("customer_id")
    per_category = partitioned.groupBy("customer_id", "category").agg(
        collect_list("content_id").alias("titles"),
        collect_list("position").alias("positions"),
        collect_list("place").alias("places"),
    )
    return per_category.groupBy("customer_id").agg(
        *[flatten(collect_list(name)).alias(name) for name in ("titles", "positions")],
        collect_list(struct("category", "places")).alias("tastes"),
    )
