"""Customer segments learned from the mix of categories that each customer watches."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    struct,
    transform,
    when,
)

from playledger.functions.measures import coalesce_zero
from playledger.operators.frames import lookup
from playledger.session import materialize


class TasteClusters(NamedTuple):
    """Each customer's cluster and centroid distance, and each cluster's size and mean profile."""

    members: DataFrame
    clusters: DataFrame


def cluster_tastes(views: DataFrame, k: int = 6, seed: int = 0) -> TasteClusters:
    """Group viewers into `k` clusters by k-means on the share of their views in each category.

    Returns fewer than `k` clusters only if there are fewer than `k` distinct profiles.
    """
    counts = views.groupBy("customer_id", "category").count()
    category_mixes = materialize(
        counts.groupBy("customer_id").agg(
            F.sum("count").alias("views"),
            map_from_entries(collect_list(struct("category", "count"))).alias("mix"),
        )
    )
    category_rows = category_mixes.select(explode(map_keys("mix"))).distinct().collect()
    categories = lit(sorted(name for (name,) in category_rows)).cast("array<string>")
    profile = transform(
        categories, lambda name: coalesce_zero(col("mix")[name]) / col("views")
    )
    customers = category_mixes.select(
        "customer_id",
        "views",
        profile.alias("profile"),
        array_to_vector(profile).alias("features"),
    )

    if category_rows:
        k_means = KMeans(k=k, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster")
        model = k_means.fit(customers)
        assignments = model.transform(customers)
    else:
        assignments = customers.withColumn("cluster", lit(0))
    members, centroids = _fill_empty_clusters(assignments, k)
    mean_profile = map_from_arrays(categories, "mean").alias("mean_profile")
    return TasteClusters(
        members.select("customer_id", "views", "cluster", "distance"),
        centroids.select("cluster", "size", mean_profile),
    )


def _fill_empty_clusters(assignments: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Reseed empty clusters with the farthest outlier profiles; return members and centroids."""
    centroid = vector_to_array(Summarizer.mean(col("features")))
    squared_diffs = (
        "zip_with(profile, mean, (own, usual) -> (own - usual) * (own - usual))"
    )
    distance = expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    while True:
        centroids = materialize(
            assignments.groupBy("cluster").agg(
                count("*").alias("size"),
                centroid.alias("mean"),
                (F.min("profile") != F.max("profile")).alias("mixed"),
            )
        )
        members = lookup(assignments, centroids, "cluster").withColumn(
            "distance", distance
        )
        empty_clusters = set(range(k)) - {
            row.cluster for row in centroids.select("cluster").collect()
        }
        outlier = (
            empty_clusters
            and members.filter("mixed").orderBy(desc("distance"), "profile").first()
        )
        if not outlier:
            return members, centroids
        new_cluster = when(col("profile") == lit(outlier.profile), min(empty_clusters))
        assignments = assignments.withColumn(
            "cluster", new_cluster.otherwise(col("cluster"))
        )
