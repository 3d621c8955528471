"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, expr, lit, when

from tillhouse.functions import named
from tillhouse.sources.scratch import materialize

MEASURES = ("days_since_last_order", "total_orders", "lifetime_revenue")
FEATURES = [f"log1p(greatest({measure}, 0))" for measure in MEASURES]


def customer_rfm_clusters(
    dim_customers: DataFrame, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each buyer to a k-means cluster. Clusters are numbered from 1 by ascending mean revenue.

    The result has fewer clusters than requested only if there are too few distinct points.
    """
    buyers = materialize(
        dim_customers.filter("total_orders > 0")
        .select("customer_id", *MEASURES)
        .distinct()
    )
    scaling_stats = _compute_scaling_stats(buyers)
    if not any(stats.varies for stats in scaling_stats):
        return buyers.selectExpr("*", "1 AS cluster_id")

    points = _standardized(buyers, scaling_stats)
    model = KMeans(
        k=clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
    ).fit(points)
    return assign_cluster_ids(model.transform(points), clusters).select(
        *buyers.columns, "cluster_id"
    )


def assign_cluster_ids(clustered: DataFrame, wanted: int) -> DataFrame:
    """Add ``cluster_id``, which numbers the values of ``cluster`` from 1 by ascending mean revenue.

    K-means can return fewer than ``wanted`` clusters. Those with multiple distinct points are then split to add more.
    """
    summaries = _summarize_clusters(clustered)
    while len(summaries) < wanted and (
        splittable := [row for row in summaries if row.lowest != row.highest]
    ):
        is_split_point = col("point") == lit(splittable[0].highest)
        new_cluster = max(row.cluster for row in summaries) + 1
        clustered = clustered.withColumn(
            "cluster", when(is_split_point, new_cluster).otherwise(col("cluster"))
        )
        summaries = _summarize_clusters(clustered)
    by_revenue = ", ".join(str(row.cluster) for row in summaries)
    return clustered.selectExpr(
        "*", f"CAST(array_position(array({by_revenue}), cluster) AS INT) AS cluster_id"
    )


def _compute_scaling_stats(buyers: DataFrame) -> Row:
    """Return each feature's mean, stddev and whether it varies, as rounding can give a constant a nonzero stddev."""
    stats_template = "struct(avg({0}) AS mean, stddev_pop({0}) AS spread, min({0}) < max({0}) AS varies)"
    return buyers.selectExpr(*map(stats_template.format, FEATURES)).first()


def _standardized(buyers: DataFrame, scaling_stats: Row) -> DataFrame:
    """Add the features, scaled to mean 0 and variance 1, as the array ``point`` and the vector ``features``."""
    scaled_features = [
        (expr(feature) - stats.mean) / stats.spread if stats.varies else lit(0.0)
        for feature, stats in zip(FEATURES, scaling_stats)
    ]
    return buyers.withColumn("point", array(scaled_features)).withColumn(
        "features", array_to_vector("point")
    )


def _summarize_clusters(clustered: DataFrame) -> list[Row]:
    """Collect one row per cluster with its minimum and maximum point, sorted by ascending mean revenue."""
    summary = clustered.groupBy("cluster").agg(
        *named(
            revenue="avg(lifetime_revenue)", lowest="min(point)", highest="max(point)"
        )
    )
    return sorted(summary.collect(), key=lambda row: (row.revenue, row.lowest))
