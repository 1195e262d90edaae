"""Cluster segments by their normalized yearly ticket counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.operators.materialize import checkpoint_with_metrics
from curbtally.operators.yearly import count_by_year, year_columns
from curbtally.plans.tickets import read_clean_tagged_tickets


def cluster_profiles(
    counts: DataFrame, num_clusters: int = 6, min_tickets: int = 20, seed: int = 0
) -> DataFrame:
    """Run k-means on each year's share of a segment's tickets, for segments with at least ``min_tickets``.

    Returns each segment's ``cluster_id`` and its ``distance`` from the cluster centroid.
    """
    year_cols = year_columns()
    eligible = counts.filter(F.col("tickets") >= min_tickets)
    profiles, metrics = checkpoint_with_metrics(
        eligible.withColumns(
            {name: F.col(name) / F.col("tickets") for name in year_cols}
        ),
        rows=F.count("*"),
    )
    vectors = profiles.withColumn("features", array_to_vector(F.array(year_cols)))
    if metrics["rows"]:
        # The block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters,
            predictionCol="cluster_id",
            maxIter=40,
            tol=2e-3,
            seed=seed,
            solver="row",
        )
        clustered = kmeans.fit(vectors).transform(vectors)
    else:
        clustered = vectors.withColumn("cluster_id", F.lit(0))
    centroids = clustered.groupBy("cluster_id").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in year_cols)
    )
    squared_distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in year_cols)
    return clustered.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "physicalid", "tickets", "cluster_id", f"sqrt({squared_distance}) AS distance"
    )


def segment_trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tagged segments with at least 20 tickets into at most six clusters by yearly trend.

    ``distance`` is the Euclidean distance between a segment's yearly shares and its cluster centroid.
    """
    return cluster_profiles(
        count_by_year(read_clean_tagged_tickets(spark, data_dir), ["physicalid"])
    )
