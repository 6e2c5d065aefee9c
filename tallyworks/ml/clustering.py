"""K-means clustering, and silhouette scores for any clustering using squared Euclidean distance."""

import logging
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrays import squared_distance
from tallyworks.workspace import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

# Approximate size limit for the cluster statistics sent to every task in one pass.
ARRAY_BYTES = 8 * 2**20


def kmeans(
    points: DataFrame, k: int, *, seed: int = 1, max_iterations: int = 100
) -> DataFrame:
    """Fit k-means on `point`, an array of doubles, and add each row's `cluster` and `centre`.

    Cluster ids follow the sort order of the centroids, so the numbering does not depend on initialization.
    """
    if points.isEmpty():
        raise ValueError("there are no rows to train on")
    vectors = points.withColumn("_vector", array_to_vector(F.col("point")))
    # Use the row solver: Spark's block solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(
        featuresCol="_vector",
        predictionCol="_found",
        k=k,
        seed=seed,
        maxIter=max_iterations,
        solver="row",
    )
    model = estimator.fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    sorted_centroids = sorted(centroids)
    log.info("cluster centres %s", sorted_centroids)
    cluster = F.get(
        F.lit([sorted_centroids.index(centroid) for centroid in centroids]), "_found"
    )
    clustered = (
        model.transform(vectors)
        .withColumn("cluster", cluster)
        .drop("_vector", "_found")
    )
    return clustered.withColumn("centre", F.get(F.lit(sorted_centroids), "cluster"))


def silhouette_scores(points: DataFrame) -> DataFrame:
    """Compute `silhouette` for rows with a unique `id`, a `cluster` and a `point`; null if there is only one cluster.

    The score is (b - a) / max(a, b), where a is the mean squared distance to the other points in the same cluster
    and b is the smallest such mean to another cluster. It is 0 for a singleton cluster or when a and b are both 0.

    Pairwise distances are not needed: the mean squared distance from x to a cluster is |x - centroid|^2 plus the
    cluster's `spread`. Cluster statistics are attached to the points as a single array to avoid shuffling the
    points. If the statistics exceed `ARRAY_BYTES`, they are processed in multiple batches.
    """
    cluster_stats, metrics = checkpoint_with_metrics(
        _compute_cluster_stats(points), bytes=F.sum(8 * F.size("centre") + 64)
    )
    num_batches = max(1, ceil((metrics["bytes"] or 0) / ARRAY_BYTES))

    def compute_distances(stats: Column) -> Column:
        mean = squared_distance(F.col("point"), stats["centre"]) + stats["spread"]
        is_same_cluster = stats["cluster"] == F.col("cluster")
        size = stats["size"]
        mean_excluding_self = F.try_divide(mean * size, size - 1)
        return F.struct(
            F.when(is_same_cluster, mean_excluding_self).alias("a"),
            F.when(~is_same_cluster, mean).alias("b"),
        )

    distances = points.select("id", "cluster", "point").withColumns(
        dict.fromkeys("ab", F.lit(None).cast("double"))
    )
    for batch_idx in range(num_batches):
        batch_stats = cluster_stats.filter(
            F.pmod(F.xxhash64("cluster"), num_batches) == batch_idx
        ).agg(F.collect_list(F.struct("*")))
        with_stats = (checkpoint(distances) if batch_idx else distances).withColumn(
            "others", batch_stats.scalar()
        )
        min_distances = {
            name: F.least(name, F.array_min(f"others.{name}")) for name in "ab"
        }
        distances = (
            with_stats.withColumn("others", F.transform("others", compute_distances))
            .withColumns(min_distances)
            .drop("others")
        )
    a, b = F.col("a"), F.col("b")
    score = F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))
    return distances.select(
        "id", "cluster", F.when(b.isNotNull(), score).alias("silhouette")
    )


def _compute_cluster_stats(points: DataFrame) -> DataFrame:
    """Compute each cluster's `size`, `centre` and `spread` (mean squared distance to the centroid)."""
    # Clamp the mean to [min, max]: rounding error could otherwise give identical values a nonzero distance to it.
    mean = F.least(F.greatest(F.avg("value"), F.min("value")), F.max("value"))
    axis_stats = (
        points.select("cluster", F.posexplode("point").alias("axis", "value"))
        .groupBy("cluster", "axis")
        .agg(
            F.count("*").alias("size"),
            mean.alias("mean"),
            F.var_pop("value").alias("variance"),
        )
    )
    centroid = F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"]
    return axis_stats.groupBy("cluster").agg(
        F.max("size").alias("size"),
        centroid.alias("centre"),
        F.sum("variance").alias("spread"),
    )
