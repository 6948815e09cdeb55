"""Clustering of junctions by their daily traffic profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctionflow.config import TIME_ZONE
from junctionflow.distributed.concurrency import run_concurrently
from junctionflow.functions.clock import HOURS_OF_DAY, local_hour
from junctionflow.functions.traffic import has_valid_count
from junctionflow.operators.dashboard import hourly_map_to_array, collect_hourly_map
from junctionflow.sources.scratch import materialize


def build_daily_profiles(
    readings: DataFrame, min_hours: int = 20, zone: str = TIME_ZONE
) -> DataFrame:
    """Return each sensor's 24 hourly mean counts, normalized to sum to 1.

    Sensors with no traffic or covering fewer than `min_hours` hours of the day are excluded.
    """
    means = hourly_map_to_array(F.col("hourly"), F.lit(0.0))
    shares = F.transform(means, lambda mean: mean / F.col("total"))
    return (
        readings.filter(has_valid_count())
        .groupBy("sensor_id", local_hour("event_time", zone).alias("hour"))
        .agg(F.avg("vehicle_count").alias("mean_count"))
        .groupBy("sensor_id")
        .agg(
            collect_hourly_map(F.col("mean_count")).alias("hourly"),
            F.sum("mean_count").alias("total"),
        )
        .filter((F.size("hourly") >= min_hours) & (F.col("total") > 0))
        .select("sensor_id", shares.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Add each profile's k-means `cluster` and its Euclidean `distance` from the centroid.

    K-means can converge to a poor local optimum, so the lowest-cost seeded run is kept.
    """
    points = materialize(profiles).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    if len(points.select("profile").distinct().take(2)) < 2:
        clustered = points.withColumn("cluster", F.lit(0))
    else:
        estimators = [
            KMeans(k=num_clusters, seed=seed, predictionCol="cluster")
            for seed in range(num_runs)
        ]
        models = run_concurrently(
            points.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )

    centroid = F.array(*[F.avg(F.col("profile")[hour]) for hour in HOURS_OF_DAY])
    # Safe to broadcast: one row per cluster.
    centroids = F.broadcast(clustered.groupBy("cluster").agg(centroid.alias("centre")))
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "cluster").select(
        "sensor_id", "profile", "cluster", distance.alias("distance")
    )
