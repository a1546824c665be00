"""Cluster sites by their normalized workday load shape, independent of total consumption."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from wattledger.errors import IntegrityError
from wattledger.functions import arrays, clock
from wattledger.functions.cells import finite_or_null
from wattledger.session import checkpoint

_ATTEMPTS = 10
_MAX_ITERATIONS = 500


def compute_weekday_load_shapes(readings: DataFrame, zone: str) -> DataFrame:
    """Return each meter's 48 half-hourly workday averages, normalized by their mean. Meters missing a slot are dropped."""
    slot_means_df = (
        readings.filter(clock.is_workday(clock.local_day("interval_end", zone)))
        .groupBy("meter_id", clock.slot_of_day("interval_end", zone).alias("slot"))
        .agg(avg("kwh").alias("kwh"))
    )
    return (
        slot_means_df.groupBy("meter_id")
        .agg(
            sort_array(collect_list(struct("slot", "kwh"))).alias("day"),
            finite_or_null(avg("kwh")).alias("mean"),
        )
        .filter((F.size("day") == clock.SLOTS_PER_DAY) & (col("mean") > 0))
        .selectExpr("meter_id", "transform(day, slot -> slot.kwh / mean) AS shape")
    )


def _fit_kmeans(features_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed if a cluster is empty or the fit does not converge."""
    for attempt in range(_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=3 + attempt,
            maxIter=_MAX_ITERATIONS,
            tol=1e-9,
        )
        model = kmeans.fit(features_df)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_non_empty == num_clusters and model.summary.numIter < _MAX_ITERATIONS:
            return model
    raise IntegrityError(
        f"{_ATTEMPTS} runs of k-means gave no {num_clusters} settled clusters with a meter in each"
    )


def cluster_shapes(
    shapes_df: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Add each meter's ``cluster_no`` and its Euclidean ``distance`` from the cluster centroid."""
    features_df = checkpoint(shapes_df).withColumn(
        "features", array_to_vector(col("shape"))
    )
    num_clusters = features_df.select("shape").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return features_df.selectExpr(
            "meter_id", "shape", "0 AS cluster_no", "0D AS distance"
        )

    clustered_df = (
        _fit_kmeans(features_df, num_clusters, seed)
        .transform(features_df)
        .withColumnRenamed("prediction", "cluster_no")
    )
    centroids_df = (
        clustered_df.select("cluster_no", posexplode("shape"))
        .groupBy("cluster_no", "pos")
        .agg(avg("col").alias("mean"))
        .groupBy("cluster_no")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre"))
    )
    squared_diffs = zip_with(
        "shape", "centre", lambda value, mean: (value - mean) * (value - mean)
    )
    return clustered_df.join(broadcast(centroids_df), "cluster_no").select(
        "meter_id",
        "shape",
        "cluster_no",
        sqrt(arrays.total(squared_diffs)).alias("distance"),
    )
