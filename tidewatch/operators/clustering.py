"""k-means with deterministic initialization, so results are reproducible and never worse than equal-frequency bins."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.measures import row_count
from tidewatch.operators.ordered import with_running_aggregates
from tidewatch.plans.slices import slice_hot_keys
from tidewatch.storage import materialize

CLUSTER_COL = "cluster_no"
MAX_ITERATIONS = 1000

Centroid = Sequence[float]


def k_means(
    df: DataFrame, key: str, feature_cols: Sequence[str], k: int, tolerance: float
) -> DataFrame:
    """Add ``cluster_no`` to rows with a unique ``key``: ``k`` non-empty clusters, at most one per distinct point.

    Clusters start as equal-frequency bins along the first feature. Rows are then reassigned to the nearest centroid
    until no row is more than ``tolerance`` closer to another one. Only centroids are collected to the driver.
    """
    points_df = materialize(df)
    num_points, num_distinct = points_df.agg(
        F.count("*"), F.count_distinct(*feature_cols)
    ).first()
    k = min(k, num_distinct)
    if k <= 1:
        return points_df.withColumn(CLUSTER_COL, F.lit(0))

    centroids = _compute_centroids(
        _assign_initial_clusters(points_df, [*feature_cols, key], num_points, k),
        feature_cols,
    )
    for _ in range(MAX_ITERATIONS):
        while len(centroids) < k:
            min_distance = F.array_min(_distances(feature_cols, centroids))
            centroids.append(
                points_df.orderBy(min_distance.desc(), key)
                .select(*feature_cols)
                .first()
            )
        distances = F.col("_distances")
        nearest = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
        assigned_df = points_df.withColumn(
            "_distances", _distances(feature_cols, centroids)
        ).withColumn(CLUSTER_COL, nearest)
        previous_centroids = centroids
        centroids = _compute_centroids(assigned_df, feature_cols)
        if (
            len(centroids) == k
            and 2 * max(map(math.dist, previous_centroids, centroids)) < tolerance
        ):
            return assigned_df.drop("_distances")
    raise RuntimeError(f"The clusters did not settle in {MAX_ITERATIONS} passes.")


def _assign_initial_clusters(
    points_df: DataFrame, order_cols: Sequence[str], num_points: int, k: int
) -> DataFrame:
    ranked_df = with_running_aggregates(
        slice_hot_keys(points_df, [], order_cols), {"_rank": row_count()}
    ).rows
    bin_size, remainder = divmod(num_points, k)
    bin_ends = (i * bin_size + min(i, remainder) for i in range(1, k))
    return ranked_df.withColumn(
        CLUSTER_COL, sum((F.col("_rank") > end).cast("int") for end in bin_ends)
    )


def _compute_centroids(
    assigned_df: DataFrame, feature_cols: Sequence[str]
) -> list[Centroid]:
    # Clamp to the cluster's range so that the mean of identical points is exact despite floating-point rounding.
    means = (
        F.least(F.greatest(F.avg(name), F.min(name)), F.max(name))
        for name in feature_cols
    )
    return [
        centroid
        for _, *centroid in sorted(
            assigned_df.groupBy(CLUSTER_COL).agg(*means).collect()
        )
    ]


def _distances(feature_cols: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    def euclidean_distance(centroid: Centroid) -> Column:
        return reduce(
            F.hypot,
            (
                F.abs(F.col(name) - coordinate)
                for name, coordinate in zip(feature_cols, centroid)
            ),
        )

    return F.array(*map(euclidean_distance, centroids))
