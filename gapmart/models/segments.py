"""Company segmentation: k-means on women's share of the workforce, top management and the board."""

from collections.abc import Callable

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    when,
)

from gapmart.errors import NotConvergedError
from gapmart.functions.numbers import safe_share, null_if_out_of_range
from gapmart.operators.staging import checkpoint, checkpoint_with_aggregates

FEATURE_COLUMNS = ("workforce_pct", "management_pct", "board_pct")
NUM_SEGMENTS = 5

_GRID_STEP_PCT = 2.0
_GRID_TOLERANCE_PCT = 0.2
_CONVERGED_FRACTION = 0.99
_MAX_ITERATIONS = 100


def segment_companies(
    statements: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return the three shares and the `segment` of each cleaned statement that has all three.

    Segments are numbered from the lowest representation of women to the highest. Most k-means
    iterations run on a grid of weighted cells, whose size is bounded regardless of data volume.
    A few passes over the full dataset then refine the centroids.
    """
    men, women = (when(col(sex) >= 0, col(sex)) for sex in ("men", "women"))
    shares = statements.select(
        "line_no",
        (100 * safe_share(women, men)).alias("workforce_pct"),
        *[
            null_if_out_of_range(col(feature)).alias(feature)
            for feature in FEATURE_COLUMNS[1:]
        ],
    )
    points = checkpoint(shares).dropna()
    centroids = _init_centroids_from_grid(points, num_segments)
    if not centroids:
        return points.withColumn("segment", lit(1))
    centroids = _refine_centroids(points, centroids, num_segments)
    sorted_cluster_ids = lit((np.argsort(np.sum(centroids, axis=1)) + 1).tolist())
    segment = array_position(sorted_cluster_ids, _nearest_centroid(centroids))
    return points.withColumn("segment", segment.cast("int"))


def _init_centroids_from_grid(points: DataFrame, num_segments: int) -> list[np.ndarray]:
    grid = points.groupBy(
        *[floor(col(feature) / _GRID_STEP_PCT) for feature in FEATURE_COLUMNS]
    ).agg(count("*").alias("weight"), _aggregate_features(avg).alias("mean"))
    cells, stats = checkpoint_with_aggregates(
        grid.select("weight", "mean"), cells=count("*")
    )
    if stats["cells"] <= num_segments:
        return [np.array(cell.mean) for cell in cells.collect()]
    kmeans = KMeans(
        k=num_segments,
        weightCol="weight",
        tol=_GRID_TOLERANCE_PCT,
        maxIter=_MAX_ITERATIONS,
        seed=1,
    )
    return kmeans.fit(
        cells.withColumn("features", array_to_vector("mean"))
    ).clusterCenters()


def _refine_centroids(
    points: DataFrame, centroids: list[np.ndarray], num_segments: int
) -> list[np.ndarray]:
    """Run Lloyd's algorithm until almost no points change cluster."""
    previous = None
    for _ in range(_MAX_ITERATIONS):
        is_unchanged = (
            _nearest_centroid(centroids) == _nearest_centroid(previous)
            if previous
            else lit(False)
        )
        cluster_stats = points.groupBy(
            _nearest_centroid(centroids).alias("segment")
        ).agg(
            count("*").alias("rows"),
            count_if(is_unchanged).alias("stayed"),
            _aggregate_features(avg).alias("mean"),
            _aggregate_features(lambda feature: F.max(feature) - F.min(feature)).alias(
                "extent"
            ),
        )
        clusters = sorted(cluster_stats.collect())
        if sum(c.stayed for c in clusters) >= _CONVERGED_FRACTION * sum(
            c.rows for c in clusters
        ):
            return previous
        if len(clusters) < num_segments and any(
            max(cluster.extent) > 0 for cluster in clusters
        ):
            previous, centroids = None, _split_widest_cluster(clusters)
        else:
            previous = [centroids[cluster.segment - 1] for cluster in clusters]
            centroids = [np.array(cluster.mean) for cluster in clusters]
    raise NotConvergedError(f"the segments did not settle in {_MAX_ITERATIONS} passes")


def _split_widest_cluster(clusters: list[Row]) -> list[np.ndarray]:
    """Return the cluster means, splitting the widest cluster's in two along its widest axis."""
    *others, widest = sorted(clusters, key=lambda cluster: max(cluster.extent))
    offset = (
        np.eye(len(FEATURE_COLUMNS))[np.argmax(widest.extent)]
        * max(widest.extent)
        / 100
    )
    return [
        *(np.array(cluster.mean) for cluster in others),
        widest.mean - offset,
        widest.mean + offset,
    ]


def _aggregate_features(agg_func: Callable[[str], Column]) -> Column:
    return array(*[agg_func(feature) for feature in FEATURE_COLUMNS])


def _nearest_centroid(centroids: list[np.ndarray]) -> Column:
    """Return the 1-based index of the centroid nearest to the row's point."""
    squared_distances = [
        sum(
            F.pow(col(feature) - float(coord), 2)
            for feature, coord in zip(FEATURE_COLUMNS, centroid)
        )
        for centroid in centroids
    ]
    distances = array(*squared_distances)
    return array_position(distances, array_min(distances)).cast("int")
