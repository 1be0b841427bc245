"""Viewer segmentation using k-means on each viewer's share of watch time per content kind."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, lit, struct, when

from viewlake.functions.numbers import total
from viewlake.operators.joins import lookup
from viewlake.scratch import materialize

CONTENT_KINDS = ("episode", "film", "clip", "live")
SHARE_COLUMNS = tuple(f"{kind}_share" for kind in CONTENT_KINDS)
NUM_SEGMENTS = 5

Point = list[float]


def compute_viewing_shares(watchings: DataFrame, contents: DataFrame) -> DataFrame:
    """Return the fraction of each viewer's watch time spent on each content kind."""
    content_kinds = contents.filter(col("kind").isin(*CONTENT_KINDS)).select(
        col("id").alias("content_id"), "kind"
    )
    valid_watchings = watchings.filter(
        col("user_id").isNotNull() & (col("watched_s") > 0)
    )
    shares = (
        total(when(col("kind") == kind, col("watched_s"))) / F.sum("watched_s")
        for kind in CONTENT_KINDS
    )
    return (
        lookup(valid_watchings, content_kinds, ["content_id"], "inner")
        .groupBy("user_id")
        .agg(*(share.alias(name) for share, name in zip(shares, SHARE_COLUMNS)))
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's index, ``segment``."""

    def squared_distance(centroid: Point) -> Column:
        return sum(
            (col(name) - value) * (col(name) - value)
            for name, value in zip(SHARE_COLUMNS, centroid)
        )

    candidates = (
        struct(
            squared_distance(centroid).alias("distance"), lit(index).alias("segment")
        )
        for index, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _reseed_empty_clusters(
    viewers: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Reseed any clusters that k-means left empty, using the points farthest from their nearest centroid."""
    while True:
        farthest_points = (
            viewers.select(
                array(*SHARE_COLUMNS).alias("point"),
                _nearest_centroid(centroids).alias("nearest"),
            )
            .groupBy("nearest.segment")
            .agg(F.max(struct("nearest.distance", "point")).alias("worst"))
            .collect()
        )
        centroids = [centroids[row.segment] for row in sorted(farthest_points)]
        distance, point = max(row.worst for row in farthest_points)
        if len(centroids) == k or distance == 0:
            return centroids
        centroids.append(point)


def segment_viewers(
    shares: DataFrame, k: int = NUM_SEGMENTS, seed: int = 7
) -> DataFrame:
    """Add each viewer's zero-based ``segment``. All ``k`` segments are used given at least ``k`` distinct points."""
    viewers = materialize(shares)
    if viewers.isEmpty():
        return viewers.withColumn("segment", lit(0))
    features_df = viewers.select(
        array_to_vector(array(*SHARE_COLUMNS)).alias("features")
    )
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-3).fit(features_df)
    centroids = _reseed_empty_clusters(
        viewers, sorted(centroid.tolist() for centroid in model.clusterCenters()), k
    )
    return viewers.withColumn("segment", _nearest_centroid(centroids)["segment"])
