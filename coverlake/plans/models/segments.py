"""Customer risk segmentation using k-means clustering."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    get,
    lit,
    stddev_pop,
    struct,
)

from coverlake.functions.repairs import is_possible_credit_score
from coverlake.plans.book import Book
from coverlake.sources.scratch import materialize

FEATURE_COLUMNS = ("age", "credit_score", "claims_history")

# Convergence threshold: the maximum centroid shift, in standard deviations.
TOLERANCE = 0.01
SEED = 7

Point = list[float]


def customer_segments(spark: SparkSession, source: str, segments: int = 5) -> DataFrame:
    """Cluster customers into segments (five by default) by age, credit score and claims history.

    All three features are small integers. Clustering runs on their distinct combinations, weighted
    by customer count, so an iteration costs about the same for a million customers as for billions.
    """
    customers = materialize(
        Book(spark, source)
        .customers(*FEATURE_COLUMNS)
        .where(
            is_possible_credit_score(col("credit_score")) & (col("claims_history") >= 0)
        )
    )
    feature_stats = customers.select(
        [array(avg(c), stddev_pop(c)) for c in FEATURE_COLUMNS]
    ).first()
    standardised = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
    ]
    customer_features = customers.withColumn("point", array(*standardised))
    points = materialize(
        customer_features.groupBy("point").agg(count("*").alias("weight"))
    )

    centroids, means = _refine_centroids(
        points, _fit_initial_centroids(points, segments), segments
    )
    segment = _nearest_centroid(centroids)["segment"]
    squared_distance = get(array(*map(_squared_distance, means)), segment)
    return customer_features.select(
        *customers.columns,
        segment.alias("segment"),
        squared_distance.alias("squared_distance")
    )


def _fit_initial_centroids(points: DataFrame, segments: int) -> list[Point]:
    sample_points = sorted(row.point for row in points.take(segments + 1))
    if len(sample_points) <= segments:
        return sample_points or [[0.0] * len(FEATURE_COLUMNS)]
    vectors = points.select(array_to_vector(col("point")).alias("features"), "weight")
    kmeans = KMeans(
        k=segments, weightCol="weight", tol=TOLERANCE, maxIter=100, seed=SEED
    )
    return sorted(
        centroid.tolist() for centroid in kmeans.fit(vectors).clusterCenters()
    )


def _refine_centroids(
    points: DataFrame, centroids: list[Point], segments: int
) -> tuple[list[Point], list[Point]]:
    """Return converged centroids with no empty clusters, and the exact mean of each cluster.

    MLlib guarantees neither. An empty cluster is reseeded with the point farthest from its centroid.
    """
    while True:
        nearest = _nearest_centroid(centroids)
        weighted_sums = [
            F.sum(col("point")[axis] * col("weight"))
            for axis in range(len(FEATURE_COLUMNS))
        ]
        clusters = sorted(
            points.groupBy(nearest["segment"])
            .agg(
                array(
                    *[axis_sum / F.sum("weight") for axis_sum in weighted_sums]
                ).alias("mean"),
                F.max(struct(nearest["distance"], "point")).alias("worst"),
                count("*").alias("points"),
            )
            .collect()
        )
        means = [cluster.mean for cluster in clusters] or centroids
        reseed_candidates = [
            cluster.worst for cluster in clusters if cluster.points > 1
        ]
        if len(means) < segments and reseed_candidates:
            centroids = [*means, max(reseed_candidates).point]
        elif (
            len(means) == len(centroids)
            and max(map(math.dist, centroids, means)) <= TOLERANCE
        ):
            return centroids, means
        else:
            centroids = means


def _squared_distance(centre: Point) -> Column:
    return sum((col("point")[axis] - value) ** 2 for axis, value in enumerate(centre))


def _nearest_centroid(centroids: list[Point]) -> Column:
    candidates = [
        struct(
            _squared_distance(centroid).alias("distance"), lit(segment).alias("segment")
        )
        for segment, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))
