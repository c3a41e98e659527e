"""Usage segmentation: k-means clustering on each identifier's event type distribution."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tallyhour.execution import cached, create_local_df, materialize
from tallyhour.schemas import BIGINT, IDENTIFIER, INT, STRING, columns

MODEL_SCHEMA = columns(
    segment=INT,
    identifiers=BIGINT,
    event_types=ArrayType(STRING),
    mean=ArrayType(DoubleType()),
)

# The fit has converged when at most this fraction of identifiers is closer to another segment's mean.
_REASSIGNMENT_TOLERANCE = 0.005
_SEED = 7


@dataclass(frozen=True)
class Segmentation:
    """The fitted `model` (one row per segment) and its `members` (one row per identifier)."""

    model: DataFrame
    members: DataFrame


def segment_identifiers(
    events: DataFrame, num_segments: int = 4, num_types: int = 10
) -> Segmentation:
    """Cluster identifiers by the fraction of their events in each of the `num_types` most frequent event types.

    Identifiers are weighted equally, and no segment is empty if there are at least `num_segments` distinct
    distributions. Each member row has its `event_count`, `segment` and `distance` from the segment's mean.
    """
    with cached(
        events.filter(F.col(IDENTIFIER).isNotNull())
        .groupBy(IDENTIFIER, "event_type")
        .count()
    ) as counts:
        totals = (
            counts.filter(F.col("event_type").isNotNull())
            .groupBy("event_type")
            .agg(F.sum("count").alias("events"))
        )
        top_types = [
            row.event_type
            for row in totals.orderBy(F.desc("events"), "event_type").take(num_types)
        ]
        type_counts = [
            F.sum(F.when(F.col("event_type") == name, F.col("count")).otherwise(0))
            for name in top_types
        ]
        distribution = F.array(*[count / F.sum("count") for count in type_counts]).cast(
            "array<double>"
        )
        profiles = counts.groupBy(IDENTIFIER).agg(
            F.sum("count").alias("event_count"), distribution.alias("mix")
        )
        profiles = materialize(profiles, "profiles")

    with cached(profiles.groupBy("mix").agg(F.count("*").alias("weight"))) as points:
        centroids, means, sizes = _run_kmeans(
            points, _init_centroids(points, num_segments)
        )

    model_rows = [
        {
            "segment": segment,
            "identifiers": size,
            "event_types": top_types,
            "mean": mean,
        }
        for segment, (size, mean) in enumerate(zip(sizes, means))
    ]
    distance = F.sqrt(F.get(_compute_squared_distances(means), "segment")).alias(
        "distance"
    )
    members = profiles.withColumn("segment", _find_nearest_centroid(centroids)).select(
        IDENTIFIER, "event_count", "segment", distance
    )
    return Segmentation(
        create_local_df(events.sparkSession, model_rows, MODEL_SCHEMA), members
    )


def _init_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    sample = points.take(num_segments + 1)
    if len(sample) <= num_segments:
        return sorted(row.mix for row in sample)
    kmeans = KMeans(
        k=num_segments, seed=_SEED, weightCol="weight", maxIter=50, tol=1e-3
    )
    model = kmeans.fit(
        points.select(array_to_vector(F.col("mix")).alias("features"), "weight")
    )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    # A duplicate centroid is assigned no points, so `_run_kmeans` reinitializes it like any other empty cluster.
    return centroids + [centroids[-1]] * (num_segments - len(centroids))


def _run_kmeans(
    points: DataFrame, centroids: list[list[float]]
) -> tuple[list[list[float]], list[list[float]], list[int]]:
    """Run Lloyd's algorithm until no segment is empty and reassignments are within tolerance.

    Returns the centroids that define the segments, and the segments' exact means and sizes.
    """
    while centroids:
        assigned = points.withColumn("segment", _find_nearest_centroid(centroids))
        weighted_sums = F.array(
            *[
                F.sum(F.col("mix")[axis] * F.col("weight"))
                for axis in range(len(centroids[0]))
            ]
        )
        segment_stats = sorted(
            assigned.groupBy("segment").agg(F.sum("weight"), weighted_sums).collect()
        )
        sizes = [size for _, size, _ in segment_stats]
        means = [(np.array(total) / size).tolist() for _, size, total in segment_stats]
        if len(means) < len(centroids):
            outliers = points.orderBy(
                F.array_min(_compute_squared_distances(means)).desc(), "mix"
            )
            centroids = means + [
                row.mix for row in outliers.take(len(centroids) - len(means))
            ]
            continue
        num_reassigned = assigned.agg(
            F.sum(
                F.when(
                    _find_nearest_centroid(means) != F.col("segment"), F.col("weight")
                )
            )
        ).first()[0]
        if (num_reassigned or 0) <= _REASSIGNMENT_TOLERANCE * sum(sizes):
            return centroids, means, sizes
        centroids = means
    return [], [], []


def _compute_squared_distances(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("mix", centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(F.lit(centroids).cast("array<array<double>>"), squared_distance)


def _find_nearest_centroid(centroids: list[list[float]]) -> Column:
    indexed_distances = F.transform(
        _compute_squared_distances(centroids),
        lambda sq_dist, index: F.struct(sq_dist, index.alias("index")),
    )
    return F.array_min(indexed_distances)["index"]
