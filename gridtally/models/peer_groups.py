"""Cluster feeders into peer groups by size and physical attributes for benchmarking."""

from __future__ import annotations

from collections.abc import Sequence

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
    expr,
    get,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from gridtally.functions import alias_columns
from gridtally.functions.numeric import finite_or_null
from gridtally.models.technical_loss import FEEDER_FEATURES

Point = Sequence[float]


def peer_groups(
    feeders: DataFrame,
    n_clusters: int = 6,
    seed: int = 7,
    n_partitions: int = 8,
    min_converged_fraction: float = 0.97,
) -> DataFrame:
    """Return the k-means ``peer_group`` and centroid distance of each feeder with valid features.

    Features are standardised first, and clusters are numbered from 1 by their smallest feeder id.
    Distinct feature vectors are hash-partitioned into ``n_partitions`` and sorted, so the seeded
    initialisation and the result do not depend on the input layout. Clusters are refined until at
    least ``min_converged_fraction`` of the feeders are assigned to their nearest cluster mean.
    """
    valid_feeders = feeders.filter(
        expr("connected_customers > 0 AND transformer_count > 0")
        & (finite_or_null("line_length_km") > 0)
    )
    n_feeders, means, stddevs = valid_feeders.agg(
        count("*"),
        array(*map(avg, FEEDER_FEATURES)),
        array(*map(stddev_pop, FEEDER_FEATURES)),
    ).first()
    if not n_feeders:
        return valid_feeders.selectExpr(
            "feeder_id", "1L AS peer_group", "0D AS distance"
        )

    standardised = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(FEEDER_FEATURES, means, stddevs)
    }
    train_df = (
        valid_feeders.groupBy(*FEEDER_FEATURES)
        .count()
        .repartition(n_partitions, *FEEDER_FEATURES)
        .sortWithinPartitions(*FEEDER_FEATURES)
        .withColumn("features", array_to_vector(array(*standardised.values())))
    )
    model = KMeans(
        k=n_clusters, seed=seed, weightCol="count", maxIter=100, tol=0.005
    ).fit(train_df)

    points = valid_feeders.withColumns(standardised)
    centroids, clusters = _reseed_empty_clusters(
        points, [c.tolist() for c in model.clusterCenters()], n_clusters
    )
    while _converged_fraction(points, centroids, clusters) < min_converged_fraction:
        centroids, clusters = _reseed_empty_clusters(
            points, [cluster.mean for cluster in clusters], n_clusters
        )
    min_feeder_ids = sorted(cluster.first_feeder for cluster in clusters)
    peer_group_ids = lit(
        [min_feeder_ids.index(cluster.first_feeder) + 1 for cluster in clusters]
    )
    sq_distances = _squared_distances([cluster.mean for cluster in clusters])
    return points.withColumn("group", _nearest_centroid(centroids)).select(
        "feeder_id",
        get(peer_group_ids, "group").cast("bigint").alias("peer_group"),
        sqrt(get(sq_distances, "group")).alias("distance"),
    )


def _squared_distances(centroids: Sequence[Point]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(FEEDER_FEATURES, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    sq_distances = _squared_distances(centroids)
    return array_position(sq_distances, array_min(sq_distances)).cast("int") - 1


def _converged_fraction(
    points: DataFrame, centroids: Sequence[Point], clusters: Sequence[Row]
) -> float:
    """Return the fraction of points at least as close to their own cluster mean as to any other."""
    sq_distances = _squared_distances([cluster.mean for cluster in clusters])
    is_converged = get(sq_distances, _nearest_centroid(centroids)) <= array_min(
        sq_distances
    )
    return points.agg(avg(is_converged.cast("int"))).first()[0]


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], n_clusters: int
) -> tuple[list[Point], list[Row]]:
    """Reseed empty clusters and return the centroids with a summary row per cluster.

    k-means can leave a cluster empty. Its centroid is dropped and the point farthest from its own
    centroid seeds a new cluster, as long as some cluster still has two distinct points.
    """
    point = array(*FEEDER_FEATURES)
    while True:
        distance_and_point = struct(
            array_min(_squared_distances(centroids)), point.alias("point")
        )
        clusters = sorted(
            points.groupBy(_nearest_centroid(centroids).alias("group"))
            .agg(
                *alias_columns(
                    first_feeder=F.min("feeder_id"),
                    mean=array(*map(avg, FEEDER_FEATURES)),
                    farthest=when(
                        F.min(point) != F.max(point), F.max(distance_and_point)
                    ),
                )
            )
            .collect()
        )
        centroids = [centroids[cluster.group] for cluster in clusters]
        candidates = [cluster.farthest for cluster in clusters if cluster.farthest]
        if len(centroids) == n_clusters or not candidates:
            return centroids, clusters
        centroids.append(max(candidates).point)
