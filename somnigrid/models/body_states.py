"""Cluster the cohort's per-minute records into body states using k-means on movement and heart rate.

With two features, a fixed-size histogram approximates the data almost perfectly. Running many restarts on the
histogram finds a far better optimum than a single run would, and only the final refinement scans the full data.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import fitbit
from somnigrid.functions.clocks import timestamp
from somnigrid.functions.expressions import double, exprs
from somnigrid.models.parameters import to_sql_literal
from somnigrid.physiology.movement import compute_movement
from somnigrid.sources.study import open_study
from somnigrid.storage import checkpoint_to_shared_storage

_FEATURES = {"u": "movement", "v": "bpm"}

# Bins are uniform in asinh(z-score): narrow near the mean and wide in the tails, so an outlier gets its own bin.
# A z-score cannot exceed sqrt(n), so even 10^12 minutes need fewer than 500 bins per feature.
_BINS_PER_UNIT = 16

_NUM_RESTARTS = 24
_MOST_PASSES = 100
_CONVERGENCE_TOLERANCE = 0.001


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Run Lloyd's algorithm once with k-means++ initialization and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    centroids = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
    while (
        len(centroids) < k
        and (
            sampling_weights := weights * squared_distances(centroids).min(axis=1)
        ).any()
    ):
        centroids = np.vstack(
            [
                centroids,
                cells[
                    rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    for _ in range(_MOST_PASSES):
        labels = squared_distances(centroids).argmin(axis=1)
        means = np.array(
            [
                np.average(cells[labels == c], 0, weights[labels == c])
                for c in np.unique(labels)
            ]
        )
        if np.array_equal(means, centroids):
            break
        centroids = means
    return weights @ squared_distances(centroids).min(axis=1), centroids.tolist()


def _nearest_centroid_expr(centroids: list) -> str:
    """Build a SQL struct of the squared ``distance`` to the nearest centroid and its ``cluster`` index."""
    distance_lambda = "(centre, place) -> struct(pow(u - centre[0], 2) + pow(v - centre[1], 2) AS distance, place AS cluster)"
    return f"array_min(transform({to_sql_literal(centroids)}, {distance_lambda}))"


def _standardize_features(minutes_df: DataFrame) -> DataFrame | None:
    """Add the feature z-scores ``u`` and ``v`` and their histogram bins. Return None if the input is empty."""
    stats_exprs = (
        f"array(avg({c}), stddev_pop({c}), min({c}), max({c}))"
        for c in _FEATURES.values()
    )
    count, *feature_stats = minutes_df.selectExpr("count(*)", *stats_exprs).first()
    if not count:
        return None
    columns = []
    for (name, column), (mean, stddev, min_value, max_value) in zip(
        _FEATURES.items(), feature_stats
    ):
        columns.append(
            f"({column} - {double(mean)}) * {double(1 / stddev if min_value < max_value else 0)} AS {name}"
        )
        columns.append(f"floor(asinh({name}) * {_BINS_PER_UNIT}) AS {name}_bin")
    return minutes_df.selectExpr("*", *columns)


def _refine_centroids(
    points_df: DataFrame, centroids: list, k: int
) -> tuple[list, list[int]]:
    """Run Lloyd iterations over the full data until the cluster assignments converge.

    Returns the centroids and their cluster indices in ascending order of heart rate. While there are fewer than ``k``
    clusters, the point farthest from its centroid seeds a new one.
    """
    prev_centroids, order = centroids, []
    for _ in range(_MOST_PASSES):
        clusters = sorted(
            points_df.selectExpr(
                "*",
                f"{_nearest_centroid_expr(centroids)} AS nearest",
                f"{_nearest_centroid_expr(prev_centroids)}.cluster AS was",
            )
            .groupBy("nearest.cluster")
            .agg(
                *exprs(
                    "count(*) AS n",
                    "count_if(nearest.cluster != was) AS moved",
                    "array(avg(u), avg(v)) AS mean",
                    "avg(bpm) AS bpm",
                    "IF(min(u) < max(u) OR min(v) < max(v), max(array(nearest.distance, u, v)), NULL) AS farthest",
                )
            )
            .collect()
        )
        split_candidates = [
            cluster.farthest
            for cluster in clusters
            if cluster.farthest and len(clusters) < k
        ]
        reassigned = sum(cluster.moved for cluster in clusters)
        total = sum(cluster.n for cluster in clusters)
        if (
            reassigned <= _CONVERGENCE_TOLERANCE * total
            and not split_candidates
            and len(order) == len(clusters)
        ):
            break
        prev_centroids = centroids
        order = [
            cluster.cluster
            for cluster in sorted(clusters, key=lambda c: (c.bpm, c.mean))
        ]
        centroids = [cluster.mean for cluster in clusters] + (
            [max(split_candidates)[1:]] if split_candidates else []
        )
    else:
        warnings.warn(
            f"the body states have not settled in {_MOST_PASSES} passes", stacklevel=2
        )
    return prev_centroids, order


def with_states(minutes_df: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """Cluster rows on ``movement`` and ``bpm`` and add ``state_no``, numbered from 1 by ascending mean heart rate."""
    minutes_df = checkpoint_to_shared_storage(minutes_df)
    points_df = _standardize_features(minutes_df)
    if points_df is None:
        return minutes_df.selectExpr("*", "int(NULL) AS state_no")
    histogram = np.array(
        sorted(
            points_df.groupBy("u_bin", "v_bin")
            .agg(*exprs("avg(u)", "avg(v)", "count(*)"))
            .collect()
        )
    )
    rng = np.random.default_rng(seed)
    _, initial_centroids = min(
        _weighted_kmeans(histogram[:, 2:4], histogram[:, 4], k, rng)
        for _ in range(_NUM_RESTARTS)
    )
    centroids, order = _refine_centroids(points_df, initial_centroids, k)
    state_expr = f"int(array_position({to_sql_literal(order)}, bigint({_nearest_centroid_expr(centroids)}.cluster)))"
    return points_df.selectExpr(*minutes_df.columns, f"{state_expr} AS state_no")


def cluster_body_states(
    spark: SparkSession, study_dir: str, states: int = 4
) -> DataFrame:
    """Assign a body state to every minute that has both movement data and a tracker heart rate."""
    study = open_study(spark, study_dir)
    heart_rate_df = fitbit.aggregate_minutes(study["fitbit_rows"]).selectExpr(
        "t", "subject_id", "median_bpm AS bpm"
    )
    minutes_df = compute_movement(study["empatica_acc"]).join(
        heart_rate_df.filter("bpm IS NOT NULL"), ["t", "subject_id"]
    )
    return with_states(minutes_df, states).selectExpr(
        "subject_id", f"{timestamp()} AS minute_ts", "movement", "bpm", "state_no"
    )
