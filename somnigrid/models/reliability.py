"""Reliability ranking of heart-rate sources without a ground-truth reference."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.clocks import MINUTE
from somnigrid.functions.expressions import exprs
from somnigrid.heart_rate.seconds import SOURCES, compute_bucket_medians
from somnigrid.models.parameters import create_result_df
from somnigrid.sources.study import open_study

MIN_SOURCES = 3

# Maps a set of sources to the number of minutes with exactly that set and the sums of their pairwise value products.
Moments = Mapping[tuple[str, ...], tuple[int, np.ndarray]]


def _compute_moments(minutes_df: DataFrame) -> Moments:
    """Compute second moments in one pass. Eight sources yield at most 256 sets of 64 sums, regardless of study size.

    Subtracting each minute's minimum keeps the sums small and preserves the differences between values.
    """
    products_df = (
        minutes_df.selectExpr(
            "rates.source AS sources",
            "transform(rates.bpm, bpm -> bpm - array_min(rates.bpm)) AS above",
        )
        .selectExpr("*", "posexplode(above) AS (i, a)")
        .selectExpr("sources", "i", "a", "posexplode(above) AS (j, b)")
        .groupBy("sources", "i", "j")
        .agg(*exprs("count(*) AS n", "sum(a * b) AS total"))
    )
    moments: dict[tuple[str, ...], tuple[int, np.ndarray]] = {}
    for sources, i, j, n, total in products_df.collect():
        moments.setdefault(tuple(sources), (n, np.zeros((len(sources), len(sources)))))[
            1
        ][i, j] = total
    return moments


def estimate_source_weights(
    moments: Moments, iterations: int
) -> list[tuple[str, int, float, float]]:
    """Return each source with its minute count, RMS error against the consensus, and normalised weight."""
    source_indices = {
        sources: [SOURCES.index(source) for source in sources]
        for sources in sorted(moments)
    }
    minute_counts, weights, mse = (
        np.zeros(len(SOURCES), dtype=int),
        np.ones(len(SOURCES)),
        np.zeros(len(SOURCES)),
    )
    for sources, indices in source_indices.items():
        minute_counts[indices] += moments[sources][0]
    for _ in range(iterations):
        squared_errors = np.zeros(len(SOURCES))
        for sources, indices in source_indices.items():
            residual_matrix = (
                np.eye(len(indices)) - weights[indices] / weights[indices].sum()
            )
            squared_errors[indices] += np.diag(
                residual_matrix @ moments[sources][1] @ residual_matrix.T
            )
        mse = np.maximum(squared_errors, 0) / np.maximum(minute_counts, 1)
        weights = (minute_counts > 0) / (1 + mse)
    return [
        (
            source,
            minute_counts[i],
            np.sqrt(mse[i]),
            weights[i] / weights[minute_counts > 0].sum(),
        )
        for i, source in enumerate(SOURCES)
        if minute_counts[i]
    ]


def source_reliability(
    spark: SparkSession, study_dir: str, iterations: int = 10
) -> DataFrame:
    """Iteratively reweight each source by its error against the weighted consensus of all sources.

    The squared distance from a weighted mean is a quadratic form in the minute's values, so the data is scanned
    once for its second moments rather than once per iteration.
    """
    minutes_df = compute_bucket_medians(open_study(spark, study_dir), MINUTE).filter(
        f"size(rates) >= {MIN_SOURCES}"
    )
    source_stats = estimate_source_weights(_compute_moments(minutes_df), iterations)
    return create_result_df(
        spark,
        source_stats,
        "source STRING, minute_count BIGINT, rms_error DOUBLE, weight_share DOUBLE",
    )
