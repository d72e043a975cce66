"""Heart-rate curves for visualization: a smoothed series from three watches, and simplified chest-strap traces."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import polar
from somnigrid.functions.clocks import timestamp
from somnigrid.functions.expressions import double, exprs
from somnigrid.heart_rate.seconds import WATCHES, seconds
from somnigrid.operators.smoothing import smooth_series
from somnigrid.sources.study import open_study

_ROUNDING_TOLERANCE = 1e-9


def smooth_heart_rate(
    spark: SparkSession, study_dir: str, noise_variance: float = 25
) -> DataFrame:
    """Combine the per-second readings of all three watches into one smoothed series per subject.

    The result is the most likely path of a random walk with process variance 1 per second and measurement variance
    ``noise_variance``.
    """
    observations_df = (
        seconds(open_study(spark, study_dir), WATCHES)
        .withColumnRenamed("subject_id", "series")
        .groupBy("t", "series")
        .agg(
            *exprs(
                "count(*) AS source_count",
                f"count(*) / {double(noise_variance)} AS weight",
                f"sum(bpm) / {double(noise_variance)} AS pull",
            )
        )
    )
    return smooth_series(observations_df).selectExpr(
        "series AS subject_id",
        f"{timestamp()} AS ts",
        "source_count",
        "level AS smooth_bpm",
    )


def simplify_curve(
    times: Sequence[float], values: Sequence[float], tolerance: float
) -> list[int]:
    """Return the indices of the points to keep for a piecewise linear approximation within ``tolerance``.

    Scan forward from each retained point, narrowing the range of slopes that fit all points seen so far, and retain
    the farthest point whose slope is in range. Choosing the farthest ensures that no retained point is redundant.
    """
    max_error = tolerance + _ROUNDING_TOLERANCE
    indices = [0]
    while indices[-1] < len(times) - 1:
        start = farthest = indices[-1]
        min_slope, max_slope = -math.inf, math.inf
        for i in range(start + 1, len(times)):
            dt = times[i] - times[start]
            dy = values[i] - values[start]
            if min_slope <= dy / dt <= max_slope:
                farthest = i
            min_slope = max(min_slope, (dy - max_error) / dt)
            max_slope = min(max_slope, (dy + max_error) / dt)
            if min_slope > max_slope:
                break
        indices.append(farthest)
    return indices


def simplify_heart_rate_trace(
    spark: SparkSession, study_dir: str, tolerance_bpm: float = 2
) -> DataFrame:
    """Reduce each chest-strap file to the points needed to approximate its trace within ``tolerance_bpm``.

    Each file is loaded as a single column value, so a group never holds more data than one task has already read.
    """

    def simplify_trace(trace: pd.DataFrame) -> pd.DataFrame:
        trace = trace.sort_values("t")
        return trace.iloc[
            simplify_curve(trace["t"].tolist(), trace["bpm"].tolist(), tolerance_bpm)
        ]

    samples_df = polar.get_valid_samples(
        open_study(spark, study_dir)["polar_files"]
    ).drop("line_no")
    simplified_df = samples_df.groupBy("source_file").applyInPandas(
        simplify_trace, samples_df.schema
    )
    return simplified_df.selectExpr(
        "source_file", f"{timestamp()} AS ts", "subject_id", "bpm"
    )
