"""Gap filling, rolling statistics and cross-source consensus for heart-rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.clocks import MINUTE, SECOND, timestamp
from somnigrid.functions.measures import median_of_sorted
from somnigrid.heart_rate.seconds import CHEST_STRAP, compute_bucket_medians, seconds
from somnigrid.operators.blocks import between, lag_expr, with_bounded_window_columns
from somnigrid.sources.study import open_study

_SUBJECT_KEYS = ["subject_id"]

# The subject's heart rate exactly one minute before the current row. Requires a lookback of at least one minute.
BPM_A_MINUTE_AGO = f"max(bpm) {between(_SUBJECT_KEYS, -MINUTE, -MINUTE)}"


def fill_heart_rate_gaps(
    spark: SparkSession, study_dir: str, max_gap_seconds: int = 20
) -> DataFrame:
    """Upsample Fitbit heart rate to 1 Hz by linear interpolation, leaving gaps over ``max_gap_seconds`` unfilled."""
    lag_exprs = [
        f"(t - {lag_expr('t', _SUBJECT_KEYS)}) div {SECOND} AS gap",
        f"{lag_expr('bpm', _SUBJECT_KEYS)} AS last_bpm",
    ]
    observed_df = seconds(open_study(spark, study_dir), ["fitbit"])
    return (
        with_bounded_window_columns(
            observed_df, lag_exprs, before=max_gap_seconds * SECOND
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, IF(gap <= {max_gap_seconds}, gap - 1, 0))) AS back",
        )
        .selectExpr(
            "subject_id",
            f"{timestamp(f't - back * {SECOND}')} AS ts",
            "IF(back = 0, bpm, last_bpm + (bpm - last_bpm) * (gap - back) / gap) AS bpm",
            "back > 0 AS is_filled",
        )
    )


def rolling_heart_rate(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute the mean, range and change over a trailing one-minute window for each per-second chest-strap reading."""
    trailing_window = between(_SUBJECT_KEYS, SECOND - MINUTE, 0)
    metric_exprs = [
        f"count(*) {trailing_window} AS window_count",
        f"avg(bpm) {trailing_window} AS mean_bpm",
        f"min(bpm) {trailing_window} AS min_bpm",
        f"max(bpm) {trailing_window} AS max_bpm",
        f"bpm - {BPM_A_MINUTE_AGO} AS change_60s",
    ]
    chest_strap_df = seconds(open_study(spark, study_dir), [CHEST_STRAP]).select(
        "subject_id", "t", "bpm"
    )
    return with_bounded_window_columns(
        chest_strap_df, metric_exprs, before=MINUTE
    ).selectExpr("subject_id", f"{timestamp()} AS ts", "* EXCEPT (subject_id, t)")


def consensus_heart_rate(
    spark: SparkSession, study_dir: str, every_seconds: int = 10, stray_bpm: float = 15
) -> DataFrame:
    """Compute the median heart rate across sources per bucket, and flag the largest outlier beyond ``stray_bpm``.

    At least three sources are required to identify an outlier.
    """
    deviations_expr = "transform(rates, rate -> struct(-round(abs(rate.bpm - consensus_bpm), 6) AS nearness, rate.source))"
    return (
        compute_bucket_medians(open_study(spark, study_dir), every_seconds * SECOND)
        .selectExpr("*", "sort_array(rates.bpm) AS ranked")
        .selectExpr("*", f"{median_of_sorted('ranked')} AS consensus_bpm")
        .selectExpr(
            "*", f"IF(size(rates) >= 3, array_min({deviations_expr}), NULL) AS farthest"
        )
        .selectExpr(
            "subject_id",
            f"{timestamp()} AS bucket_ts",
            "bigint(size(rates)) AS source_count",
            "consensus_bpm",
            "array_min(ranked) AS low_bpm",
            "array_max(ranked) AS high_bpm",
            f"IF(-farthest.nearness > {stray_bpm}, farthest.source, NULL) AS stray_source",
        )
    )
