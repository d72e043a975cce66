"""Train a correction for watch heart rates against the ECG and chest strap references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.clocks import SECOND, timestamp
from somnigrid.functions.measures import MAX_BPM, MIN_BPM, median_of_sorted
from somnigrid.heart_rate.seconds import (
    REFERENCE_SOURCES,
    WATCHES,
    seconds,
    with_reference,
)
from somnigrid.models.held_out import predict_held_out, ridge_regression
from somnigrid.operators.blocks import between, with_bounded_window_columns
from somnigrid.sources.study import open_study

# Watches lag the true heart rate, so later readings are more informative than earlier ones.
_LOOK_BACK, _LOOK_AHEAD = 20 * SECOND, 35 * SECOND

# Spike thresholds on the distance from the watches' local median, for watch and reference readings respectively.
_MAX_TRUSTED_DEVIATION_BPM = 6
_MAX_TRUSTED_ERROR_BPM = 25


def _clamp_expr(value: str, lo: float, hi: float) -> str:
    return f"least(greatest({value}, {lo}), {hi})"


def learn_heart_rate_correction(spark: SparkSession, study_dir: str) -> DataFrame:
    """Estimate the reference heart rate from watch data alone, for each per-second reading that has a reference.

    The baseline is a rolling median across all three watches, which removes spikes. A linear model, trained on
    other subjects, then adds each device's bias and gain and a weighted contribution from its own reading.
    """
    readings_df = with_reference(
        seconds(open_study(spark, study_dir), [*WATCHES, *REFERENCE_SOURCES])
    )
    window_expr = f"collect_list(bpm) {between(['subject_id'], -_LOOK_BACK, _LOOK_AHEAD)} AS around"
    pairs_df = (
        with_bounded_window_columns(readings_df, [window_expr], _LOOK_BACK, _LOOK_AHEAD)
        .filter("reference_bpm IS NOT NULL")
        .selectExpr("*", "sort_array(around) AS ranked")
        .selectExpr(
            "subject_id",
            "source",
            "t",
            "bpm",
            "reference_bpm",
            f"{median_of_sorted('ranked')} AS local_bpm",
        )
    )
    deviation_expr = _clamp_expr(
        "bpm - local_bpm", -_MAX_TRUSTED_DEVIATION_BPM, _MAX_TRUSTED_DEVIATION_BPM
    )
    features = [
        f"IF(source = '{watch}', {term}, 0)"
        for watch in WATCHES
        for term in ("1", "local_bpm - 80", deviation_expr)
    ]
    residual_expr = _clamp_expr(
        "reference_bpm - local_bpm", -_MAX_TRUSTED_ERROR_BPM, _MAX_TRUSTED_ERROR_BPM
    )
    corrected_expr = _clamp_expr("local_bpm + prediction", MIN_BPM, MAX_BPM)
    return predict_held_out(
        pairs_df, features, residual_expr, ridge_regression
    ).selectExpr(
        "subject_id",
        "source",
        f"{timestamp()} AS ts",
        "bpm",
        "reference_bpm",
        f"IF(prediction IS NULL, bpm, {corrected_expr}) AS corrected_bpm",
    )
