"""Sleep/wake classification from wrist actigraphy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import emfit
from somnigrid.functions.clocks import MINUTE, SECOND, floor_to_bucket, timestamp
from somnigrid.functions.expressions import double, exprs
from somnigrid.functions.measures import valid_bpm
from somnigrid.operators.blocks import between, with_bounded_window_columns
from somnigrid.physiology.movement import compute_movement
from somnigrid.plans.protocol import (
    PhaseMatchMode,
    Protocol,
    build_anchors_from_times,
    extract_wrist_times,
)
from somnigrid.sources.study import open_study

# Weights by offset from the scored minute (four before to two after), from Cole et al. (1992).
MINUTE_WEIGHTS = {-4: 106, -3: 54, -2: 58, -1: 76, 0: 230, 1: 74, 2: 67}

# Placeholder value that has not been calibrated against polysomnography.
SLEEP_THRESHOLD = 0.01


def score_minutes(
    raw_acc_df: DataFrame, asleep_below: float = SLEEP_THRESHOLD
) -> DataFrame:
    """Return per-minute movement with ``score`` and ``asleep``. The weighted mean excludes missing minutes."""
    neighbours = [
        (
            weight,
            f"max(movement) {between(['subject_id'], offset * MINUTE, offset * MINUTE)}",
        )
        for offset, weight in MINUTE_WEIGHTS.items()
    ]
    weighted_sum = " + ".join(
        f"coalesce({weight} * {value}, 0)" for weight, value in neighbours
    )
    total_weight = " + ".join(
        f"IF({value} IS NULL, 0, {weight})" for weight, value in neighbours
    )
    scored_df = with_bounded_window_columns(
        compute_movement(raw_acc_df),
        [f"({weighted_sum}) / ({total_weight}) AS score"],
        before=-min(MINUTE_WEIGHTS) * MINUTE,
        after=max(MINUTE_WEIGHTS) * MINUTE,
    )
    return scored_df.selectExpr("*", f"score < {double(asleep_below)} AS asleep")


def sleep_wake_minutes(
    spark: SparkSession, study_dir: str, asleep_below: float = SLEEP_THRESHOLD
) -> DataFrame:
    """Classify each wristband minute as asleep or awake using a weighted moving average of movement."""
    return score_minutes(
        open_study(spark, study_dir)["empatica_acc"], asleep_below
    ).selectExpr(
        "subject_id", f"{timestamp()} AS minute_ts", "movement", "score", "asleep"
    )


def sleep_summary(
    spark: SparkSession, study_dir: str, protocol: Protocol = Protocol()
) -> DataFrame:
    """Return each subject's sleeping-phase latency, efficiency, awakenings and mean bed-sensor vitals while asleep."""
    study = open_study(spark, study_dir)
    anchors = build_anchors_from_times(extract_wrist_times(study["empatica_acc"]))
    phase_start, phase_end = protocol.limits["sleeping"]
    in_phase = PhaseMatchMode.ABSOLUTE.inside("t", phase_start, phase_end)
    vitals_df = emfit.samples(
        study["emfit_files"], ["hr_emfitqs", "rr_emfitqs"]
    ).selectExpr(
        "subject_id",
        f"{floor_to_bucket(MINUTE)} AS t",
        f"{valid_bpm('hr_emfitqs')} AS hr",
        "rr_emfitqs AS rr",
    )
    minute_vitals_df = (
        anchors.join(vitals_df)
        .filter(in_phase)
        .groupBy("subject_id", "t")
        .agg(
            *exprs(
                *(
                    f"{agg_func}({vital}) AS {vital}_{agg_func}"
                    for vital in ("hr", "rr")
                    for agg_func in ("sum", "count")
                )
            )
        )
    )
    # From here on, each subject has at most one row per minute of the sleeping phase.
    minutes_df = anchors.join(score_minutes(study["empatica_acc"])).filter(in_phase)
    return (
        minutes_df.join(minute_vitals_df, ["subject_id", "t"], "left")
        .selectExpr(
            "*",
            "NOT asleep AND lag(asleep) OVER (PARTITION BY subject_id ORDER BY t) AS wakes_up",
        )
        .groupBy("subject_id")
        .agg(
            *exprs(
                "count(*) AS scored_minutes",
                "count_if(asleep) AS sleep_minutes",
                "count_if(asleep) / count(*) AS efficiency",
                f"min(t - ({phase_start})) FILTER (WHERE asleep) div {SECOND} AS latency_s",
                "count_if(wakes_up) AS awakenings",
                *(
                    f"try_divide(sum({vital}_sum) FILTER (WHERE asleep), sum({vital}_count) FILTER (WHERE asleep))"
                    f" AS sleep_{vital}"
                    for vital in ("hr", "rr")
                ),
            )
        )
    )
