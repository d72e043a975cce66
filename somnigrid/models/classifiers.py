"""Classify activity level and protocol phase from wristband data alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import empatica, fitbit
from somnigrid.functions.activity import code_to_label
from somnigrid.functions.clocks import HOUR, MINUTE, floor_to_bucket, timestamp
from somnigrid.functions.expressions import exprs, strings
from somnigrid.models.held_out import balanced_gaussian_classifier, predict_held_out
from somnigrid.physiology.movement import compute_movement, relative_spread_expr
from somnigrid.plans.protocol import PhaseMatchMode, Protocol, build_anchors_from_study
from somnigrid.sources.study import open_study

# Aggregates computed alongside movement: the combined spread of the axes, and the magnitude's interquartile range,
# which is robust to isolated spikes. Both are normalized by the magnitude, so the accelerometer's unit does not matter.
_MOTION_MEASURES = (
    f"{relative_spread_expr('sqrt(var_pop(ax) + var_pop(ay) + var_pop(az))', 'avg(magnitude)')} AS sway",
    "percentile(magnitude, array(0.25, 0.5, 0.75)) AS quartiles",
)
_RELATIVE_IQR_EXPR = relative_spread_expr("quartiles[2] - quartiles[0]", "quartiles[1]")
_MOTION_FEATURES = tuple(
    f"ln({measure} + 0.001D)" for measure in ("sway", _RELATIVE_IQR_EXPR)
)

# A longer phase spans multiple visits and is not a meaningful label for its minutes.
_MAX_PHASE_DURATION = 12 * HOUR


def learn_activity_level(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the tracker's activity level and the accelerometer-based prediction for each wristband minute."""
    study = open_study(spark, study_dir)
    levels_df = fitbit.aggregate_minutes(study["fitbit_rows"]).select(
        "t", "subject_id", "level_code"
    )
    minutes_df = compute_movement(study["empatica_acc"], also=_MOTION_MEASURES).join(
        levels_df, ["t", "subject_id"], "left"
    )
    return predict_held_out(
        minutes_df, _MOTION_FEATURES, "level_code", balanced_gaussian_classifier
    ).selectExpr(
        "subject_id",
        f"{timestamp()} AS minute_ts",
        "level_code",
        "coalesce(int(prediction), 1) AS predicted_code",
    )


def learn_phase_classifier(
    spark: SparkSession, study_dir: str, protocol: Protocol = Protocol()
) -> DataFrame:
    """Return the actual and predicted phase for each wristband minute that falls in exactly one phase.

    Predictions use movement and skin temperature.
    """
    study = open_study(spark, study_dir)
    phases = list(protocol.limits)
    phase_matches_sql = ", ".join(
        f"IF({PhaseMatchMode.ABSOLUTE.inside('t', lo, hi)} AND {hi} <= {lo} + {_MAX_PHASE_DURATION}, '{phase}', NULL)"
        for phase, (lo, hi) in protocol.limits.items()
    )
    temperature_df = (
        empatica.samples(study["empatica_channels"], "Tmp")
        .selectExpr("subject_id", f"{floor_to_bucket(MINUTE)} AS t", "reading")
        .groupBy("t", "subject_id")
        .agg(*exprs("avg(reading) AS celsius"))
    )
    minutes_df = (
        build_anchors_from_study(study)
        .join(
            compute_movement(study["empatica_acc"], also=_MOTION_MEASURES).join(
                temperature_df, ["t", "subject_id"], "left"
            )
        )
        .selectExpr(
            "* EXCEPT (t0, strap_first, strap_last)",
            f"array_compact(array({phase_matches_sql})) AS phases",
        )
        .filter("size(phases) = 1")
        .selectExpr("* EXCEPT (phases)", "phases[0] AS phase")
    )
    # Wrist skin temperature is 31 to 36 degrees Celsius; other values carry no phase signal, so impute the midpoint.
    features = [*_MOTION_FEATURES, "IF(celsius BETWEEN 31 AND 36, celsius, 33.5)"]
    label_expr = f"array_position(array({strings(phases)}), phase)"
    return predict_held_out(
        minutes_df, features, label_expr, balanced_gaussian_classifier
    ).selectExpr(
        "subject_id",
        f"{timestamp()} AS minute_ts",
        "phase",
        f"{code_to_label('coalesce(int(prediction), 1)', phases)} AS predicted_phase",
    )
