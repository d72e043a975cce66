"""Manual sleep scores from the lab, and validation of the wristband's sleep/wake classification against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.clocks import (
    MINUTE,
    MAX_VALID_MICROS,
    SECOND,
    floor_to_bucket,
    truncate_to_second,
)
from somnigrid.functions.expressions import exprs, strings
from somnigrid.physiology.sleep import SLEEP_THRESHOLD, score_minutes
from somnigrid.sources.study import open_study

EPOCH_DURATION = 30 * SECOND
STAGES = ("wake", "light", "deep", "rem")

# Confusion matrix of the wristband's prediction against the lab's label.
_CONFUSION_MATRIX_CONDITIONS = {
    "true_sleep": "asleep AND stage != 'wake'",
    "true_wake": "NOT asleep AND stage = 'wake'",
    "false_sleep": "asleep AND stage = 'wake'",
    "false_wake": "NOT asleep AND stage != 'wake'",
}


def aggregate_epoch_scores(raw_scores_df: DataFrame) -> DataFrame:
    """Return distinct ``scores`` and the consensus ``stage`` (null unless unanimous) per subject and epoch ``t``."""
    consensus_expr = "IF(min(stage) = max(stage), min(stage), NULL) AS stage"
    return (
        raw_scores_df.filter(f"stage IN ({strings(STAGES)})")
        .selectExpr(
            "*",
            f"{floor_to_bucket(EPOCH_DURATION, truncate_to_second('epoch_ts'))} AS t",
        )
        .filter(f"t >= 0 AND t < {MAX_VALID_MICROS}")
        .groupBy("t", "subject_id")
        .agg(*exprs("collect_set(struct(scorer, stage)) AS scores", consensus_expr))
    )


def validate_sleep_wake(
    spark: SparkSession, study_dir: str, asleep_below: float = SLEEP_THRESHOLD
) -> DataFrame:
    """Evaluate wristband predictions against the lab's consensus epochs, per subject and for the cohort.

    Returns confusion matrix counts, sensitivity, specificity and Cohen's kappa.
    """
    study = open_study(spark, study_dir)
    consensus_df = aggregate_epoch_scores(study["sleep_scores"]).filter(
        "stage IS NOT NULL"
    )
    # Use the binary form of Cohen's kappa, which is exactly 0 when either the prediction or the label is constant.
    kappa_numerator = (
        "2 * (double(true_sleep) * true_wake - double(false_sleep) * false_wake)"
    )
    kappa_denominator = (
        "double(true_sleep + false_sleep) * (true_wake + false_sleep)"
        " + double(true_sleep + false_wake) * (true_wake + false_wake)"
    )
    return (
        consensus_df.selectExpr(
            "subject_id", f"{floor_to_bucket(MINUTE)} AS t", "stage"
        )
        .join(score_minutes(study["empatica_acc"], asleep_below), ["t", "subject_id"])
        .selectExpr(
            "asleep",
            "stage",
            "stack(2, 'subject', subject_id, 'cohort', '') AS (scope, subject_id)",
        )
        .groupBy("scope", "subject_id")
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in _CONFUSION_MATRIX_CONDITIONS.items()
                )
            )
        )
        .selectExpr(
            "*",
            "try_divide(true_sleep, true_sleep + false_wake) AS sensitivity",
            "try_divide(true_wake, true_wake + false_sleep) AS specificity",
            f"try_divide({kappa_numerator}, {kappa_denominator}) AS kappa",
        )
    )
