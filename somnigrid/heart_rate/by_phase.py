"""Per-subject and cohort heart-rate statistics over the study protocol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.clocks import MINUTE
from somnigrid.functions.expressions import exprs
from somnigrid.heart_rate.seconds import seconds
from somnigrid.operators.percentiles import (
    ranked_mean_expr,
    ranked_percentile_expr,
    rank_distinct_values,
)
from somnigrid.plans.protocol import (
    Protocol,
    build_anchors_from_study,
    build_anchors_from_times,
    extract_wrist_times,
)
from somnigrid.sources.study import open_study

_BIN_BPM = 0.25


def phase_heart_rate_summary(
    spark: SparkSession, study_dir: str, protocol: Protocol = Protocol()
) -> DataFrame:
    """Summarize heart rate per subject, phase and source, with the ratio of each mean to its resting mean."""
    study = open_study(spark, study_dir)
    group_keys = ["subject_id", "phase", "source"]
    phase_seconds_df = protocol.assign(seconds(study), build_anchors_from_study(study))
    resting_mean_expr = "max(IF(phase = 'resting', mean_bpm, NULL)) OVER (PARTITION BY subject_id, source)"
    return (
        phase_seconds_df.groupBy(*group_keys, "bpm")
        .agg(*exprs("count(*) AS copies"))
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "sum(copies) AS second_count",
                "sum(bpm * copies) / sum(copies) AS mean_bpm",
                "percentile(bpm, 0.5, copies) AS median_bpm",
                "min(bpm) AS min_bpm",
                "max(bpm) AS max_bpm",
            )
        )
        .selectExpr("*", f"mean_bpm / {resting_mean_expr} AS ratio_to_rest")
    )


def cohort_protocol_curve(
    spark: SparkSession, study_dir: str, protocol: Protocol = Protocol()
) -> DataFrame:
    """Aggregate cohort heart rate for each minute of rest and sleep, relative to each subject's start time.

    Subjects are weighted equally: the mean and percentiles are computed over per-subject minute means.
    """
    study = open_study(spark, study_dir)
    group_keys = ["source", "protocol_minute"]
    subject_means_df = (
        build_anchors_from_times(extract_wrist_times(study["empatica_acc"]))
        .join(seconds(study))
        .filter(f"t >= t0 AND t < t0 + {protocol.total_minutes * MINUTE}")
        .selectExpr(
            "subject_id",
            "source",
            f"int((t - t0) div {MINUTE}) AS protocol_minute",
            "bpm",
        )
        .groupBy("subject_id", *group_keys)
        .agg(*exprs("avg(bpm) AS bpm"))
    )
    return (
        rank_distinct_values(subject_means_df, group_keys, "bpm", _BIN_BPM)
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "sum(copies) AS subject_count",
                f"{ranked_mean_expr('bpm')} AS mean_bpm",
                *(
                    f"{ranked_percentile_expr('bpm', percent / 100)} AS p{percent}_bpm"
                    for percent in (10, 50, 90)
                ),
            )
        )
    )
