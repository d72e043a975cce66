"""Device agreement metrics, both pairwise and against the ECG or chest-strap reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import fitbit
from somnigrid.functions.clocks import MINUTE, SECOND, timestamp
from somnigrid.functions.expressions import exprs
from somnigrid.heart_rate.seconds import (
    ECG,
    REFERENCE_SOURCES,
    WATCHES,
    best_reference,
    compute_bucket_medians,
    reference_pairs,
    seconds,
)
from somnigrid.operators.time_joins import band_join, with_nearest_match
from somnigrid.plans.protocol import Protocol, build_anchors_from_study
from somnigrid.sources.study import open_study

# Bland-Altman limits: 95% of normally distributed errors lie within this many standard deviations of the bias.
_AGREEMENT_Z_SCORE = "1.96D"


def device_agreement(
    spark: SparkSession, study_dir: str, protocol: Protocol = Protocol()
) -> DataFrame:
    """Compute bias, MAE, RMSE and limits of agreement per consumer device and phase, pooled across subjects."""
    study = open_study(spark, study_dir)
    return (
        protocol.assign(reference_pairs(study), build_anchors_from_study(study))
        .groupBy("source", "phase")
        .agg(
            *exprs(
                "count(*) AS pair_count",
                "count(DISTINCT subject_id) AS subject_count",
                "avg(error) AS bias",
                "avg(abs(error)) AS mae",
                "sqrt(avg(error * error)) AS rmse",
                f"avg(error) - {_AGREEMENT_Z_SCORE} * stddev_samp(error) AS lower_limit",
                f"avg(error) + {_AGREEMENT_Z_SCORE} * stddev_samp(error) AS upper_limit",
            )
        )
    )


def device_pair_concordance(spark: SparkSession, study_dir: str) -> DataFrame:
    """Compute Pearson's correlation and Lin's concordance for each pair of sources over their shared minutes.

    Pairs (at most 28 from eight sources) are exploded from one row per subject and minute to avoid a self-join.
    """
    source_pairs_df = (
        compute_bucket_medians(open_study(spark, study_dir), MINUTE)
        .selectExpr("rates", "posexplode(rates) AS (place, lesser)")
        .selectExpr(
            "lesser", "explode(slice(rates, place + 2, size(rates))) AS greater"
        )
        .selectExpr(
            "lesser.source AS source_a",
            "greater.source AS source_b",
            "lesser.bpm AS a",
            "greater.bpm AS b",
        )
    )
    return source_pairs_df.groupBy("source_a", "source_b").agg(
        *exprs(
            "count(*) AS minute_count",
            "avg(a - b) AS mean_difference",
            """IF(min(a) = max(a) OR min(b) = max(b), NULL,
                  try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b)))) AS correlation""",
            """IF(least(min(a), min(b)) = greatest(max(a), max(b)), NULL,
                  try_divide(2 * covar_pop(a, b), var_pop(a) + var_pop(b) + pow(avg(a - b), 2))) AS concordance""",
        )
    )


def error_by_activity_level(
    spark: SparkSession, study_dir: str, valid_for_seconds: int = 60
) -> DataFrame:
    """Compute each device's error by the latest Fitbit activity level. Level 0 means no recent level was reported."""
    study = open_study(spark, study_dir)
    levels_df = (
        fitbit.samples(study["fitbit_rows"])
        .filter("level_code IS NOT NULL")
        .groupBy("t", "subject_id")
        .agg(*exprs("max(level_code) AS level_code"))
    )
    return (
        with_nearest_match(
            reference_pairs(study),
            levels_df,
            ["subject_id"],
            "level_code",
            before=valid_for_seconds * SECOND,
        )
        .selectExpr("*", "coalesce(match.level_code, 0) AS level_code")
        .groupBy("source", "level_code")
        .agg(
            *exprs(
                "count(*) AS pair_count",
                "avg(error) AS bias",
                "avg(abs(error)) AS mae",
                "100 * avg(abs(error) / reference_bpm) AS mape",
            )
        )
    )


def device_clock_lag(
    spark: SparkSession, study_dir: str, max_lag_seconds: int = 30, min_pairs: int = 30
) -> DataFrame:
    """Estimate how many seconds each subject's watch lags the ECG or chest strap, as the shift that minimizes MAE."""
    study = open_study(spark, study_dir)
    reference_df = (
        seconds(study, REFERENCE_SOURCES)
        .groupBy("t", "subject_id")
        .agg(*exprs(f"{best_reference()} AS reference_bpm"))
    )
    lag_errors_df = (
        band_join(
            seconds(study, WATCHES),
            reference_df,
            ["subject_id"],
            max_lag_seconds * SECOND,
            others_per_second=True,
        )
        .selectExpr(
            "subject_id",
            "source",
            f"int((t - other_t) div {SECOND}) AS lag_s",
            "bpm - reference_bpm AS error",
        )
        .groupBy("subject_id", "source", "lag_s")
        .agg(*exprs("count(*) AS pair_count", "avg(abs(error)) AS mae"))
        .filter(f"pair_count >= {min_pairs}")
    )
    return (
        lag_errors_df.groupBy("subject_id", "source")
        .agg(
            *exprs(
                "min(struct(round(mae, 9), abs(lag_s), lag_s, pair_count, mae)) AS best",
                "max(IF(lag_s = 0, mae, NULL)) AS mae_at_zero",
            )
        )
        .select(
            "subject_id",
            "source",
            "best.lag_s",
            "best.pair_count",
            "best.mae",
            "mae_at_zero",
        )
    )


def nearest_reference_reading(
    spark: SparkSession, study_dir: str, tolerance_seconds: int = 5
) -> DataFrame:
    """Match each per-second watch reading to the nearest ECG reading, since their timestamps rarely align."""
    study = open_study(spark, study_dir)
    tolerance = tolerance_seconds * SECOND
    return with_nearest_match(
        seconds(study, WATCHES),
        seconds(study, [ECG]),
        ["subject_id"],
        "bpm",
        tolerance,
        tolerance,
    ).selectExpr(
        "subject_id",
        "source",
        f"{timestamp()} AS ts",
        "bpm",
        f"{timestamp('match.t')} AS ecg_ts",
        "match.bpm AS ecg_bpm",
        f"int((match.t - t) div {SECOND}) AS offset_s",
    )
