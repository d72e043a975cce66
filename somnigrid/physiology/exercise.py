"""Exercise metrics: activity bouts from the tracker, and sessions and their stages from the chest strap."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import fitbit, polar
from somnigrid.functions.clocks import MINUTE, SECOND, floor_to_bucket, timestamp
from somnigrid.functions.expressions import exprs
from somnigrid.heart_rate.seconds import CHEST_STRAP, seconds
from somnigrid.heart_rate.series import BPM_A_MINUTE_AGO
from somnigrid.operators.runs import summarize_runs
from somnigrid.sources.schemas import FILE_KEYS
from somnigrid.sources.study import open_study

FAIRLY_ACTIVE, VERY_ACTIVE = 3, 4

# Inclusive lower bounds of the moderate and hard heart-rate zones.
MODERATE_BPM, HARD_BPM = 110, 150

_SESSION_GAP = 10 * MINUTE


def activity_bouts(
    spark: SparkSession, study_dir: str, min_minutes: int = 5
) -> DataFrame:
    """Return runs of consecutive minutes that the tracker reported as fairly or very active."""
    bouts_df = summarize_runs(
        fitbit.aggregate_minutes(open_study(spark, study_dir)["fitbit_rows"]).where(
            f"level_code >= {FAIRLY_ACTIVE}"
        ),
        ["subject_id"],
        MINUTE,
        {
            "minute_count": ("sum", "1"),
            "very_active_minutes": ("sum", f"int(level_code = {VERY_ACTIVE})"),
            "bpm_sum": ("sum", "bpm_sum"),
            "bpm_count": ("sum", "bpm_count"),
        },
        keep=f"minute_count >= {min_minutes}",
    )
    return bouts_df.selectExpr(
        "subject_id",
        f"{timestamp('first_t')} AS first_minute",
        f"{timestamp('last_t')} AS last_minute",
        "minute_count",
        "very_active_minutes",
        "try_divide(bpm_sum, bpm_count) AS mean_bpm",
    )


def exercise_recovery(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return each chest-strap session's seconds per heart-rate zone, peak heart rate and largest one-minute drop."""
    # Include the negated time in each struct so that max() breaks ties by earliest time.
    recovery_expr = f"struct({BPM_A_MINUTE_AGO} - bpm AS bpm, {MINUTE} - t AS minus_t)"
    sessions_df = summarize_runs(
        seconds(open_study(spark, study_dir), [CHEST_STRAP]),
        ["subject_id"],
        _SESSION_GAP,
        {
            "easy_s": ("sum", f"int(bpm < {MODERATE_BPM})"),
            "moderate_s": ("sum", f"int(bpm >= {MODERATE_BPM} AND bpm < {HARD_BPM})"),
            "hard_s": ("sum", f"int(bpm >= {HARD_BPM})"),
            "peak": ("max", "struct(bpm, -t AS minus_t)"),
            "recovery": ("max", recovery_expr),
        },
    )
    return sessions_df.selectExpr(
        "subject_id",
        f"{timestamp('first_t')} AS first_ts",
        f"{timestamp('last_t')} AS last_ts",
        "easy_s",
        "moderate_s",
        "hard_s",
        "peak.bpm AS peak_bpm",
        f"{timestamp('-peak.minus_t')} AS peak_ts",
        "recovery.bpm AS recovery_bpm",
        f"IF(recovery.bpm IS NULL, NULL, {timestamp('-recovery.minus_t')}) AS recovery_ts",
    )


def find_optimal_stages(values: np.ndarray, penalty: float) -> np.ndarray:
    """Return each value's 1-based stage in the segmentation that minimises squared error plus ``penalty`` per stage.

    Uses PELT (Killick et al., 2012): dynamic programming that prunes candidate starts that can no longer be optimal.
    """
    centred = values - values.mean()
    sums, sq_sums = (
        np.concatenate([[0], np.cumsum(terms)]) for terms in (centred, centred**2)
    )
    best_cost = np.zeros(len(values) + 1)
    best_start = np.zeros(len(values) + 1, dtype=int)
    starts = np.array([0])
    for end in range(1, len(values) + 1):
        costs = (
            best_cost[starts]
            + sq_sums[end]
            - sq_sums[starts]
            - (sums[end] - sums[starts]) ** 2 / (end - starts)
        )
        best_idx = costs.argmin()
        best_cost[end], best_start[end] = costs[best_idx] + penalty, starts[best_idx]
        starts = np.append(starts[costs <= best_cost[end]], end)
    is_stage_start = np.zeros(len(values), dtype=int)
    end = len(values)
    while end > 0:
        end = best_start[end]
        is_stage_start[end] = 1
    return np.cumsum(is_stage_start)


def exercise_change_points(
    spark: SparkSession,
    study_dir: str,
    every_seconds: int = 10,
    stage_penalty: float = 1000,
) -> DataFrame:
    """Segment each chest-strap file into stages of steady heart rate, corresponding to the exercise protocol's steps.

    Spark computes the bucket means and stage aggregates. Only change-point detection runs per file. Its input is
    small: by default a tenth of the lines of a file that already fit in a single value of the source table.
    """

    def assign_stages(buckets: pd.DataFrame) -> pd.DataFrame:
        buckets = buckets.sort_values("t")
        return buckets.assign(
            stage_no=find_optimal_stages(buckets["bpm"].to_numpy(), stage_penalty)
        )

    bucket_means_df = (
        polar.get_valid_samples(open_study(spark, study_dir)["polar_files"])
        .selectExpr(
            *FILE_KEYS, f"{floor_to_bucket(every_seconds * SECOND)} AS t", "bpm"
        )
        .groupBy(*FILE_KEYS, "t")
        .agg(*exprs("avg(bpm) AS bpm"))
    )
    return (
        bucket_means_df.groupBy("source_file")
        .applyInPandas(
            assign_stages, bucket_means_df.selectExpr("*", "0 AS stage_no").schema
        )
        .groupBy("source_file", "stage_no", "subject_id")
        .agg(
            *exprs(
                f"{timestamp('min(t)')} AS first_bucket",
                f"{timestamp('max(t)')} AS last_bucket",
                "count(*) AS bucket_count",
                "avg(bpm) AS mean_bpm",
            )
        )
    )
