"""Sleep staging in 30-second epochs, using an unsupervised hidden Markov model trained on the whole cohort.

The study has no scored polysomnography, so the stages are estimates: the four states are initialised and labelled
from textbook profiles of movement, heart rate and breathing, then adapted to the cohort by Viterbi training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import emfit
from somnigrid.functions.clocks import SECOND, floor_to_bucket, timestamp
from somnigrid.functions.expressions import exprs
from somnigrid.functions.measures import valid_bpm
from somnigrid.heart_rate.seconds import get_valid_readings
from somnigrid.operators.stack import union_by_name
from somnigrid.physiology.movement import compute_movement
from somnigrid.plans.protocol import (
    PhaseMatchMode,
    Protocol,
    build_anchors_from_times,
    extract_wrist_times,
)
from somnigrid.session import get_task_count
from somnigrid.sources.study import Study, open_study
from somnigrid.storage import checkpoint_to_shared_storage

EPOCH_DURATION = 30 * SECOND

# Expected per-night z-scores for each stage: movement, heart rate, breathing rate.
STAGE_PROFILES = {
    "wake": (1.5, 1.2, 0.8),
    "rem": (-0.4, 0.7, 0.8),
    "light": (-0.2, -0.1, -0.1),
    "deep": (-0.5, -1.0, -1.0),
}

_FEATURE_COLUMNS = ["movement", "bpm", "breaths_per_minute"]
_NUM_STAGES = len(STAGE_PROFILES)

# Weight of the prior, as a pseudocount of epochs per stage. Prevents overfitting to a very small cohort.
_PRIOR_EPOCHS = 20
_PRIOR_VARIANCE = 0.5
_PRIOR_SELF_TRANSITION_PROB = 0.9


@dataclass(frozen=True)
class StageModel:
    """HMM parameters: per-stage Gaussian emissions over the three features, and transition probabilities."""

    means: np.ndarray
    variances: np.ndarray
    transitions: np.ndarray

    @classmethod
    def from_tally(cls, stats: np.ndarray | None = None) -> StageModel:
        """Estimate a model from the summed sufficient statistics of decoded nights, or return the prior if omitted."""
        if stats is None:
            stats = np.zeros(_NUM_STAGES * (3 * len(_FEATURE_COLUMNS) + _NUM_STAGES))
        counts, sums, sum_squares, transition_counts = np.split(
            stats.reshape(_NUM_STAGES, -1),
            len(_FEATURE_COLUMNS) * np.arange(1, 4),
            axis=1,
        )
        prior_means = np.array(list(STAGE_PROFILES.values()))
        means = (sums + _PRIOR_EPOCHS * prior_means) / (counts + _PRIOR_EPOCHS)
        mean_squares = (
            sum_squares + _PRIOR_EPOCHS * (prior_means**2 + _PRIOR_VARIANCE)
        ) / (counts + _PRIOR_EPOCHS)
        transition_counts = transition_counts + _PRIOR_EPOCHS * np.where(
            np.eye(_NUM_STAGES),
            _PRIOR_SELF_TRANSITION_PROB,
            (1 - _PRIOR_SELF_TRANSITION_PROB) / (_NUM_STAGES - 1),
        )
        return cls(
            means,
            mean_squares - means**2,
            transition_counts / transition_counts.sum(axis=1, keepdims=True),
        )

    def decode(self, features: np.ndarray) -> np.ndarray:
        """Return the most likely stage sequence using the Viterbi algorithm. Missing features are ignored."""
        log_emissions = -0.5 * np.nansum(
            (features[:, None] - self.means) ** 2 / self.variances
            + np.log(self.variances),
            axis=2,
        )
        log_transitions = np.log(self.transitions)
        scores = log_emissions[0]
        backpointers = []
        for log_emission in log_emissions[1:]:
            candidate_scores = scores[:, None] + log_transitions
            backpointers.append(candidate_scores.argmax(axis=0))
            scores = candidate_scores.max(axis=0) + log_emission
        path = [scores.argmax()]
        for previous_stages in reversed(backpointers):
            path.append(previous_stages[path[-1]])
        return np.array(path[::-1])

    def tally(self, features: np.ndarray) -> np.ndarray:
        """Decode one night and return per-stage feature counts, sums, sums of squares and transition counts."""
        one_hot_stages = np.eye(_NUM_STAGES)[self.decode(features)].T
        values = np.nan_to_num(features)
        moments = one_hot_stages @ np.hstack([~np.isnan(features), values, values**2])
        return np.hstack(
            [moments, one_hot_stages[:, :-1] @ one_hot_stages[:, 1:].T]
        ).ravel()


def _get_zscore_matrix(night_pdf: pd.DataFrame) -> np.ndarray:
    return night_pdf[[f"{feature}_z" for feature in _FEATURE_COLUMNS]].to_numpy(
        dtype=float
    )


def build_night_epochs(study: Study, protocol: Protocol = Protocol()) -> DataFrame:
    """Build each subject's contiguous sleeping-phase epochs, from the first to the last with any observed feature."""
    bed_df = emfit.samples(
        study["emfit_files"], ["hr_emfitqs", "rr_emfitqs"]
    ).selectExpr(
        "subject_id",
        "t",
        f"{valid_bpm('hr_emfitqs')} AS bed_bpm",
        "IF(rr_emfitqs > 0, rr_emfitqs, NULL) AS breaths",
    )
    observations_df = union_by_name(
        [
            compute_movement(study["empatica_acc"], EPOCH_DURATION),
            get_valid_readings(study, ["empatica"]),
            bed_df,
        ]
    )
    observed_epochs_df = (
        build_anchors_from_times(extract_wrist_times(study["empatica_acc"]))
        .join(
            observations_df.selectExpr(
                "* EXCEPT (t)", f"{floor_to_bucket(EPOCH_DURATION)} AS t"
            )
        )
        .where(PhaseMatchMode.ABSOLUTE.inside("t", *protocol.limits["sleeping"]))
        .groupBy("t", "subject_id")
        .agg(
            *exprs(
                "max(movement) AS movement",
                "coalesce(median(bed_bpm), median(bpm)) AS bpm",
                "median(breaths) AS breaths_per_minute",
            )
        )
    )
    # A per-subject window is safe here: each subject has at most one row per epoch of the sleeping phase.
    gap_end_expr = f"coalesce(lead(t) OVER (PARTITION BY subject_id ORDER BY t) - {EPOCH_DURATION}, t)"
    return (
        observed_epochs_df.selectExpr("*", f"{gap_end_expr} AS until")
        .selectExpr("*", f"explode(sequence(t, until, {EPOCH_DURATION}L)) AS epoch_t")
        .selectExpr(
            "subject_id",
            "epoch_t AS t",
            *(
                f"IF(epoch_t = t, {feature}, NULL) AS {feature}"
                for feature in _FEATURE_COLUMNS
            ),
        )
    )


def with_stages(epochs_df: DataFrame, iterations: int = 3) -> DataFrame:
    """Add ``stage``. Each iteration decodes all nights in parallel and refits the model on their summed statistics."""
    subject_window = "OVER (PARTITION BY subject_id)"
    feature_exprs = {
        "movement": "ln(movement + 0.001D)",
        "bpm": "bpm",
        "breaths_per_minute": "breaths_per_minute",
    }
    zscore_exprs = (
        f"try_divide({x} - avg({x}) {subject_window}, stddev_pop({x}) {subject_window}) AS {feature}_z"
        for feature, x in feature_exprs.items()
    )
    features_df = checkpoint_to_shared_storage(epochs_df.selectExpr("*", *zscore_exprs))
    by_subject = features_df.repartition(
        get_task_count(epochs_df.sparkSession), "subject_id"
    ).groupBy("subject_id")

    def refit_model(current_model: StageModel) -> StageModel:
        def compute_night_stats(night_pdf: pd.DataFrame) -> pd.DataFrame:
            stats = current_model.tally(_get_zscore_matrix(night_pdf.sort_values("t")))
            return pd.DataFrame({"place": np.arange(len(stats)), "amount": stats})

        cohort_stats = (
            by_subject.applyInPandas(compute_night_stats, "place BIGINT, amount DOUBLE")
            .groupBy("place")
            .sum("amount")
            .collect()
        )
        return (
            StageModel.from_tally(np.array(sorted(cohort_stats))[:, 1])
            if cohort_stats
            else current_model
        )

    model = StageModel.from_tally()
    for _ in range(iterations):
        model = refit_model(model)

    def decode_night(night_pdf: pd.DataFrame) -> pd.DataFrame:
        night_pdf = night_pdf.sort_values("t")
        return night_pdf.assign(
            stage=np.array(list(STAGE_PROFILES))[
                model.decode(_get_zscore_matrix(night_pdf))
            ]
        )

    return by_subject.applyInPandas(
        decode_night, features_df.selectExpr("*", "'' AS stage").schema
    ).select(*epochs_df.columns, "stage")


def learn_sleep_stages(
    spark: SparkSession, study_dir: str, protocol: Protocol = Protocol()
) -> DataFrame:
    """Return each subject's sleeping-phase hypnogram: ``wake``, ``rem``, ``light`` or ``deep`` per 30-second epoch."""
    staged_df = with_stages(build_night_epochs(open_study(spark, study_dir), protocol))
    return staged_df.selectExpr(
        "subject_id", f"{timestamp()} AS epoch_ts", *_FEATURE_COLUMNS, "stage"
    )
