"""Per-device linear calibration, fitted with Huber loss for robustness to spikes."""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.expressions import exprs
from somnigrid.heart_rate.seconds import reference_pairs
from somnigrid.models.parameters import to_sql_literal, create_result_df
from somnigrid.sources.study import open_study
from somnigrid.storage import checkpoint_to_shared_storage

# The loss is quadratic for residuals up to this size and linear beyond it.
HUBER_DELTA_BPM = 5
CENTRE_BPM = 80

# Step sizes tried in each iteration. The Newton step is exact once the inlier set is correct; the iteratively
# reweighted least squares (IRLS) step never increases the loss.
_NEWTON_STEP_SIZES = (1.0, 0.5, 0.1)
_IRLS_STEP_SIZES = (1.0, 4.0, 32.0)
_CONVERGENCE_TOLERANCE = 1e-10
_LOSS_TOLERANCE = 1e-13
_MOST_PASSES = 200


@dataclass(frozen=True)
class _CandidateFit:
    """A candidate line (intercept, slope) with its mean loss, negative gradient, and Newton and IRLS Hessians."""

    line: np.ndarray
    loss: float
    downhill: np.ndarray
    curvature: np.ndarray
    reweighted_curvature: np.ndarray

    @property
    def is_settled(self) -> bool:
        """Whether the fit has converged: either the gradient or every candidate step is within tolerance."""
        return (
            min(abs(self.downhill).max(), abs(self.steps()).max())
            <= _CONVERGENCE_TOLERANCE
        )

    def steps(self) -> np.ndarray:
        """Return the candidate steps for the next iteration, most promising first."""
        newton_step = np.linalg.lstsq(self.curvature, self.downhill, rcond=1e-13)[0]
        irls_step = np.linalg.lstsq(
            self.reweighted_curvature, self.downhill, rcond=None
        )[0]
        return np.vstack(
            [
                np.outer(_NEWTON_STEP_SIZES, newton_step),
                np.outer(_IRLS_STEP_SIZES, irls_step),
            ]
        )


def _weighted_means_expr(*terms: str) -> str:
    return f"array({', '.join(f'sum(n * {term}) / sum(n)' for term in terms)})"


def _select_best_candidates(
    points_df: DataFrame, candidates: Mapping[str, np.ndarray]
) -> dict[str, _CandidateFit]:
    """Select the lowest-loss candidate line for each source in a single pass, keeping the first on ties."""
    hessian_weights = {
        "curvature": f"int(abs(r) <= {HUBER_DELTA_BPM})",
        "reweighted": f"{HUBER_DELTA_BPM} / greatest(abs(r), {HUBER_DELTA_BPM})",
    }
    stats_df = (
        points_df.selectExpr(
            "*",
            f"posexplode(try_element_at({to_sql_literal(candidates)}, source)) AS (trial, line)",
        )
        .selectExpr("*", "y - line[0] - line[1] * x AS r")
        .selectExpr(
            "*", f"least(greatest(r, -{HUBER_DELTA_BPM}), {HUBER_DELTA_BPM}) AS pull"
        )
        .groupBy("source", "trial")
        .agg(
            *exprs(
                "sum(n * pull * (r - pull / 2)) / sum(n) AS loss",
                f"{_weighted_means_expr('pull', 'pull * x')} AS downhill",
                *(
                    f"{_weighted_means_expr(w, f'{w} * x', f'{w} * x', f'{w} * x * x')} AS {name}"
                    for name, w in hessian_weights.items()
                ),
            )
        )
    )
    best: dict[str, _CandidateFit] = {}
    for source, trial, loss, neg_gradient, *hessians in sorted(stats_df.collect()):
        if source not in best or loss < best[source].loss * (1 - _LOSS_TOLERANCE):
            best[source] = _CandidateFit(
                candidates[source][trial],
                loss,
                np.array(neg_gradient),
                *np.reshape(hessians, (2, 2, 2)),
            )
    return best


def fit_huber_lines(pairs_df: DataFrame) -> list[tuple[str, int, float, float, float]]:
    """Fit a Huber regression per ``source`` and return (source, row count, intercept, slope, mean loss) tuples.

    Sources with fewer than two distinct ``x`` values are skipped. Duplicate pairs are pre-aggregated into counts, so
    each iteration scans only distinct pairs. All sources share each scan.
    """
    points_df = checkpoint_to_shared_storage(
        pairs_df.groupBy("source", "x", "y").agg(*exprs("count(*) AS n"))
    )
    eligible_df = (
        points_df.groupBy("source")
        .agg(*exprs("sum(n) AS n", "min(x) < max(x) AS varies"))
        .filter("varies")
    )
    counts = {row.source: row.n for row in eligible_df.collect()}
    candidates = {source: np.array([[CENTRE_BPM, 1.0]]) for source in counts}
    fits = {}
    for _ in range(_MOST_PASSES):
        if not candidates:
            break
        best_fits = _select_best_candidates(points_df, candidates)
        fits.update(best_fits)
        candidates = {
            source: trial.line + trial.steps()
            for source, trial in best_fits.items()
            if not trial.is_settled
        }
    if candidates:
        warnings.warn(
            f"the calibration lines of {sorted(candidates)} have not settled",
            stacklevel=2,
        )
    return [
        (source, counts[source], *fit.line, fit.loss) for source, fit in fits.items()
    ]


def robust_device_calibration(spark: SparkSession, study_dir: str) -> DataFrame:
    """Fit a cohort-wide calibration line that maps each consumer device's heart rate to the reference."""
    pairs_df = reference_pairs(open_study(spark, study_dir)).selectExpr(
        "source", f"bpm - {CENTRE_BPM} AS x", "reference_bpm AS y"
    )
    schema = "source STRING, pair_count BIGINT, level_at_80 DOUBLE, slope DOUBLE, mean_loss DOUBLE"
    return create_result_df(spark, fit_huber_lines(pairs_df), schema)
