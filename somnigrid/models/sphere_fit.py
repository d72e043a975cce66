"""Per-subject geometric sphere fitting, minimising the squared distances from the points to the surface.

For a given centre the optimal radius is the mean distance, so only the centre is optimised, using Newton's method
with step halving. Each iteration needs only a small matrix of sufficient statistics. Most subjects have few enough
points to be fitted in a single task. Larger subjects stay partitioned into chunks, and Spark aggregates the chunks'
statistics on each iteration.
"""

from __future__ import annotations

import math
import warnings

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, PandasCogroupedOps

from somnigrid.functions.expressions import exprs
from somnigrid.operators.lookup import LookupTable
from somnigrid.sources.schemas import empty_table
from somnigrid.storage import checkpoint_to_shared_storage

POINTS_PER_CHUNK = 500_000
MAX_ITERATIONS = 500

_CONVERGENCE_TOLERANCE = 1e-11
_LOSS_TOLERANCE = 1e-9

# For near-coplanar points the centre would diverge until differences between distances are lost to rounding error.
_MAX_RADIUS = 1e6

_AXES = ["x", "y", "z"]
_SOLVER_STATE_SCHEMA = "subject_id STRING, centre ARRAY<DOUBLE>, step ARRAY<DOUBLE>, radius DOUBLE, loss DOUBLE, is_settled BOOLEAN"


def _compute_mean_and_covariance(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute means and covariances from the Gram matrix of (1, variables)."""
    means = stats[0, 1:] / stats[0, 0]
    return means, stats[1:, 1:] / stats[0, 0] - np.outer(means, means)


def _solve_least_squares(covariance: np.ndarray) -> np.ndarray:
    """Return the least-squares coefficients of the fourth variable regressed on the first three."""
    return np.linalg.lstsq(covariance[:3, :3], covariance[:3, 3], rcond=1e-12)[0]


def _compute_sufficient_stats(points: np.ndarray, state: dict | None) -> np.ndarray:
    """Compute the sufficient statistics for the next iteration. They are additive across chunks."""
    if state is None:
        variables = [points, (points**2).sum(axis=1) / 2]
    else:
        offsets = points - state["centre"] - state["step"]
        distances = np.maximum(
            np.linalg.norm(offsets, axis=1, keepdims=True), _CONVERGENCE_TOLERANCE
        )
        variables = [
            offsets / distances,
            distances - state["radius"],
            offsets / distances**1.5,
        ]
    design_matrix = np.column_stack([np.ones(len(points)), *variables])
    return design_matrix.T @ design_matrix


def _newton_step(stats: np.ndarray, radius: float) -> np.ndarray:
    """Return the Newton step for the centre. Where the loss is not convex, use Gauss-Newton for a descent direction."""
    means, covariance = _compute_mean_and_covariance(stats)
    curvature_term = stats[5:, 5:] / stats[0, 0]
    hessian = (
        np.eye(3)
        - np.outer(means[:3], means[:3])
        - radius * (np.trace(curvature_term) * np.eye(3) - curvature_term)
    )
    if np.linalg.eigvalsh(hessian).min() > _CONVERGENCE_TOLERANCE:
        return np.linalg.solve(hessian, covariance[:3, 3])
    return _solve_least_squares(covariance)


def _update_solver_state(state: dict | None, stats: np.ndarray) -> dict:
    """Advance the solver by one iteration. It is initialised with the algebraic fit, which is linear in the centre."""
    means, covariance = _compute_mean_and_covariance(stats)
    if state is None:
        return {
            "centre": np.zeros(3),
            "step": _solve_least_squares(covariance),
            "radius": 0.0,
            "loss": np.inf,
            "is_settled": False,
        }
    centre = state["centre"]
    step = state["step"] / 2
    radius = state["radius"]
    loss = state["loss"]
    accept_step = (
        covariance[3, 3] <= loss * (1 + _LOSS_TOLERANCE)
        and radius + means[3] < _MAX_RADIUS
    )
    if accept_step or np.isinf(loss):
        centre = centre + state["step"]
        radius = radius + means[3]
        loss = covariance[3, 3]
        step = _newton_step(stats, radius)
    converged = np.abs(step).max() < _CONVERGENCE_TOLERANCE and np.isfinite(
        state["loss"]
    )
    return {
        "centre": centre,
        "step": step,
        "radius": radius,
        "loss": max(loss, 0.0),
        "is_settled": bool(converged),
    }


def _build_subject_row(subject_pdf: pd.DataFrame, fields: dict) -> pd.DataFrame:
    return pd.DataFrame([{"subject_id": subject_pdf["subject_id"].iloc[0], **fields}])


def _get_solver_state(searches: pd.DataFrame) -> dict | None:
    return searches.iloc[0].to_dict() if len(searches) else None


def _fit_in_one_task(chunk: pd.DataFrame, most_steps: int) -> pd.DataFrame:
    points, state = chunk[_AXES].to_numpy(), None
    for _ in range(most_steps):
        state = _update_solver_state(state, _compute_sufficient_stats(points, state))
        if state["is_settled"]:
            break
    return _build_subject_row(chunk, state)


def _compute_chunk_stats(chunk: pd.DataFrame, searches: pd.DataFrame) -> pd.DataFrame:
    return _build_subject_row(
        chunk,
        {
            "sums": _compute_sufficient_stats(
                chunk[_AXES].to_numpy(), _get_solver_state(searches)
            ).ravel()
        },
    )


def _update_subject_state(chunks: pd.DataFrame, searches: pd.DataFrame) -> pd.DataFrame:
    stats = np.stack(chunks["sums"]).sum(axis=0)
    return _build_subject_row(
        chunks,
        _update_solver_state(
            _get_solver_state(searches), stats.reshape(math.isqrt(len(stats)), -1)
        ),
    )


def _cogroup(left_df: DataFrame, right_df: DataFrame, *keys: str) -> PandasCogroupedOps:
    """Cogroup two DataFrames with shared lineage, re-aliasing the right side to avoid ambiguous column references."""
    return left_df.groupBy(*keys).cogroup(
        right_df.toDF(*right_df.columns).groupBy(*keys)
    )


def _fit_across_tasks(chunked_df: DataFrame, most_steps: int) -> DataFrame:
    """Fit all multi-chunk subjects together, with one distributed pass per iteration."""
    chunk_keys_df = checkpoint_to_shared_storage(
        chunked_df.select("subject_id", "chunk").distinct()
    )
    state_df = empty_table(chunked_df.sparkSession, _SOLVER_STATE_SCHEMA)
    for _ in range(most_steps):
        by_chunk = _cogroup(
            chunked_df,
            chunk_keys_df.join(state_df, "subject_id"),
            "subject_id",
            "chunk",
        )
        stats_df = by_chunk.applyInPandas(
            _compute_chunk_stats, "subject_id STRING, sums ARRAY<DOUBLE>"
        )
        state_df = checkpoint_to_shared_storage(
            _cogroup(stats_df, state_df, "subject_id").applyInPandas(
                _update_subject_state, _SOLVER_STATE_SCHEMA
            )
        )
        if state_df.where("NOT is_settled").isEmpty():
            break
    return state_df


def fit_spheres(
    points_df: DataFrame,
    fit_condition: str = "true",
    chunk_points: int = POINTS_PER_CHUNK,
    most_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a sphere per subject and return its ``point_count``, ``centre``, ``radius`` and ``rms_error``.

    ``points_df`` must have ``t``, ``x``, ``y`` and ``z``. ``fit_condition`` is an aggregate predicate that selects
    the subjects to fit. Warns if any fit has not converged after ``most_steps`` iterations.
    """
    points_df = checkpoint_to_shared_storage(points_df)
    counts_df = points_df.groupBy("subject_id").agg(
        *exprs(
            "count(*) AS point_count",
            f"ceil(count(*) / {chunk_points}) AS chunks",
            f"{fit_condition} AS usable",
        )
    )
    counts_lookup = LookupTable(
        counts_df.where("usable").drop("usable"), ["subject_id"]
    )
    chunked_df = counts_lookup.join(points_df).selectExpr(
        "subject_id", *_AXES, "chunks", "pmod(xxhash64(t), chunks) AS chunk"
    )
    single_chunk_groups = chunked_df.where("chunks = 1").groupBy("subject_id")
    fits_df = checkpoint_to_shared_storage(
        single_chunk_groups.applyInPandas(
            lambda chunk: _fit_in_one_task(chunk, most_steps), _SOLVER_STATE_SCHEMA
        )
    )
    if not counts_lookup.table.where("chunks > 1").isEmpty():
        fits_df = fits_df.unionByName(
            _fit_across_tasks(
                checkpoint_to_shared_storage(chunked_df.where("chunks > 1")), most_steps
            )
        )
    unconverged_count, example_subject_id = (
        fits_df.where("NOT is_settled")
        .selectExpr("count(*)", "min(subject_id)")
        .first()
    )
    if unconverged_count:
        warnings.warn(
            f"the spheres of {unconverged_count} subjects, such as {example_subject_id}, have not settled",
            stacklevel=2,
        )
    return fits_df.join(counts_lookup.table, "subject_id").selectExpr(
        "subject_id", "point_count", "centre", "radius", "sqrt(loss) AS rms_error"
    )
