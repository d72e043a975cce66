"""Estimate each wristband's accelerometer offsets and scale from its stationary periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices.accelerometer import AXES, COUNTS_PER_G
from somnigrid.functions.clocks import SECOND
from somnigrid.functions.expressions import double
from somnigrid.models.sphere_fit import fit_spheres
from somnigrid.physiology.movement import compute_movement
from somnigrid.sources.study import open_study

STATIONARY_TOLERANCE_COUNTS = 4
MIN_POINTS = 20

# Readings must exceed this threshold, in g, in both directions on every axis (van Hees et al., 2014).
MIN_AXIS_COVERAGE = 0.3


def extract_stationary_points(raw_acc_df: DataFrame) -> DataFrame:
    """Return the mean ``x``, ``y`` and ``z`` acceleration for each second in which the wristband was stationary."""
    agg_exprs = [f"avg({axis}) AS {name}" for axis, name in zip(AXES, "xyz")]
    agg_exprs.append(
        f"greatest({', '.join(f'max({axis}) - min({axis})' for axis in AXES)}) AS wobble"
    )
    stationary_df = compute_movement(raw_acc_df, SECOND, agg_exprs).filter(
        f"wobble * {COUNTS_PER_G} <= {STATIONARY_TOLERANCE_COUNTS}"
    )
    return stationary_df.select("subject_id", "t", "x", "y", "z")


def calibrate_accelerometer(spark: SparkSession, study_dir: str) -> DataFrame:
    """Fit a sphere to each subject's stationary points and return its centre and radius.

    At rest the sensor measures only gravity, so the centre is its offset. A radius far from 1 indicates a wrong unit.
    """
    coverage_checks = (
        f"min({axis}) < -{double(MIN_AXIS_COVERAGE)} AND max({axis}) > {double(MIN_AXIS_COVERAGE)}"
        for axis in "xyz"
    )
    fit_condition = " AND ".join([f"count(*) >= {MIN_POINTS}", *coverage_checks])
    return fit_spheres(
        extract_stationary_points(open_study(spark, study_dir)["empatica_acc"]),
        fit_condition,
    ).selectExpr(
        "subject_id",
        "point_count",
        *(f"centre[{i}] AS offset_{axis}" for i, axis in enumerate("xyz")),
        "radius AS gravity",
        "rms_error",
    )
