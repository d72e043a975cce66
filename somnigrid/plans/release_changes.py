"""Republish the training set after late uploads and compare releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.clocks import UTC
from somnigrid.functions.expressions import double, exprs
from somnigrid.operators.lookup import LookupTable
from somnigrid.plans.protocol import PhaseMatchMode
from somnigrid.plans.refresh import late_files, touched_subjects
from somnigrid.plans.segmentation import phases_of_study
from somnigrid.plans.training_set import in_folders, publish_subjects, read_training_set
from somnigrid.session import run_concurrently
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sources.schemas import STANDARD_MEASURES
from somnigrid.sources.study import Study

TOLERANCE = 1e-9

_ROW_KEYS = ["ts", "folder", "subject_id"]
_CHANGE_TYPES = ("added", "removed", "changed", "unchanged")


def compare_releases(
    outputs: OutputStore,
    old_release: int,
    new_release: int,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Count the added, removed, changed and unchanged seconds between two releases, per folder and subject.

    A second counts as changed if any standard measure is null in only one release or differs by more than
    ``tolerance``. Only subjects whose files differ are joined; all other rows are counted as unchanged.
    """
    revised_subjects = LookupTable(
        outputs.training_set.subjects_revised_between(old_release, new_release),
        ["subject_id"],
    )
    old_df, new_df = (
        read_training_set(outputs, number) for number in (old_release, new_release)
    )
    measures_expr = f"array({', '.join(STANDARD_MEASURES)})"
    differs_expr = f"coalesce(abs(before - after) > {double(tolerance)}, isnull(before) != isnull(after))"
    change_type_expr = f"""CASE WHEN old IS NULL THEN 'added'
                      WHEN new IS NULL THEN 'removed'
                      WHEN array_contains(zip_with(old, new, (before, after) -> {differs_expr}), true) THEN 'changed'
                      ELSE 'unchanged' END AS change"""
    return (
        revised_subjects.matching(old_df)
        .selectExpr(*_ROW_KEYS, f"{measures_expr} AS old")
        .join(
            revised_subjects.matching(new_df).selectExpr(
                *_ROW_KEYS, f"{measures_expr} AS new"
            ),
            _ROW_KEYS,
            "full",
        )
        .selectExpr("folder", "subject_id", change_type_expr)
        .union(
            revised_subjects.not_matching(new_df).selectExpr(
                "folder", "subject_id", "'unchanged'"
            )
        )
        .groupBy("folder", "subject_id")
        .agg(
            *exprs(
                *(
                    f"count_if(change = '{change_type}') AS {change_type}_count"
                    for change_type in _CHANGE_TYPES
                )
            )
        )
    )


def release_on_time_files(
    study: Study,
    outputs: OutputStore,
    zone: str = UTC,
    matching: PhaseMatchMode = PhaseMatchMode.TIME_OF_DAY,
) -> Study:
    """Publish the training set without late files, and return the study filtered to the subjects they affect."""
    late_uploads = late_files(study["export_files"])
    phases, affected_subjects = run_concurrently(
        study.spark,
        lambda: phases_of_study(
            study.narrowed(late_uploads.not_matching), zone, matching
        ),
        lambda: touched_subjects(study, late_uploads),
    )
    outputs.training_set.rebuild(in_folders(phases))
    return study.choosing(affected_subjects)


def release_late_uploads(
    spark: SparkSession,
    study_dir: str,
    output_dir: str | None = None,
    zone: str = UTC,
    matching: PhaseMatchMode = PhaseMatchMode.TIME_OF_DAY,
) -> DataFrame:
    """Publish the training set from on-time files, republish it with the late files, and compare the two releases."""
    outputs = OutputStore(spark, output_dir)
    affected_study = release_on_time_files(
        outputs.open_study(study_dir), outputs, zone, matching
    )
    publish_subjects(
        phases_of_study(affected_study, zone, matching), affected_study, outputs
    )
    latest_release = outputs.training_set.releases.count()
    return compare_releases(outputs, latest_release - 1, latest_release)
