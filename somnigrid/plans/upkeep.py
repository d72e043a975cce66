"""Output folder maintenance: subject withdrawal and table compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.clocks import UTC
from somnigrid.functions.expressions import exprs, strings
from somnigrid.plans.csv_export import withdraw_exported_files
from somnigrid.plans.protocol import PhaseMatchMode
from somnigrid.plans.segmentation import phases_of_study
from somnigrid.plans.training_set import (
    FOLDERS,
    in_folders,
    read_training_set,
    training_manifest,
)
from somnigrid.session import map_concurrently
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sinks.subject_table import MOST_RUNS, MOST_SUPERSEDED_SHARE
from somnigrid.storage import checkpoint_to_shared_storage

PROTOCOL_FOLDERS = tuple(
    FOLDERS[phase] for phase in ("resting", "sleeping", "activity")
)


def withdraw_subjects(outputs: OutputStore, subjects_df: DataFrame) -> None:
    """Republish every per-subject table and both CSV exports, excluding each ``subject_id`` in ``subjects_df``.

    Runs a few jobs per table regardless of the number of subjects. An interrupted call can be completed by retrying.
    The subjects' data remains in earlier releases and the tree manifest, and reprocessing their exports adds them back.
    """
    withdrawn_df = checkpoint_to_shared_storage(subjects_df.select("subject_id"))
    withdraw_exported_files(outputs, withdrawn_df)
    map_concurrently(
        outputs.spark,
        lambda table: table.withdraw(withdrawn_df),
        list(outputs.stored_tables().values()),
    )


def compact_tables(
    outputs: OutputStore,
    max_runs: int = MOST_RUNS,
    max_superseded_ratio: float = MOST_SUPERSEDED_SHARE,
) -> dict[str, int]:
    """Compact the per-subject tables that need it, and return the number of runs merged per table."""
    tables = outputs.stored_tables()
    counts = map_concurrently(
        outputs.spark,
        lambda name: tables[name].compact(max_runs, max_superseded_ratio),
        [*tables],
    )
    return dict(zip(tables, counts))


def release_per_protocol_set(
    spark: SparkSession,
    study_dir: str,
    output_dir: str | None = None,
    zone: str = UTC,
    matching: PhaseMatchMode = PhaseMatchMode.TIME_OF_DAY,
    required: Sequence[str] = PROTOCOL_FOLDERS,
    least_seconds: int = 60,
) -> DataFrame:
    """Publish the training set for all subjects, then republish it with only those who completed the protocol.

    Models that compare phases within a subject need at least ``least_seconds`` of data in each ``required`` folder.
    Subjects below this threshold are withdrawn but remain readable in the first release. Returns a per-subject report
    with ``lacking_folders``, the first release's ``released_rows``, and the current release's row count and heart rate
    sum.
    """
    outputs = OutputStore(spark, output_dir)
    outputs.training_set.rebuild(
        in_folders(phases_of_study(outputs.open_study(study_dir), zone, matching))
    )
    complete_expr = (
        f"collect_set(folder) FILTER (WHERE second_count >= {least_seconds})"
    )
    missing_expr = f"concat_ws(',', array_except(array({strings(required)}), {complete_expr})) AS lacking_folders"
    by_subject = training_manifest(read_training_set(outputs)).groupBy("subject_id")
    coverage_df = checkpoint_to_shared_storage(
        by_subject.agg(*exprs(missing_expr, "sum(second_count) AS released_rows"))
    )

    outputs.training_set.withdraw(coverage_df.filter("lacking_folders != ''"))
    outputs.training_set.compact()
    agg_exprs = exprs(
        "sum(second_count) AS retained_rows", "sum(hr_sum) AS retained_hr_sum"
    )
    retained_df = (
        training_manifest(read_training_set(outputs))
        .groupBy("subject_id")
        .agg(*agg_exprs)
    )
    return coverage_df.join(retained_df, "subject_id", "left").fillna(0)
