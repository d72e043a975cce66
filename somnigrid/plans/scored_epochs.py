"""Build a labelled sleep dataset of fused measures and the lab-scored sleep stage for each 30-second epoch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.clocks import (
    HOUR,
    UTC,
    floor_to_bucket,
    truncate_to_second,
    timestamp,
)
from somnigrid.operators.medians import median_grid
from somnigrid.physiology.sleep_scoring import EPOCH_DURATION, aggregate_epoch_scores
from somnigrid.plans.fusion import study_grid, tables_made_elsewhere
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sinks.subject_table import by_day
from somnigrid.sources.schemas import RECORDING_TABLES, STANDARD_MEASURES
from somnigrid.storage import checkpoint_to_shared_storage


def publish_scored_epochs(
    spark: SparkSession, study_dir: str, output_dir: str | None = None, zone: str = UTC
) -> DataFrame:
    """Publish the median of each measure for epochs with data and an agreed stage, and return the stored table.

    Seconds are weighted equally regardless of sampling rate. Epochs with conflicting scores are written to
    ``disputed_epochs`` with their scorers and stages. Both tables are fully rebuilt, so no stale rows remain.
    """
    outputs = OutputStore(spark, output_dir)
    study = outputs.open_study(study_dir, tables=[*RECORDING_TABLES, "sleep_scores"])
    scores_df = checkpoint_to_shared_storage(
        aggregate_epoch_scores(study["sleep_scores"])
    )
    disputed_df = scores_df.filter("stage IS NULL").selectExpr(
        "subject_id", f"{timestamp()} AS ts", "inline(scores)"
    )
    outputs.table("disputed_epochs").rebuild(by_day(disputed_df))

    seconds_df = (
        study_grid(study, zone, tables_made_elsewhere(study))
        .selectExpr(
            "subject_id",
            f"{floor_to_bucket(EPOCH_DURATION, truncate_to_second('ts'))} AS t",
            "1 AS second_count",
            *STANDARD_MEASURES,
        )
        .selectExpr("*", f"t div {HOUR} AS hour")
    )
    block_keys = ["subject_id", "hour"]
    labelled_df = (
        median_grid(
            [seconds_df],
            [*block_keys, "t"],
            packed_by=block_keys,
            counted=["second_count"],
        )
        .join(scores_df.filter("stage IS NOT NULL"), ["t", "subject_id"])
        .selectExpr(
            f"{timestamp()} AS ts",
            "subject_id",
            "stage",
            "second_count",
            *STANDARD_MEASURES,
        )
    )
    table = outputs.table("scored_epochs")
    table.rebuild(by_day(labelled_df))
    return table.read(labelled_df.schema).withColumnRenamed("ts", "epoch_ts")
