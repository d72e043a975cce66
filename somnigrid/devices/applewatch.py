"""Apple Watch exports, which have separate date and time columns. A subject may have multiple exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.clocks import (
    CompositeClock,
    DropObserver,
    timestamp,
    unwatched,
)
from somnigrid.functions.measures import finite_or_null
from somnigrid.operators.blocks import over_all_blocks, summarize_blocks
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sources.schemas import FILE_KEYS
from somnigrid.sources.study import Study

# The export's time zone column is unreliable, so timestamps are used without conversion.
CLOCK = CompositeClock(
    "concat(date_text, ' ', time_text)", fields=("date_text", "time_text")
)

_DATE_BLOCKS = 4096


def filter_first_export(raw_df: DataFrame) -> DataFrame:
    """Keep only each subject's first export, ordered by path. Later exports overlap it and would be double-counted.

    This runs before timestamps are parsed, so large subjects are distributed by a hash of the raw date string.
    """
    with_block_df = raw_df.selectExpr(
        "*", f"pmod(hash(date_text), {_DATE_BLOCKS}) AS block"
    )
    min_path_expr = f"min(least_path) {over_all_blocks(['subject_id'])} AS source_file"
    first_export_df = summarize_blocks(
        with_block_df,
        ["subject_id"],
        ["min(source_file) AS least_path"],
        [min_path_expr],
    )
    return with_block_df.join(first_export_df, ["block", *FILE_KEYS], "semi").drop(
        "block"
    )


def samples(
    raw_df: DataFrame, extras: Sequence[str] = (), watch: DropObserver = unwatched
) -> DataFrame:
    """Return rows with a valid timestamp, with missing ``hr`` values set to null."""
    return CLOCK.place(raw_df, watch).selectExpr(
        *FILE_KEYS, "t", f"{finite_or_null('hr')} AS hr", *extras
    )


def normalize(study: Study, all_exports: bool = False) -> DataFrame:
    """Return heart rates from each subject's first export, or from all exports, without range validation."""
    raw_df, extras = study.with_extras("applewatch_rows")
    samples_df = samples(
        raw_df if all_exports else filter_first_export(raw_df),
        extras,
        study.watch("applewatch_rows"),
    )
    return samples_df.selectExpr(
        "subject_id", f"{timestamp()} AS ts", "hr AS hr_applewatch", *extras
    )


def normalize_applewatch(
    spark: SparkSession,
    study_dir: str,
    output_dir: str | None = None,
    subjects: Sequence[str] | None = None,
) -> DataFrame:
    """Write the heart rates from each subject's first export and return the stored table."""
    outputs = OutputStore(spark, output_dir)
    study = outputs.open_study(study_dir, subjects, ["applewatch_rows"])
    return outputs.store_device("applewatch", normalize(study), study)
