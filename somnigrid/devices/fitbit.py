"""Fitbit tracker data: heart rate and an activity level encoded as four one-hot flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.activity import code_to_label, one_hot_to_code
from somnigrid.functions.clocks import (
    MINUTE,
    TextClock,
    DropObserver,
    floor_to_bucket,
    timestamp,
    unwatched,
)
from somnigrid.functions.expressions import exprs
from somnigrid.functions.measures import finite_or_null, valid_bpm
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sources.schemas import FILE_KEYS
from somnigrid.sources.study import Study

CLOCK = TextClock("ts_text", separator="_")

# Fitbit activity levels, encoded as 1 to 4 in this order. Each has a flag column of the same name.
LEVELS = (
    "Sedentary_fitbit",
    "LightlyActive_fitbit",
    "FairlyActive_fitbit",
    "VeryActive_fitbit",
)
FLAGS = tuple(level.lower() for level in LEVELS)


def samples(
    raw_df: DataFrame, extras: Sequence[str] = (), watch: DropObserver = unwatched
) -> DataFrame:
    """Return rows with a valid timestamp, with missing flags and ``hr`` set to null, plus the flags' ``level_code``."""
    cleaned_df = CLOCK.place(raw_df, watch).selectExpr(
        *FILE_KEYS,
        "t",
        *(f"{finite_or_null(flag)} AS {flag}" for flag in FLAGS),
        f"{finite_or_null('hr_fitbit')} AS hr",
        *extras,
    )
    return cleaned_df.selectExpr("*", f"{one_hot_to_code(FLAGS)} AS level_code")


def aggregate_minutes(raw_df: DataFrame) -> DataFrame:
    """Compute the maximum ``level_code`` and the sum, count and median of valid heart rates per subject and minute."""
    return (
        samples(raw_df)
        .selectExpr(
            "subject_id",
            f"{floor_to_bucket(MINUTE)} AS t",
            "level_code",
            f"{valid_bpm('hr')} AS bpm",
        )
        .groupBy("t", "subject_id")
        .agg(
            *exprs(
                "max(level_code) AS level_code",
                "sum(bpm) AS bpm_sum",
                "count(bpm) AS bpm_count",
                "median(bpm) AS median_bpm",
            )
        )
    )


def normalize(study: Study) -> DataFrame:
    """Return Fitbit rows with the activity level as both a label and an ordinal code."""
    raw_df, extras = study.with_extras("fitbit_rows")
    return samples(raw_df, extras, study.watch("fitbit_rows")).selectExpr(
        "subject_id",
        f"{timestamp()} AS ts",
        *FLAGS,
        "hr AS hr_fitbit",
        f"{code_to_label('level_code', LEVELS)} AS pa_lvl_fitbit",
        "level_code AS pa_lvl_fitbit_encoded",
        *extras,
    )


def normalize_fitbit(
    spark: SparkSession,
    study_dir: str,
    output_dir: str | None = None,
    subjects: Sequence[str] | None = None,
) -> DataFrame:
    """Write the Fitbit table per subject and return the stored table."""
    outputs = OutputStore(spark, output_dir)
    study = outputs.open_study(study_dir, subjects, ["fitbit_rows"])
    return outputs.store_device("fitbit", normalize(study), study)
