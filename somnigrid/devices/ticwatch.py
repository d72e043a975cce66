"""Ticwatch data: heart rates over intervals given in epoch milliseconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.clocks import (
    UTC,
    EpochMillis,
    DropObserver,
    timestamp,
    unwatched,
)
from somnigrid.functions.measures import finite_or_null
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sources.schemas import FILE_KEYS
from somnigrid.sources.study import Study

CLOCK = EpochMillis("start_ms")


def samples(
    raw_df: DataFrame, extras: Sequence[str] = (), watch: DropObserver = unwatched
) -> DataFrame:
    """Return rows with a valid interval start, used as the timestamp, with missing ``hr`` values set to null."""
    return CLOCK.place(raw_df, watch).selectExpr(
        *FILE_KEYS, "t", f"{finite_or_null('hr')} AS hr", *extras
    )


def normalize(study: Study, zone: str = UTC) -> DataFrame:
    """Return heart rates timestamped at the start of their interval, without range validation."""
    raw_df, extras = study.with_extras("ticwatch_rows")
    samples_df = samples(raw_df, extras, study.watch("ticwatch_rows"))
    return samples_df.selectExpr(
        "subject_id", f"{timestamp('t', zone)} AS ts", "hr AS hr_ticwatch", *extras
    )


def normalize_ticwatch(
    spark: SparkSession,
    study_dir: str,
    output_dir: str | None = None,
    zone: str = UTC,
    subjects: Sequence[str] | None = None,
) -> DataFrame:
    """Write Ticwatch heart rates per subject, sorted by time, and return the stored table."""
    outputs = OutputStore(spark, output_dir)
    study = outputs.open_study(study_dir, subjects, ["ticwatch_rows"])
    return outputs.store_device("ticwatch", normalize(study, zone), study)
