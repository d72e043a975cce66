"""Lab ECG heart rate tables, which are produced externally and only need to be ingested."""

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
from somnigrid.functions.paths import is_auxiliary
from somnigrid.sources.schemas import FILE_KEYS
from somnigrid.sources.study import Study, open_study

# Fractional seconds are truncated.
CLOCK = CompositeClock("substring_index(ts_text, '.', 1)", fields=("ts_text",))


def samples(
    raw_df: DataFrame, extras: Sequence[str] = (), watch: DropObserver = unwatched
) -> DataFrame:
    """Return rows with a valid timestamp, excluding noisy auxiliary files, with missing ``hr`` values set to null."""
    filtered_df = raw_df.filter(f"NOT {is_auxiliary('source_file')}")
    return CLOCK.place(filtered_df, watch).selectExpr(
        *FILE_KEYS, "t", f"{finite_or_null('hr_biosignalsplux')} AS hr", *extras
    )


def normalize(study: Study) -> DataFrame:
    """Return ECG heart rates with whole-second timestamps and their source file, without range validation."""
    raw_df, extras = study.with_extras("ecg_rows")
    samples_df = samples(raw_df, extras, study.watch("ecg_rows"))
    return samples_df.selectExpr(
        *FILE_KEYS, f"{timestamp()} AS ts", "hr AS hr_biosignalsplux", *extras
    )


def import_external_tables(spark: SparkSession, study_dir: str) -> DataFrame:
    """Load the ECG heart rate tables as a device table that can be fused with the other devices."""
    return normalize(open_study(spark, study_dir))
