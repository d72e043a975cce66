"""Emfit bed sensor data, read as whole CSV files because headers vary between files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions import csv_text
from somnigrid.functions.clocks import (
    UTC,
    EpochSeconds,
    DropObserver,
    timestamp,
    unwatched,
)
from somnigrid.functions.expressions import evaluated_once
from somnigrid.functions.measures import finite_or_null
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sources.extra_fields import EXTRA_FIELDS_COLUMN, suffixed_positions_expr
from somnigrid.sources.schemas import FILE_KEYS
from somnigrid.sources.study import Study
from somnigrid.sources.whole_files import explode_data_lines, split_sections

CLOCK_FIELD = "timestamp_from_machine"
CLOCK = EpochSeconds("epoch_seconds")
CLOCK_FAULT = (
    f"IF(epoch_seconds IS NULL AND clock_text != '', 'malformed', {CLOCK.fault})"
)

# Maps output columns to the sensor's known fields: heart rate, breaths per minute and movement.
MEASURE_FIELDS = {"hr_emfitqs": "HR", "rr_emfitqs": "RR", "act_emfitqs": "act"}


def records(
    files_df: DataFrame,
    fields: Mapping[str, str] | None = None,
    keep_extras: bool = False,
) -> DataFrame:
    """Return the rows from ``explode_data_lines``, with the timestamp as ``clock_text`` and ``epoch_seconds``."""
    extra_positions = (
        suffixed_positions_expr([CLOCK_FIELD, *MEASURE_FIELDS.values()], "_emfitqs")
        if keep_extras
        else None
    )
    lines_df = explode_data_lines(
        split_sections(files_df),
        {"clock_text": CLOCK_FIELD, **(fields or {})},
        extra_positions,
    )
    return evaluated_once(
        lines_df.selectExpr("*", f"{csv_text.number('clock_text')} AS epoch_seconds"),
        "epoch_seconds",
    )


def samples(
    files_df: DataFrame,
    measures: Sequence[str] = tuple(MEASURE_FIELDS),
    keep_extras: bool = False,
    watch: DropObserver = unwatched,
) -> DataFrame:
    """Return rows with a valid timestamp, with ``measures`` parsed as numbers and, optionally, the extra fields."""
    extras = [EXTRA_FIELDS_COLUMN] if keep_extras else []
    measure_exprs = (f"{csv_text.number(column)} AS {column}" for column in measures)
    lines_df = records(
        files_df, {column: MEASURE_FIELDS[column] for column in measures}, keep_extras
    )
    parsed_df = lines_df.selectExpr(
        *FILE_KEYS, "clock_text", "epoch_seconds", *measure_exprs, *extras
    )
    valid_df = CLOCK.place(
        watch(
            evaluated_once(parsed_df, *measures, *extras),
            f"IF({CLOCK.readable}, NULL, {CLOCK_FAULT})",
        )
    )
    return valid_df.selectExpr(
        *FILE_KEYS,
        "t",
        *(f"{finite_or_null(column)} AS {column}" for column in measures),
        *extras,
    )


def normalize(study: Study, zone: str = UTC, keep_extras: bool = True) -> DataFrame:
    """Return one row per line with a valid timestamp. Measures are not range-validated; extra fields get a suffix."""
    samples_df = samples(
        study["emfit_files"], keep_extras=keep_extras, watch=study.watch("emfit_files")
    )
    return samples_df.selectExpr(
        "subject_id",
        f"{timestamp('t', zone)} AS ts",
        "* EXCEPT (subject_id, source_file, t)",
    )


def normalize_emfit(
    spark: SparkSession,
    study_dir: str,
    output_dir: str | None = None,
    zone: str = UTC,
    subjects: Sequence[str] | None = None,
) -> DataFrame:
    """Write the Emfit table per subject, sorted by time and with all fields; return only the known columns."""
    outputs = OutputStore(spark, output_dir)
    study = outputs.open_study(study_dir, subjects, ["emfit_files"])
    stored_df = outputs.store_device("emfitqs", normalize(study, zone), study)
    return stored_df.select("subject_id", "ts", *MEASURE_FIELDS)
