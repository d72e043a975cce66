"""Polar chest strap files: a two-line preamble with the start time, followed by one line per second."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions import csv_text
from somnigrid.functions.clocks import (
    MAX_VALID_MICROS,
    SECOND,
    CompositeClock,
    DropObserver,
    timestamp,
    unwatched,
)
from somnigrid.functions.expressions import evaluated_once
from somnigrid.functions.measures import finite_or_null, is_valid_bpm
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sources.schemas import FILE_KEYS
from somnigrid.sources.study import Study
from somnigrid.sources.whole_files import explode_data_lines, split_sections

RATE_FIELD = "HR (bpm)"
PREAMBLE_LINES = 2
PREAMBLE_FIELDS = {"date_text": "Date", "time_text": "Start time", "sport": "Sport"}

# The preamble date is day-first, so reverse its parts to match the other devices' format.
START_CLOCK = CompositeClock(
    "concat(array_join(reverse(split(date_text, '-')), '-'), ' ', time_text)",
    fields=("date_text", "time_text"),
)

# Number of leading data lines in a recording chunk that have a valid timestamp.
_READABLE_SECONDS = f"({MAX_VALID_MICROS} - start_t) div {SECOND} - 1 - lines_before"
READABLE_LINES = (
    f"IF(start_t IS NULL, 0L, greatest(least(size(body), {_READABLE_SECONDS}), 0))"
)


def with_start_time(files_df: DataFrame) -> DataFrame:
    """Add the fields parsed from each row's ``preamble``, plus ``start_t`` (null if the start time is invalid)."""
    parsed_df = files_df.selectExpr(
        "*",
        f"{csv_text.names('get(preamble, 0)')} AS preamble_names",
        f"{csv_text.split_fields('get(preamble, 1)')} AS preamble_cells",
    ).selectExpr(
        "* EXCEPT (preamble_names, preamble_cells)",
        *(
            f"{csv_text.field('preamble_cells', csv_text.header_index('preamble_names', field))} AS {column}"
            for column, field in PREAMBLE_FIELDS.items()
        ),
    )
    return evaluated_once(
        parsed_df.selectExpr("*", f"{START_CLOCK.micros} AS start_t"), "start_t"
    )


def parse_recordings(files_df: DataFrame) -> DataFrame:
    """Return one row per file, or per chunk of a large file, with its sections and the ``with_start_time`` columns."""
    return with_start_time(split_sections(files_df, PREAMBLE_LINES))


def lines(files_df: DataFrame, watch: DropObserver = unwatched) -> DataFrame:
    """Return the data lines of files with a valid start time, each timestamped ``line_no`` seconds after the start.

    The files' elapsed time field is unreliable and is ignored. A line without a heart rate still takes up one second.
    """
    observed_df = watch(
        parse_recordings(files_df),
        f"IF(start_t IS NULL, {START_CLOCK.fault}, NULL)",
        "size(body)",
    )
    valid_df = observed_df.filter("start_t IS NOT NULL")
    lines_df = explode_data_lines(valid_df, {"rate_text": RATE_FIELD}).selectExpr(
        *FILE_KEYS,
        "line_no",
        f"start_t + line_no * {SECOND} AS t",
        f"{csv_text.number('rate_text')} AS hr",
    )
    return evaluated_once(lines_df, "hr").selectExpr(
        "* EXCEPT (hr)", f"{finite_or_null('hr')} AS hr"
    )


def samples(files_df: DataFrame) -> DataFrame:
    """Return the rows from ``lines`` whose derived timestamp is also in the valid range."""
    return lines(files_df).filter(f"t < {MAX_VALID_MICROS}")


def get_valid_samples(files_df: DataFrame) -> DataFrame:
    """Return samples with a valid heart rate, renaming ``hr`` to ``bpm``."""
    return samples(files_df).filter(is_valid_bpm("hr")).withColumnRenamed("hr", "bpm")


def normalize(study: Study) -> DataFrame:
    """Return one row per data line, skipping files with an invalid start time."""
    lines_df = lines(study["polar_files"], study.watch("polar_files"))
    return lines_df.selectExpr(
        "subject_id", f"{timestamp()} AS ts", "hr AS hr_polarh10"
    )


def normalize_polar(
    spark: SparkSession,
    study_dir: str,
    output_dir: str | None = None,
    subjects: Sequence[str] | None = None,
) -> DataFrame:
    """Write Polar heart rates per subject, sorted by time, and return the stored table."""
    outputs = OutputStore(spark, output_dir)
    study = outputs.open_study(study_dir, subjects, ["polar_files"])
    return outputs.store_device("polarh10", normalize(study), study)
