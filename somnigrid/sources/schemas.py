"""Schemas for a study's raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from somnigrid.functions.paths import DEVICE_NAMES

FILE_KEYS = ("subject_id", "source_file")

_FILE_KEY_SCHEMA = "subject_id STRING, source_file STRING"

RAW_SCHEMAS = {
    "empatica_acc": f"{_FILE_KEY_SCHEMA}, ts_machine DOUBLE, ts_empt DOUBLE, ax DOUBLE, ay DOUBLE, az DOUBLE",
    "empatica_channels": f"{_FILE_KEY_SCHEMA}, channel STRING, ts_machine DOUBLE, ts_empt DOUBLE, reading DOUBLE",
    "emfit_files": f"{_FILE_KEY_SCHEMA}, csv_text STRING",
    "polar_files": f"{_FILE_KEY_SCHEMA}, csv_text STRING",
    "ticwatch_rows": f"{_FILE_KEY_SCHEMA}, start_ms BIGINT, hr DOUBLE",
    "fitbit_rows": (
        f"{_FILE_KEY_SCHEMA}, ts_text STRING, sedentary_fitbit DOUBLE, lightlyactive_fitbit DOUBLE,"
        " fairlyactive_fitbit DOUBLE, veryactive_fitbit DOUBLE, hr_fitbit DOUBLE"
    ),
    "applewatch_rows": f"{_FILE_KEY_SCHEMA}, date_text STRING, time_text STRING, hr DOUBLE",
    "ecg_rows": f"{_FILE_KEY_SCHEMA}, ts_text STRING, hr_biosignalsplux DOUBLE",
    "export_files": "file_id BIGINT, source_file STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ",
    "empatica_feed": "subject_id STRING, channel STRING, ts_machine DOUBLE, reading DOUBLE, arrived_at TIMESTAMP_NTZ",
    "sleep_scores": "subject_id STRING, scorer STRING, epoch_ts TIMESTAMP_NTZ, stage STRING",
}

# Tables that hold exported recordings, and the subset that stores one row per file.
RECORDING_TABLES = tuple(
    name for name, schema in RAW_SCHEMAS.items() if schema.startswith(_FILE_KEY_SCHEMA)
)
WHOLE_FILE_TABLES = ("emfit_files", "polar_files")

# Row-level tables that allow extra columns, mapped to the device name used as those columns' suffix.
EXTENSIBLE_TABLES = {
    "ticwatch_rows": "ticwatch",
    "fitbit_rows": "fitbit",
    "applewatch_rows": "applewatch",
    "ecg_rows": "biosignalsplux",
}

# Extra wristband fields keep their original names.
WRISTBAND_TABLES = ("empatica_acc", "empatica_channels")

# The raw source tables for each device table.
DEVICE_TABLES = {
    "empatica": WRISTBAND_TABLES,
    "emfitqs": ("emfit_files",),
    "ticwatch": ("ticwatch_rows",),
    "polarh10": ("polar_files",),
    "fitbit": ("fitbit_rows",),
    "applewatch": ("applewatch_rows",),
}

_SIGNALS = ("AX", "AY", "AZ", "VectorA")

# CSV headers for the device tables' activity labels and measures, spelled as downstream model code expects.
_LABEL_HEADERS = (
    *(f"PA_lvl_{signal}_empatica" for signal in _SIGNALS),
    "PA_lvl_fitbit",
)
_MEASURE_HEADERS = (
    *(f"HR_{device}" for device in DEVICE_NAMES),
    *(
        f"{name}_empatica"
        for name in (*_SIGNALS, "BATT", "BVP", "GSR", "IBI", "TAG", "TEMP", "HR_IBI")
    ),
    *(f"{axis}_empatica_abs" for axis in _SIGNALS[:3]),
    *(
        f"{level}_fitbit"
        for level in ("Sedentary", "LightlyActive", "FairlyActive", "VeryActive")
    ),
    *(f"{label}_encoded" for label in _LABEL_HEADERS),
    "RR_emfitqs",
    "act_emfitqs",
)
TIMESTAMP_HEADER = "Timestamp"
CSV_HEADERS = {
    header.lower(): header for header in (*_LABEL_HEADERS, *_MEASURE_HEADERS)
}

# Measures present in every grid, regardless of which devices were worn.
STANDARD_MEASURES = tuple(sorted(map(str.lower, _MEASURE_HEADERS)))


class InvalidStudyError(ValueError):
    """Raised when the input is not a study or one of its tables is missing a required column."""


def column_names(table: str) -> list[str]:
    """Return the column names declared in a raw table's schema."""
    return [column.split()[0] for column in RAW_SCHEMAS[table].split(", ")]


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )
