"""SQL expressions that parse export paths of the form ``<subject>_<date>/<device directory>/<name>``."""

from __future__ import annotations

import re
from collections.abc import Iterable

from somnigrid.functions.expressions import strings

SUBJECT_FOLDERS = "Subject[0-9]*"

# Wristband channels, as spelled in the export file names.
CHANNELS = ("Acc", "Batt", "Bvp", "Gsr", "Hr", "Ibi", "Tag", "Tmp")

# Device names to match against the path of an external table, in priority order.
DEVICE_NAMES = (
    "applewatch",
    "fitbit",
    "emfitqs",
    "ticwatch",
    "polarh10",
    "empatica",
    "biosignalsplux",
)

# (directory, file name) glob patterns for each device's raw exports, relative to a subject folder.
RAW_EXPORTS = {
    "empatica": ("Empatica", "subject*"),
    "emfitqs": ("EmfitQS", "subject*"),
    "ticwatch": ("Ticwatch", "subject*.csv"),
    "polarh10": ("PolarH10", "subject*.csv"),
    "fitbit": ("Fitbit", "subject*.csv"),
    "applewatch": ("Apple*", "subject*.csv"),
}

# Location of the preprocessed external tables, and the suffixes of their intermediate files, which no job uses.
EXTERNAL_TABLES = ("All_Device_Preprocess", "*.csv")
AUXILIARY_ENDINGS = ("_raw.csv", "_biosppy.csv")


def extract_subject_id(path: str) -> str:
    """Extract the leading subject ID, or null. Matches all digits so that Subject10 and Subject100 stay distinct."""
    return f"regexp_substr({path}, '^Subject[0-9]+')"


def subject_folder_glob(subjects: Iterable[str] | None) -> str:
    """Build a glob for the given subjects' folders, or for all subjects if None. Malformed IDs match no folder."""
    if subjects is None:
        return SUBJECT_FOLDERS
    names = sorted({name for name in subjects if re.fullmatch("Subject[0-9]+", name)})
    return (
        "{" + ",".join(f"{name},{name}[^0-9]*" for name in names) + "}"
        if names
        else "Subject"
    )


def matches_location(path: str, location: tuple[str, str]) -> str:
    """Check whether a path is a subject folder followed by exactly the given directory and file name patterns."""
    pattern = (
        "/".join(location)
        .replace(".", r"\.")
        .replace("*", "[^/]*")
        .translate(str.maketrans("{,}", "(|)"))
    )
    return rf"({path} RLIKE r'^Subject[0-9][^/]*/{pattern}\z')"


def extract_channels(path: str) -> str:
    """Extract the array of wristband channels that appear in a file name."""
    return f"filter(array({strings(CHANNELS)}), name -> contains(substring_index({path}, '/', -1), name))"


def extract_raw_device(path: str) -> str:
    """Extract the device from a raw export path, or null for other paths. Wristband files must name a channel."""
    conditions = {
        device: matches_location(path, location)
        for device, location in RAW_EXPORTS.items()
    }
    conditions["empatica"] += f" AND size({extract_channels(path)}) > 0"
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{device}'"
            for device, condition in conditions.items()
        )
        + " END"
    )


def extract_device_name(path: str) -> str:
    """Extract the first entry of ``DEVICE_NAMES`` that a path contains, or null."""
    return (
        "CASE "
        + " ".join(
            f"WHEN contains({path}, '{name}') THEN '{name}'" for name in DEVICE_NAMES
        )
        + " END"
    )


def is_auxiliary(path: str) -> str:
    """Check whether a path is an intermediate file of an external table."""
    return (
        "("
        + " OR ".join(f"endswith({path}, '{suffix}')" for suffix in AUXILIARY_ENDINGS)
        + ")"
    )


def decode_uri(uri: str) -> str:
    """Decode a percent-encoded path from Spark's file metadata."""
    return f"url_decode(replace({uri}, '+', '%2B'))"


# Derives an export's ``subject_id`` and ``source_file`` from ``file_uri``, the trailing part of its path.
FILE_COLUMNS = (
    f"{extract_subject_id(decode_uri('file_uri'))} AS subject_id",
    f"{decode_uri('file_uri')} AS source_file",
)

# For exports read with line numbers, maps a ``source_file`` predicate to the number of lines before the header.
PREAMBLES = {
    matches_location("source_file", RAW_EXPORTS[device]): lines
    for device, lines in (("emfitqs", 0), ("polarh10", 2))
}
