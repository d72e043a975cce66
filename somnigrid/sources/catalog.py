"""Classify the files in a study directory by subject, device and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions import paths
from somnigrid.sources.study import open_study


def classify_files(listing: DataFrame) -> DataFrame:
    """Add ``subject_id``, ``kind``, ``device`` and a ``channels`` array to a listing, derived from ``source_file``.

    ``kind`` is ``raw`` (a device export), ``external`` (a preprocessed table), ``excluded`` (a working copy of an
    external table) or ``ignored``.
    """
    path_column = "source_file"
    annotated = listing.selectExpr(
        "*",
        f"{paths.extract_raw_device(path_column)} AS raw_device",
        f"{paths.matches_location(path_column, paths.EXTERNAL_TABLES)} AS ready_made",
    )
    return annotated.selectExpr(
        "* EXCEPT (raw_device, ready_made)",
        f"{paths.extract_subject_id(path_column)} AS subject_id",
        f"""CASE WHEN raw_device IS NOT NULL THEN 'raw'
                 WHEN NOT ready_made THEN 'ignored'
                 WHEN {paths.is_auxiliary(path_column)} THEN 'excluded'
                 ELSE 'external' END AS kind""",
        f"IF(ready_made, {paths.extract_device_name(path_column)}, raw_device) AS device",
        f"IF(raw_device = 'empatica', {paths.extract_channels(path_column)}, NULL) AS channels",
    )


def catalog_export_files(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return the subject, kind, device and channels of every file in the study, including files that no job reads."""
    return classify_files(open_study(spark, study_dir)["export_files"]).selectExpr(
        "file_id",
        "source_file",
        "subject_id",
        "kind",
        "device",
        "array_join(channels, ',') AS channels",
    )
