"""Output folder layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from somnigrid.sinks.released_files import VersionedFileStore
from somnigrid.sinks.subject_table import SubjectTable, as_partitioned, by_day
from somnigrid.sources.dropped_rows import DroppedRowMetrics
from somnigrid.sources.schemas import DEVICE_TABLES, RECORDING_TABLES
from somnigrid.sources.study import Study, open_study
from somnigrid.sources.tree_manifest import TreeManifest
from somnigrid.storage import (
    escape_glob,
    list_matching_paths,
    resolve_output_folder,
    qualify_path,
)

# Devices whose table files are ordered by time.
_TIME_ORDERED_SOURCES = ("empatica", "emfitqs", "ticwatch", "polarh10")


class OutputStore:
    """Storage for job outputs. If no folder is given, a new one is allocated on shared storage.

    Each table release records under ``dropped`` the number of raw records excluded for invalid timestamps.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder, "outputs")
        self._is_named = bool(folder)
        self.dropped = DroppedRowMetrics(spark)
        self.exports = TreeManifest(spark, self.path("exports"))
        self.grid = self.table("grid")
        self.phases = self.table("phases")
        self.training_set = self.table("training_set", above=["folder"])
        self.device_csv = self.files("device_csv")
        self.training_csv = self.files("training_csv")

    def open_study(
        self,
        study_dir: str,
        subjects: Sequence[str] | None = None,
        tables: Sequence[str] = RECORDING_TABLES,
    ) -> Study:
        """Open a study whose results are written to this store, and validate the input ``tables``."""
        shared_manifest = (
            None if self._is_named else TreeManifest.shared(self.spark, str(study_dir))
        )
        study = open_study(
            self.spark,
            study_dir,
            subjects,
            shared_manifest or self.exports,
            self.dropped,
        )
        study.validate(tables)
        return study

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the output folder."""
        return f"{self.folder}/{name}"

    def table(self, name: str, above: Sequence[str] = ()) -> SubjectTable:
        """Return a per-subject table inside the output folder."""
        return SubjectTable(
            self.spark,
            self.path(name),
            above,
            approve=lambda: {"dropped": self.dropped.report()},
        )

    def files(self, name: str) -> VersionedFileStore:
        """Return a versioned store of named files inside the output folder."""
        return VersionedFileStore(
            self.spark,
            self.path(name),
            approve=lambda: {"dropped": self.dropped.report()},
        )

    def device(self, device: str) -> SubjectTable:
        """Return the normalised table for a device."""
        return SubjectTable(
            self.spark,
            self.path(f"devices/{device}"),
            in_days=device in _TIME_ORDERED_SOURCES,
            approve=lambda: {"dropped": self.dropped.report(DEVICE_TABLES[device])},
        )

    def stored_tables(self) -> dict[str, SubjectTable]:
        """Return all published per-subject tables, keyed by path relative to the output folder."""
        base_path = qualify_path(self.spark, self.folder)
        matches = (
            list_matching_paths(self.spark, f"{escape_glob(base_path)}/{pattern}/rows")
            for pattern in ("*", "devices/*")
        )
        names = sorted(
            path.removeprefix(f"{base_path}/").removesuffix("/rows")
            for paths in matches
            for path in paths
        )
        return {
            name: table
            for name in names
            if (table := SubjectTable.at(self.spark, self.path(name))).exists()
        }

    def has_devices(self) -> bool:
        """Return whether any device table exists."""
        return any(self.device(device).exists() for device in DEVICE_TABLES)

    def write_device(self, device: str, df: DataFrame, study: Study) -> None:
        """Overwrite a device's rows for the subjects in ``study``. Wristband data is already partitioned by day."""
        self.device(device).replace(
            df, study.subjects, as_partitioned if device == "empatica" else by_day
        )

    def store_device(self, device: str, df: DataFrame, study: Study) -> DataFrame:
        """Write a device table with ``write_device`` and read it back."""
        self.write_device(device, df, study)
        return self.device(device).read(df.schema)
