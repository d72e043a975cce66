"""Read a study directly from its directory tree of vendor CSV exports.

The layout is ``<root>/<subject>_<date>/<device directory>/<file>``. It yields the same raw tables as a directory of
Parquet tables, so every job can run on either source.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions import paths
from somnigrid.functions.expressions import strings
from somnigrid.operators.lookup import LookupTable
from somnigrid.operators.stack import union_by_name
from somnigrid.session import map_concurrently
from somnigrid.sources.csv_inventory import CsvInventory, take_inventory
from somnigrid.sources.csv_records import FileSet
from somnigrid.sources.device_csv import read_external_lines
from somnigrid.sources.extra_fields import EXTRA_FIELDS_COLUMN, build_extra_field_lookup
from somnigrid.sources.file_listing import list_files
from somnigrid.sources.folders import read_stored_table
from somnigrid.sources.headed_csv import CsvWithHeader, with_fields_by_position
from somnigrid.sources.schemas import (
    FILE_KEYS,
    RAW_SCHEMAS,
    WRISTBAND_TABLES,
    column_names,
    empty_table,
)
from somnigrid.sources.tree_manifest import TreeManifest
from somnigrid.sources.whole_files import CHUNK_COLUMNS
from somnigrid.storage import Materializer, checkpoint_to_shared_storage

# Table under the root that logs the output files written into the tree.
WRITTEN_FILES_LOG = "somnigrid_written_files"

_SCALAR_CHANNELS = [channel for channel in paths.CHANNELS if channel != "Acc"]


@dataclass(frozen=True)
class _Dialect:
    """A vendor's single-header CSV format: its file location and ``column: (vendor field, type)`` mapping."""

    place: tuple[str, str]
    fields: Mapping[str, tuple[str, str]]
    clock_fields: tuple[str, ...]
    unused_fields: tuple[str, ...] = ()
    wanted: str = "true"


def _wristband_dialect(channels: Sequence[str], measures: Iterable[str]) -> _Dialect:
    directory, file_name = paths.RAW_EXPORTS["empatica"]
    fields = {
        name.lower(): (name, "DOUBLE") for name in ("TS_Machine", "TS_Empt", *measures)
    }
    return _Dialect(
        (directory, f"{file_name}{{{','.join(channels)}}}*"),
        fields,
        clock_fields=("TS_Machine",),
    )


_DIALECTS = {
    "empatica_acc": _wristband_dialect(["Acc"], ["ax", "ay", "az"]),
    "empatica_channels": _wristband_dialect(
        _SCALAR_CHANNELS, map(str.lower, _SCALAR_CHANNELS)
    ),
    "ticwatch_rows": _Dialect(
        paths.RAW_EXPORTS["ticwatch"],
        {"start_ms": ("start", "BIGINT"), "hr": ("value", "DOUBLE")},
        clock_fields=("start",),
        unused_fields=("end",),
    ),
    "fitbit_rows": _Dialect(
        paths.RAW_EXPORTS["fitbit"],
        {
            "ts_text": ("Timestamp", "STRING"),
            "sedentary_fitbit": ("Sedentary_fitbit", "DOUBLE"),
            "lightlyactive_fitbit": ("LightlyActive_fitbit", "DOUBLE"),
            "fairlyactive_fitbit": ("FairlyActive_fitbit", "DOUBLE"),
            "veryactive_fitbit": ("VeryActive_fitbit", "DOUBLE"),
            "hr_fitbit": ("HR_fitbit", "DOUBLE"),
        },
        clock_fields=("Timestamp",),
    ),
    "applewatch_rows": _Dialect(
        paths.RAW_EXPORTS["applewatch"],
        {
            "date_text": ("date", "STRING"),
            "time_text": ("time", "STRING"),
            "hr": ("hr", "DOUBLE"),
        },
        clock_fields=("date", "time"),
        unused_fields=("timezone",),
    ),
    "ecg_rows": _Dialect(
        paths.EXTERNAL_TABLES,
        {
            "ts_text": ("Timestamp", "STRING"),
            "hr_biosignalsplux": ("HR_biosignalsplux", "DOUBLE"),
        },
        clock_fields=("Timestamp",),
        wanted="array_contains(header, 'HR_biosignalsplux')",
    ),
}
_FILE_PATTERNS = {
    **{name: dialect.place for name, dialect in _DIALECTS.items()},
    "emfit_files": paths.RAW_EXPORTS["emfitqs"],
    "polar_files": paths.RAW_EXPORTS["polarh10"],
}


def _explode_channel_readings(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per scalar ``channel`` in its file name, with that channel's ``reading``."""
    exploded = lines.selectExpr(
        "*", "explode(array_remove(split(owner, ','), 'Acc')) AS channel"
    )
    return with_fields_by_position(
        exploded,
        {"reading": ("int(array_position(header, lower(channel))) - 1", "DOUBLE")},
    )


def read_written_files_log(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``path`` and ``subject_id`` of output files written into a tree, which must not be read as input."""
    return read_stored_table(
        spark, f"{root}/{WRITTEN_FILES_LOG}", "path STRING, subject_id STRING"
    )


class ExportTree:
    """Reads raw tables from a directory tree. A device or channel without files yields an empty table.

    Only files that belong to the given ``subjects`` and are needed for a table are opened. With a ``manifest``, headers
    are read only from new or changed files, and their malformed lines are quarantined. Malformed lines never appear in
    a table. Bed sensor and chest strap files are returned in chunks.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        subjects: Sequence[str] | None = None,
        manifest: TreeManifest | None = None,
    ) -> None:
        self._spark = spark
        self._root = root
        self._manifest = manifest
        self._subject_folders = paths.subject_folder_glob(subjects)
        self._visits = f"{root}/{self._subject_folders}"
        subject_predicate = f"{paths.extract_subject_id('source_file')} IN ({strings(subjects or [''])})"
        self._is_chosen = "true" if subjects is None else subject_predicate
        self._manifest_lock = Lock()
        self._inventories: dict[str, CsvInventory] = {}
        self._opened: dict[str, CsvWithHeader] = {}
        self._further: dict[tuple[str, ...], LookupTable] = {}
        self._kept: dict[str, DataFrame] = {}

    def of_subjects(self, subjects: Sequence[str] | None) -> ExportTree:
        """Return a tree restricted to ``subjects``, or this tree if ``subjects`` is None."""
        if subjects is None:
            return self
        subtree = ExportTree(self._spark, self._root, subjects, self._manifest)
        subtree._inventories = dict(self._inventories)
        subtree._kept = {
            name: df.filter(subtree._is_chosen) for name, df in self._kept.items()
        }
        return subtree

    def keeping(self, names: Sequence[str], materialize: Materializer) -> ExportTree:
        """Return a copy of the tree with these tables, including extra fields, parsed and materialized for reuse."""
        tables = {name: self.extended_table(name) for name in names if self.has(name)}
        materialized_tree = copy(self)
        materialized_tree._kept = {
            **self._kept,
            **{name: materialize(df) for name, df in tables.items()},
        }
        return materialized_tree

    def has(self, name: str) -> bool:
        """Return whether a recording table has any source files."""
        return name in _FILE_PATTERNS and self._files(name).file_count > 0

    def table(self, name: str) -> DataFrame:
        """Read a raw table, deriving subject and source file from the paths. Non-export tables are empty."""
        if name == "export_files":
            return self._listing
        if name in self._kept:
            return self._kept[name].drop(EXTRA_FIELDS_COLUMN)
        if not self.has(name):
            return empty_table(self._spark, RAW_SCHEMAS[name])
        return (
            self._rows(name)
            if name in _DIALECTS
            else self._files(name).pieces().select(*CHUNK_COLUMNS)
        )

    def extended_table(self, name: str) -> DataFrame:
        """Read a raw table, including the ``further`` map if the device's files have any named extra fields."""
        if name in self._kept:
            return self._kept[name]
        if not self.has(name):
            return self.table(name)
        device_tables = WRISTBAND_TABLES if name in WRISTBAND_TABLES else (name,)
        if device_tables not in self._further:
            known_fields = [
                field
                for table in device_tables
                for field, _ in _DIALECTS[table].fields.values()
            ]
            headers = union_by_name(
                self._files(table).headers for table in device_tables
            )
            self._further[device_tables] = build_extra_field_lookup(
                headers, [*known_fields, *_DIALECTS[name].unused_fields]
            )
        return self._rows(name, self._further[device_tables])

    def wristband_lines(self) -> DataFrame:
        """Read the timestamp of each wristband line once, regardless of how many channels its file name lists."""
        timestamp_fields = {
            "ts_machine": _DIALECTS["empatica_acc"].fields["ts_machine"]
        }
        acc_lines, channel_lines = (
            self._files(name).read(timestamp_fields) for name in WRISTBAND_TABLES
        )
        return acc_lines.union(channel_lines.filter("NOT startswith(owner, 'Acc')"))

    def malformed_lines(self, name: str) -> list[DataFrame]:
        """Return a table's source lines that have too many fields or an unclosed quote, with the ``reason``."""
        malformed = self._files(name).numbered().filter("fault IS NOT NULL")
        return [
            malformed.selectExpr(*FILE_KEYS, "line_no", "record", "fault AS reason")
        ]

    def ready_made(self) -> list[DataFrame]:
        """Return the non-ECG preprocessed tables. Raw exports for the same subject and device take precedence."""
        return [self._external_tables]

    def faults(self, tables: Sequence[str]) -> list[str]:
        """Return an error for each table whose files all lack a timestamp field, a sign of a changed export format."""

        def lacks_timestamp_fields(name: str) -> bool:
            missing_fields = (
                f"array_except(array({strings(_DIALECTS[name].clock_fields)}), header)"
            )
            return (
                self.has(name)
                and self._files(name)
                .headers.filter(f"size({missing_fields}) = 0")
                .isEmpty()
            )

        self._update_manifest(tables)
        names = [name for name in tables if name in _DIALECTS]
        return [
            f"no file in {_DIALECTS[name].place[0]} has the field {' and '.join(_DIALECTS[name].clock_fields)}"
            for name, is_invalid in zip(
                names, map_concurrently(self._spark, lacks_timestamp_fields, names)
            )
            if is_invalid
        ]

    @cached_property
    def _listing(self) -> DataFrame:
        return checkpoint_to_shared_storage(list_files(self._spark, self._visits))

    @cached_property
    def _external_tables(self) -> DataFrame:
        raw_exports = self._listing.selectExpr(
            f"{paths.extract_subject_id('source_file')} AS subject_id",
            f"{paths.extract_raw_device('source_file')} AS made_from",
        )

        def filter_files(files: DataFrame) -> DataFrame:
            non_ecg_files = self._inputs(files, ["ecg_rows"]).filter(
                f"NOT {_DIALECTS['ecg_rows'].wanted}"
            )
            with_device = non_ecg_files.selectExpr(
                "*", "regexp_extract(source_file, '_([^_/]*)[.]csv$') AS made_from"
            )
            return with_device.join(
                raw_exports, ["subject_id", "made_from"], "anti"
            ).drop("made_from")

        return read_external_lines(
            self._spark,
            self._root,
            self._subject_folders,
            filter_files,
            self._inventory("ecg_rows"),
        )

    def _scope(self, tables: Sequence[str]) -> str:
        path_predicate = " OR ".join(
            paths.matches_location("source_file", _FILE_PATTERNS[name])
            for name in tables
        )
        return f"({path_predicate}) AND {self._is_chosen}"

    def _inputs(self, files: DataFrame, tables: Sequence[str]) -> DataFrame:
        output_files = read_written_files_log(self._spark, self._root).selectExpr(
            "path AS source_file"
        )
        return files.filter(self._scope(tables)).join(
            output_files, "source_file", "anti"
        )

    def _update_manifest(self, tables: Sequence[str]) -> None:
        with self._manifest_lock:
            new_tables = [
                name
                for name in tables
                if name in _FILE_PATTERNS and name not in self._inventories
            ]
            if new_tables and self._manifest:
                release = self._manifest.update(
                    self._root,
                    self._inputs(self._listing, new_tables),
                    self._scope(new_tables),
                )
                self._inventories |= dict.fromkeys(
                    new_tables, self._manifest.inventory(release)
                )

    def _file_set(self, name: str) -> FileSet:
        return FileSet.at(self._spark, self._visits, *_FILE_PATTERNS[name])

    def _inventory(self, name: str) -> CsvInventory:
        self._update_manifest([name])
        if name not in self._inventories:
            self._inventories[name] = take_inventory(
                self._file_set(name), paths.PREAMBLES
            )
        return self._inventories[name]

    def _files(self, name: str) -> CsvWithHeader:
        """Return the cached reader for a table. A wristband file's ``owner`` lists the channels in its file name."""
        if name not in self._opened:
            predicate = _DIALECTS[name].wanted if name in _DIALECTS else "true"
            owner_expr = (
                f"array_join({paths.extract_channels('source_file')}, ',')"
                if name in WRISTBAND_TABLES
                else "''"
            )
            self._opened[name] = CsvWithHeader(
                self._file_set(name),
                paths.FILE_COLUMNS,
                lambda files: self._inputs(files, [name])
                .filter(predicate)
                .selectExpr("*", f"{owner_expr} AS owner"),
                self._inventory(name),
            )
        return self._opened[name]

    def _rows(
        self, name: str, extra_field_lookup: LookupTable | None = None
    ) -> DataFrame:
        fields = _DIALECTS[name].fields
        if name == "empatica_channels":
            timestamp_fields = {
                column: fields[column] for column in ("ts_machine", "ts_empt")
            }
            df = self._files(name).read(
                timestamp_fields, extra_field_lookup, _explode_channel_readings
            )
        else:
            df = self._files(name).read(fields, extra_field_lookup)
        return df.select(
            *column_names(name),
            *([EXTRA_FIELDS_COLUMN] if EXTRA_FIELDS_COLUMN in df.columns else []),
        )
