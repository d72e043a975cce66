"""Access to a study's raw tables for all subjects, independent of the storage format."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import MapType, NumericType, StructField, StructType

from somnigrid.functions.clocks import DropObserver, unwatched
from somnigrid.functions.expressions import identifier, string_literal
from somnigrid.functions.paths import SUBJECT_FOLDERS, extract_subject_id
from somnigrid.operators.lookup import LookupTable
from somnigrid.operators.stack import union_by_name
from somnigrid.session import get_core_count, map_concurrently
from somnigrid.sources.device_csv import with_timestamps
from somnigrid.sources.dropped_rows import DroppedRowMetrics
from somnigrid.sources.export_tree import ExportTree
from somnigrid.sources.extra_fields import EXTRA_FIELDS_COLUMN
from somnigrid.sources.schemas import (
    CSV_HEADERS,
    EXTENSIBLE_TABLES,
    RAW_SCHEMAS,
    RECORDING_TABLES,
    WHOLE_FILE_TABLES,
    WRISTBAND_TABLES,
    InvalidStudyError,
    column_names,
    empty_table,
)
from somnigrid.sources.tree_manifest import TreeManifest
from somnigrid.storage import count_glob_matches, exists, scratch_tables

EXTERNAL_TABLE = "ready_made"

# Tables that store the chunked bed-sensor and chest-strap files of a converted export tree.
CHUNK_TABLES = {name: name.replace("_files", "_pieces") for name in WHOLE_FILE_TABLES}

Filter = Callable[[DataFrame], DataFrame]


def _is_compatible_field(actual: StructField, expected: StructField) -> bool:
    both_numeric = isinstance(actual.dataType, NumericType) and isinstance(
        expected.dataType, NumericType
    )
    return actual.name.lower() == expected.name and (
        both_numeric or actual.dataType == expected.dataType
    )


class ParquetTables:
    """Reader for a folder with one ``<table>.parquet`` file or directory per raw table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schemas: dict[str, StructType] = {}

    def has(self, name: str) -> bool:
        """Return whether a raw table exists, in either its regular or its chunked form."""
        return any(
            exists(self._spark, self._path(candidate))
            for candidate in {name, CHUNK_TABLES.get(name, name)}
        )

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema, falling back to its chunked form or an empty DataFrame."""
        try:
            df = self._spark.read.schema(RAW_SCHEMAS[name]).parquet(self._path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            if self.has(name):
                return self._spark.read.parquet(self._path(CHUNK_TABLES[name]))
            return empty_table(self._spark, RAW_SCHEMAS[name])
        return self._spread(name, df) if name in WHOLE_FILE_TABLES else df

    def extended_table(self, name: str) -> DataFrame:
        """Read a raw table with the extra-fields map ``further``, if it stores that map or has extra columns."""
        if not self.has(name):
            return self.table(name)
        suffix = f"_{EXTENSIBLE_TABLES[name]}" if name in EXTENSIBLE_TABLES else ""
        known_columns = {*CSV_HEADERS, *column_names(name)}
        unknown_fields = [
            field
            for field in self._stored_schema(name)
            if field.name.lower() not in known_columns
        ]
        map_fields = [
            field
            for field in unknown_fields
            if field.name == EXTRA_FIELDS_COLUMN and isinstance(field.dataType, MapType)
        ]
        extra_fields = map_fields or [
            field for field in unknown_fields if field.name.endswith(suffix)
        ]
        if not extra_fields:
            return self.table(name)
        schema = StructType([*StructType.fromDDL(RAW_SCHEMAS[name]), *extra_fields])
        df = self._spark.read.schema(schema).parquet(self._path(name))
        entries = ", ".join(
            f"{string_literal(field.name)}, string({identifier(field.name)})"
            for field in extra_fields
        )
        return (
            df
            if map_fields
            else df.selectExpr(
                *column_names(name), f"map({entries}) AS {EXTRA_FIELDS_COLUMN}"
            )
        )

    def malformed_lines(self, name: str) -> list[DataFrame]:
        """Return an empty list, since Parquet rows are already parsed."""
        return []

    def ready_made(self) -> list[DataFrame]:
        """Return the externally produced tables imported from an export tree, if any."""
        path = self._path(EXTERNAL_TABLE)
        return [self._spark.read.parquet(path)] if exists(self._spark, path) else []

    def faults(self, tables: Sequence[str]) -> list[str]:
        """Return an error message for each required column that is missing or has an incompatible type."""
        expected_schemas = {
            name: StructType.fromDDL(RAW_SCHEMAS[name]) for name in tables
        }
        existing_tables = [
            name for name in tables if exists(self._spark, self._path(name))
        ]
        stored_schemas = map_concurrently(
            self._spark, self._stored_schema, existing_tables
        )
        return [
            f"{name} needs the column {field.name} {field.dataType.simpleString()}"
            for name, schema in zip(existing_tables, stored_schemas)
            for field in expected_schemas[name]
            if not any(_is_compatible_field(actual, field) for actual in schema)
        ]

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def _stored_schema(self, name: str) -> StructType:
        if name not in self._schemas:
            self._schemas[name] = self._spark.read.parquet(self._path(name)).schema
        return self._schemas[name]

    def _spread(self, name: str, files: DataFrame) -> DataFrame:
        """Repartition if cores would sit idle, since a few compressed megabytes expand into millions of lines."""
        core_count = get_core_count(self._spark)
        needs_repartition = (
            count_glob_matches(self._spark, f"{self._path(name)}/*") < core_count
        )
        return (
            files.repartition(core_count, "source_file") if needs_repartition else files
        )


class Study:
    """A study's raw tables, opened lazily and accessed by name, e.g. ``study["fitbit_rows"]``."""

    def __init__(
        self,
        spark: SparkSession,
        source: ParquetTables | ExportTree,
        dropped: DroppedRowMetrics | None = None,
    ) -> None:
        self.spark = spark
        self._source = source
        self._dropped = dropped
        self._filters: tuple[Filter, ...] = ()
        self._chosen: tuple[DataFrame, Filter] | None = None
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self._source.table(name)
            if name != "export_files":
                df = (
                    self._filtered(df)
                    if name in RECORDING_TABLES
                    else self.of_chosen_subjects(df)
                )
            self._opened[name] = df
        return self._opened[name]

    def with_extras(self, name: str) -> tuple[DataFrame, list[str]]:
        """Return a raw table with its extra fields, and a list with their map column's name (empty if absent)."""
        df = self._source.extended_table(name)
        return self._filtered(df), (
            [EXTRA_FIELDS_COLUMN] if EXTRA_FIELDS_COLUMN in df.columns else []
        )

    def watch(self, name: str) -> DropObserver:
        """Return a table's dropped-row observer, a no-op unless the study was opened for a job that writes results."""
        return (
            self._dropped.watch(name)
            if self._dropped and self._source.has(name)
            else unwatched
        )

    def malformed_lines(self, name: str) -> list[DataFrame]:
        """Return the lines of a table's export files that could not be parsed into rows."""
        return [self._filtered(lines) for lines in self._source.malformed_lines(name)]

    def ready_made_lines(self) -> list[DataFrame]:
        """Return the lines of externally produced device tables, excluding ECG, without validating timestamps."""
        return [self._filtered(lines) for lines in self._source.ready_made()]

    def ready_made(self, count_dropped: bool = False) -> list[DataFrame]:
        """Return external rows with a parseable timestamp. If ``count_dropped``, record the rest as dropped."""
        observer = (
            self._dropped.watch(EXTERNAL_TABLE)
            if count_dropped and self._dropped
            else unwatched
        )
        return [with_timestamps(lines, observer) for lines in self.ready_made_lines()]

    def narrowed(self, row_filter: Filter) -> Study:
        """Return a copy of the study with ``row_filter`` applied to every recording table."""
        subset = copy(self)
        subset._filters, subset._opened = (*self._filters, row_filter), {}
        return subset

    def choosing(self, subjects: Sequence[str] | LookupTable) -> Study:
        """Restrict the study to a list or lookup table of subjects. Runs cover them even if they have no rows."""
        if isinstance(subjects, LookupTable):
            selection = subjects.table, subjects.matching
        else:
            subjects_df = self.spark.createDataFrame(
                [(subject_id,) for subject_id in set(subjects)], "subject_id STRING"
            )
            selection = subjects_df, lambda df: df.filter(
                col("subject_id").isin(list(subjects))
            )
        subset = self.narrowed(selection[1])
        subset._chosen = selection
        if self.is_tree:
            subset._source = self._source.of_subjects(
                subjects.listed_keys if isinstance(subjects, LookupTable) else subjects
            )
        return subset

    def of_files(self, files: LookupTable) -> Study:
        """Restrict the study to the given files. For an export tree, use their paths to prune subject folders."""
        subset = self.narrowed(files.matching)
        if self.is_tree:
            subjects_df = (
                files.table.selectExpr(
                    f"{extract_subject_id('source_file')} AS subject_id"
                )
                .dropna()
                .distinct()
            )
            subset._source = self._source.of_subjects(
                LookupTable(subjects_df, ["subject_id"]).listed_keys
            )
        return subset

    @contextmanager
    def parsed_once(self) -> Iterator[Study]:
        """Yield the study with an export tree's wristband tables materialized as Parquet to avoid repeated parsing.

        The tables are deleted on exit, so write results inside the block. A Parquet-backed study is yielded unchanged.
        """
        if not self.is_tree:
            yield self
            return
        with scratch_tables(self.spark) as materialize:
            parsed = copy(self)
            parsed._source, parsed._opened = (
                self._source.keeping(WRISTBAND_TABLES, materialize),
                {},
            )
            yield parsed

    @property
    def is_tree(self) -> bool:
        """Whether the study is backed by a directory tree of vendor exports."""
        return isinstance(self._source, ExportTree)

    @property
    def is_whole(self) -> bool:
        """Whether the study has no subject selection."""
        return self._chosen is None

    def of_chosen_subjects(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected subjects, or return it unchanged if there is no selection."""
        return df if self.is_whole else self._chosen[1](df)

    def subjects(self) -> DataFrame:
        """Return the subjects a run covers: the selected ones, or by default every subject with a raw row."""
        if self.is_whole:
            return union_by_name(
                self[name].select("subject_id") for name in RECORDING_TABLES
            ).distinct()
        return self._chosen[0]

    def subjects_with_rows(self, extra_tables: Iterable[DataFrame] = ()) -> LookupTable:
        """Return the distinct subjects across ``subjects()``, the external tables and ``extra_tables``."""
        tables = [self.subjects(), *self.ready_made(), *extra_tables]
        return LookupTable(
            union_by_name(table.select("subject_id") for table in tables).distinct(),
            ["subject_id"],
        )

    def validate(self, tables: Sequence[str] = RECORDING_TABLES) -> None:
        """Raise ``InvalidStudyError`` before anything is written if a required column would silently read as null."""
        errors = self._source.faults(tables)
        if errors:
            raise InvalidStudyError("; ".join(errors))

    def _filtered(self, df: DataFrame) -> DataFrame:
        return reduce(lambda acc, row_filter: row_filter(acc), self._filters, df)


def open_study(
    spark: SparkSession,
    study_dir: str,
    subjects: Sequence[str] | None = None,
    manifest: TreeManifest | None = None,
    dropped: DroppedRowMetrics | None = None,
) -> Study:
    """Open a folder of raw Parquet tables or a tree of vendor exports, optionally restricted to ``subjects``."""
    folder = str(study_dir).rstrip("/")
    if count_glob_matches(spark, f"{folder}/{{{','.join(RAW_SCHEMAS)}}}.parquet"):
        study = Study(spark, ParquetTables(spark, folder), dropped)
    elif count_glob_matches(spark, f"{folder}/{SUBJECT_FOLDERS}"):
        tree = ExportTree(
            spark, folder, manifest=manifest or TreeManifest.shared(spark, folder)
        )
        study = Study(spark, tree, dropped)
    else:
        raise InvalidStudyError(
            f"{folder} holds neither raw tables nor subject folders"
        )
    return study if subjects is None else study.choosing(subjects)
