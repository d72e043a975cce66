"""Versioned sets of named files, published as numbered releases like the Parquet tables.

Each run writes under ``files/stored_run=<name>/`` and never modifies earlier runs. A release's catalogue lists every
live file with its run, size and SHA-256 checksum. As a result, a failed run has no effect, a rerun writes only its own
subjects, and missing or corrupted files can be detected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import nullcontext
from hashlib import sha256
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions import paths
from somnigrid.functions.expressions import exprs, string_literal
from somnigrid.releases import RUN_COLUMN, Release, ReleaseLog, generate_run_id
from somnigrid.session import get_task_count
from somnigrid.sinks.named_files import plan_file_writes, whole_file
from somnigrid.sources.csv_records import FileSet
from somnigrid.sources.headed_csv import CsvWithHeader
from somnigrid.storage import (
    resolve_arrow_path,
    checkpoint_to_shared_storage,
    exists,
    escape_glob,
    make_folder,
    move,
    qualify_path,
    scratch_folder,
)

_CATALOGUE_SCHEMA = "path STRING, size_bytes BIGINT, sha256 STRING, run STRING"
_FILE_ERROR_TYPE = pa.struct({"path": pa.string(), "fault": pa.string()})
_READ_BUFFER_BYTES = 8 << 20


class CorruptReleaseError(OSError):
    """Raised when a released file is missing or fails checksum verification."""


def _check_file_integrity(entry: dict[str, Any], copy_dir: str | None) -> str | None:
    """Return "missing", "altered" or None for a catalogue entry, optionally copying the file in the same pass."""
    file_system, source = resolve_arrow_path(entry["location"])
    if not file_system.get_file_info(source).is_file:
        return "missing"
    digest = sha256()
    output_context = (
        whole_file(f"{copy_dir}/{entry['path']}") if copy_dir else nullcontext()
    )
    with file_system.open_input_stream(
        source, compression=None
    ) as input_stream, output_context as output_stream:
        while block := input_stream.read(_READ_BUFFER_BYTES):
            digest.update(block)
            if copy_dir:
                output_stream.write(block)
    return None if digest.hexdigest() == entry["sha256"] else "altered"


class VersionedFileStore:
    """A directory of named files, versioned as numbered ``releases``.

    ``approve`` is a hook called after writing and before publishing. It can raise to abort the release, and its return
    value is stored in the release metadata. Read methods use the current release unless given a release ``number``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        approve: Callable[[], Mapping[str, Any]] = dict,
    ) -> None:
        self._spark = spark
        self._path = path
        self._approve = approve
        self.releases = ReleaseLog(spark, path)

    def publish(self, chunks: DataFrame, replace_where: str = "true") -> int:
        """Write and publish the files in ``chunks`` (see ``plan_file_writes``), and return the file count.

        ``replace_where`` is a predicate on ``path`` selecting the existing files this run replaces. They are dropped
        from the new release even if they have no replacement. All other files are carried over without being read.
        """
        run_id = generate_run_id()
        write_results = plan_file_writes(chunks, self.releases.folder("files", run_id))
        new_entries = checkpoint_to_shared_storage(
            write_results.selectExpr("*", f"'{run_id}' AS run")
        )
        details = dict(self._approve())
        self.releases.publish(
            lambda previous: self._revised(
                previous, new_entries, replace_where, details
            )
        )
        return new_entries.count()

    def withdraw(self, owner_expr: str, owners: DataFrame) -> None:
        """Publish a release that excludes files belonging to ``owners``, a single-column DataFrame.

        ``owner_expr`` is a SQL expression that derives the owner from ``path``. Data files are not modified. If no
        file matches, no new release is created.
        """

        def build_next_release(previous: Release) -> Release:
            entries = self._catalogue(previous).selectExpr(
                "*", f"{owner_expr} AS owner"
            )
            delete_keys = owners.toDF("owner")
            if entries.join(delete_keys, "owner", "semi").isEmpty():
                return previous
            return self._listing(
                previous,
                entries.join(delete_keys, "owner", "anti").drop("owner", "location"),
                {},
            )

        self.releases.publish(build_next_release)

    def catalogue(self, number: int | None = None) -> DataFrame:
        """Return each file's ``path``, ``size_bytes``, ``sha256``, source ``run`` and fully qualified ``location``."""
        return self._catalogue(self.releases.get(number))

    def location(self, path: str, number: int | None = None) -> str:
        """Return a file's storage path, for tools that open it directly."""
        entry = self.catalogue(number).filter(f"path = {string_literal(path)}").first()
        if entry is None:
            raise FileNotFoundError(f"{path} is not in that release of {self._path}")
        return f"{self.releases.folder('files', entry['run'])}/{path}"

    def as_csv(
        self,
        file_columns: Sequence[str],
        directory_glob: str = "",
        number: int | None = None,
    ) -> CsvWithHeader:
        """Open the files at the root or under ``directory_glob`` as CSV, deriving ``file_columns`` from ``path``."""
        release = self.releases.get(number)
        run_dirs = (
            escape_glob(self.releases.folder("files", run_id))
            for run_id in release.runs.get("files", [])
        )
        entries = self._catalogue(release).selectExpr(
            "substring_index(location, '/', -3) AS tail", *file_columns
        )
        return CsvWithHeader(
            FileSet(
                self._spark, [f"{run_dir}/{directory_glob}" for run_dir in run_dirs]
            ),
            [f"{paths.decode_uri('file_uri')} AS tail"],
            lambda files: files.join(entries, "tail").drop("tail"),
        )

    def faults(self, number: int | None = None) -> DataFrame:
        """Verify every file's checksum and return the ``path`` and ``fault`` of missing or altered files."""
        return self._read_through(number, None)

    def copy_to(self, folder: str, number: int | None = None) -> None:
        """Export a release under its logical paths to a new directory that appears only once all files are verified."""
        if exists(self._spark, folder):
            raise FileExistsError(f"{folder} is there already")
        target = qualify_path(self._spark, folder)
        with scratch_folder(self._spark, target.rpartition("/")[0]) as temp_dir:
            make_folder(self._spark, staging_dir := f"{temp_dir}/copy")
            if failure := checkpoint_to_shared_storage(
                self._read_through(number, staging_dir)
            ).first():
                raise CorruptReleaseError(
                    f"{failure['path']} of {self._path} is {failure['fault']}"
                )
            move(self._spark, staging_dir, target)

    def _catalogue(self, release: Release) -> DataFrame:
        entries = self.releases.read(
            "catalogue", release.runs.get("catalogue", []), _CATALOGUE_SCHEMA
        ).drop(RUN_COLUMN)
        path_prefix = string_literal(
            qualify_path(self._spark, self.releases.folder("files", ""))
        )
        return entries.selectExpr(
            "*", f"concat({path_prefix}, run, '/', path) AS location"
        )

    def _revised(
        self,
        previous: Release,
        new_entries: DataFrame,
        replace_where: str,
        details: dict[str, Any],
    ) -> Release:
        """Merge a run's files into the next release. The Spark job count is independent of the number of files."""
        retained = (
            self._catalogue(previous)
            .filter(f"({replace_where}) IS NOT TRUE")
            .join(new_entries, "path", "anti")
        )
        return self._listing(
            previous, new_entries.unionByName(retained.drop("location")), details
        )

    def _listing(
        self, previous: Release, entries: DataFrame, details: dict[str, Any]
    ) -> Release:
        """Write ``entries`` as a new catalogue and return the next release."""
        entries.write.parquet(
            self.releases.folder("catalogue", catalogue_id := generate_run_id())
        )
        catalogue = self.releases.read("catalogue", [catalogue_id], _CATALOGUE_SCHEMA)
        run_stats = (
            catalogue.groupBy("run")
            .agg(*exprs("count(*) AS file_count", "sum(size_bytes) AS size_bytes"))
            .collect()
        )
        totals = {
            metric: sum(row[metric] for row in run_stats)
            for metric in ("file_count", "size_bytes")
        }
        runs = {
            "files": sorted(row["run"] for row in run_stats),
            "catalogue": [catalogue_id],
        }
        return Release(previous.number + 1, runs, details | totals)

    def _read_through(self, number: int | None, copy_dir: str | None) -> DataFrame:
        def verify_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = [
                    (entry["path"], _check_file_integrity(entry, copy_dir))
                    for entry in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(results, _FILE_ERROR_TYPE)
                )

        release = self.releases.get(number)
        if "catalogue" not in release.runs:
            raise LookupError(f"{self._path} has no release of named files")
        repartitioned = self._catalogue(release).repartition(
            get_task_count(self._spark), "path"
        )
        return repartitioned.mapInArrow(
            verify_files, "path STRING, fault STRING"
        ).filter("fault IS NOT NULL")
