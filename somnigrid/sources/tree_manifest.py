"""A persisted manifest of an export tree for incremental ingestion, so runs read only new or modified files."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions import paths
from somnigrid.operators.lookup import LookupTable
from somnigrid.operators.stack import union_by_name
from somnigrid.releases import RUN_COLUMN, Release, ReleaseLog, generate_run_id
from somnigrid.session import map_concurrently
from somnigrid.sources.csv_inventory import (
    FILE_SCHEMA,
    RECORD_SCHEMA,
    CsvInventory,
    take_inventory,
)
from somnigrid.sources.csv_records import FileSet
from somnigrid.sources.schemas import empty_table
from somnigrid.storage import checkpoint_to_shared_storage, qualify_path

MANIFESTS_SETTING = "spark.somnigrid.manifestDir"
MAX_FILES_PER_BATCH = 50_000
QUARANTINE_SCHEMA = "source_file STRING, line_no BIGINT, record STRING, reason STRING"

_LISTING_COLUMNS = ("source_file", "size_bytes", "modified_at", "change_kind")
_MANIFEST_SCHEMA = f"source_file STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ, change_kind STRING, {FILE_SCHEMA}"
_SOURCE_FILE_EXPR = f"{paths.decode_uri('file_uri')} AS source_file"
_IS_CHANGED = "change_kind IN ('added', 'rewritten')"

# Functions that build additional release parts from changed files, keyed by part name. Rows must have ``source_file``.
Loaders = Mapping[str, Callable[[FileSet, CsvInventory], DataFrame]]


def _detect_file_changes(
    known_files: DataFrame, listing: DataFrame, scope: str
) -> DataFrame:
    joined = known_files.drop("change_kind").join(
        listing.selectExpr(
            "source_file", "size_bytes AS new_size", "modified_at AS new_time"
        ),
        "source_file",
        "full",
    )
    return joined.selectExpr(
        "* EXCEPT (size_bytes, modified_at, new_size, new_time)",
        f"""CASE WHEN new_size IS NULL THEN IF({scope}, 'deleted', 'unchanged')
                 WHEN size_bytes IS NULL THEN 'added'
                 WHEN size_bytes = new_size AND modified_at = new_time THEN 'unchanged'
                 ELSE 'rewritten' END AS change_kind""",
        "coalesce(new_size, size_bytes) AS size_bytes",
        "coalesce(new_time, modified_at) AS modified_at",
    )


class TreeManifest:
    """Tracks each export file's path, size, modification time, header and loaded data, and quarantines malformed lines.

    Each update is committed atomically as one release, so a retry after a failure detects the same changes. A file's
    ``version`` is the ID of the run that last read it; data that other runs wrote for that file is ignored. Changed
    files are read by path in batches of about ``files_at_once`` to bound driver memory.
    """

    def __init__(
        self, spark: SparkSession, folder: str, files_at_once: int = MAX_FILES_PER_BATCH
    ) -> None:
        self._spark = spark
        self._files_at_once = files_at_once
        self.releases = ReleaseLog(spark, folder)

    @classmethod
    def shared(cls, spark: SparkSession, root: str) -> TreeManifest | None:
        """Return the tree's manifest shared by jobs without an output folder, or None if no location is configured."""
        if not (folder := spark.conf.get(MANIFESTS_SETTING, None)):
            return None
        return cls(
            spark,
            f"{folder.rstrip('/')}/tree-{sha256(qualify_path(spark, root).encode()).hexdigest()[:32]}",
        )

    def files(self, release: Release | None = None) -> DataFrame:
        """Return the files as of the latest update, with ``change_kind`` added, rewritten, deleted or unchanged."""
        return self._part("files", _MANIFEST_SCHEMA, release).drop(RUN_COLUMN)

    def quarantine(self, release: Release | None = None) -> DataFrame:
        """Return every malformed line seen so far, deduplicated, with its file, line number and ``reason``."""
        return self._part("quarantine", QUARANTINE_SCHEMA, release).drop(RUN_COLUMN)

    def quarantine_status(self) -> DataFrame:
        """Return quarantined lines with their ``status`` as of the latest update, without reading any export file.

        The status is ``open`` while the file has that line at that line number, ``superseded`` once the file has been
        rewritten without it at that position, and ``deleted`` if the file no longer exists.
        """
        release = self.releases.get()
        active_files = (
            self.files(release)
            .filter("change_kind != 'deleted'")
            .select("source_file", "version")
        )
        malformed = self.inventory(release).records.filter("fault IS NOT NULL")
        open_errors = malformed.selectExpr(
            _SOURCE_FILE_EXPR,
            "line_no",
            "record",
            "of_version AS version",
            "true AS is_open",
        )
        status_expr = "CASE WHEN is_open THEN 'open' WHEN version IS NULL THEN 'deleted' ELSE 'superseded' END AS status"
        return (
            LookupTable(active_files.fillna({"version": ""}), ["source_file"])
            .join(self.quarantine(release), "left")
            .join(open_errors, ["source_file", "line_no", "record", "version"], "left")
            .selectExpr("source_file", "line_no", "record", "reason", status_expr)
        )

    def inventory(self, release: Release) -> CsvInventory:
        """Return the stored inventory of non-deleted files, without reading the files themselves."""
        active_files = self.files(release).filter(
            "change_kind != 'deleted' AND file_uri IS NOT NULL"
        )
        return CsvInventory(
            active_files.drop(*_LISTING_COLUMNS),
            self._part("records", RECORD_SCHEMA, release).drop(RUN_COLUMN),
        )

    def loaded(
        self, part: str, schema: str, release: Release | None = None
    ) -> DataFrame:
        """Return a loader's output rows for the current version of each file."""
        release = release or self.releases.get()
        active_files = (
            self.files(release)
            .filter("change_kind != 'deleted'")
            .selectExpr("source_file", f"version AS {RUN_COLUMN}")
        )
        return (
            LookupTable(active_files, ["source_file", RUN_COLUMN])
            .matching(self._part(part, schema, release))
            .drop(RUN_COLUMN)
        )

    def update(
        self,
        root: str,
        listing: DataFrame,
        scope: str = "true",
        loaders: Loaders | None = None,
    ) -> Release:
        """Ingest a ``listing`` of the files matching ``scope``, a predicate on ``source_file``; others are unaffected.

        Once a release has recorded no changes, subsequent updates write nothing until a file changes.
        """
        return self.releases.publish(
            lambda earlier: self._following(
                earlier, root, listing, scope, loaders or {}
            )
        )

    def _part(self, part: str, schema: str, release: Release | None) -> DataFrame:
        return self.releases.read(
            part, (release or self.releases.get()).runs.get(part, []), schema
        )

    def _following(
        self,
        earlier: Release,
        root: str,
        listing: DataFrame,
        scope: str,
        loaders: Loaders,
    ) -> Release:
        file_diff = checkpoint_to_shared_storage(
            _detect_file_changes(
                self.files(earlier).filter("change_kind != 'deleted'"), listing, scope
            )
        )
        run = generate_run_id()
        changed_files = file_diff.filter(_IS_CHANGED)
        file_metadata = [empty_table(self._spark, FILE_SCHEMA)]
        unchanged_versions_expr = (
            "collect_set(version) FILTER (WHERE change_kind = 'unchanged')"
        )
        agg_exprs = (
            f"count_if({_IS_CHANGED})",
            "count_if(change_kind = 'deleted')",
            unchanged_versions_expr,
        )
        changed_count, deleted_count, retained_runs = file_diff.selectExpr(
            *agg_exprs
        ).first()
        details = {"files_read": changed_count, "files_deleted": deleted_count}
        if not any(details.values()) and details == earlier.details:
            return earlier
        batch_count = -(-changed_count // self._files_at_once)
        for batch_index in range(batch_count):
            path_rows = (
                changed_files.filter(
                    f"pmod(hash(source_file), {batch_count}) = {batch_index}"
                )
                .select("source_file")
                .collect()
            )
            files = FileSet.named(self._spark, root, (path for (path,) in path_rows))
            file_metadata.append(self._take_in(files, run, earlier, loaders))
        updated_entries = changed_files.select(*_LISTING_COLUMNS).join(
            union_by_name(file_metadata).selectExpr("*", _SOURCE_FILE_EXPR),
            "source_file",
            "left",
        )
        file_diff.filter(f"NOT {_IS_CHANGED}").unionByName(
            updated_entries
        ).write.parquet(self.releases.folder("files", run))

        new_runs = [run] if batch_count else []
        runs = {
            "files": [run],
            "quarantine": earlier.runs.get("quarantine", []) + new_runs,
        }
        return Release(
            earlier.number + 1,
            runs | dict.fromkeys(["records", *loaders], retained_runs + new_runs),
            details,
        )

    def _take_in(
        self, files: FileSet, run: str, earlier: Release, loaders: Loaders
    ) -> DataFrame:
        """Write all release parts for a batch of changed files and return their inventory rows."""
        inventory = take_inventory(files, paths.PREAMBLES, run)
        malformed = inventory.records.filter("fault IS NOT NULL").selectExpr(
            _SOURCE_FILE_EXPR, "line_no", "record", "fault AS reason"
        )
        parts = {
            "records": inventory.records,
            "quarantine": malformed.join(
                self.quarantine(earlier), malformed.columns, "anti"
            ),
            **{part: loader(files, inventory) for part, loader in loaders.items()},
        }
        map_concurrently(
            self._spark,
            lambda part: parts[part].write.parquet(
                self.releases.folder(part, run), "append"
            ),
            list(parts),
        )
        return inventory.files
