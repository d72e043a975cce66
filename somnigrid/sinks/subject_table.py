"""Parquet tables partitioned by subject, where each run overwrites only the subjects it covers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import concat, to_date
from pyspark.sql.types import StructType

from somnigrid.functions.expressions import evaluated_once, exprs, strings
from somnigrid.operators.lookup import LookupTable
from somnigrid.releases import RUN_COLUMN, Release, ReleaseLog, generate_run_id
from somnigrid.session import get_task_count
from somnigrid.sinks.partitioned_files import write_partitioned
from somnigrid.sources.folders import batched_listing
from somnigrid.sources.schemas import empty_table
from somnigrid.storage import checkpoint_to_shared_storage

KEY_SCHEMA = "subject_id STRING, ts TIMESTAMP_NTZ"

# Spark reads an empty-string partition value as null.
STORED_SUBJECT_ID_EXPR = "coalesce(subject_id, '') AS subject_id"

# Compaction thresholds: the maximum number of runs, and the maximum fraction of superseded subjects per run.
MOST_RUNS, MOST_SUPERSEDED_SHARE = 8, 0.25

_MANIFEST_SCHEMA = "subject_id STRING, run STRING, deleted_in INT"


def repartition_by_time_range(rows: DataFrame) -> DataFrame:
    """Range-partition rows so that each subject's file names sort chronologically.

    Large subjects are split across multiple files, as are heavily skewed timestamps.
    """
    with_partition_id = rows.selectExpr("*", "spark_partition_id() AS origin")
    return with_partition_id.repartitionByRange(
        get_task_count(rows.sparkSession), "subject_id", "ts", "origin"
    ).drop("origin")


def by_day(rows: DataFrame) -> DataFrame:
    """Hash-partition by subject and day to split large subjects without range partitioning's sampling pass."""
    return rows.repartition(
        get_task_count(rows.sparkSession), "subject_id", to_date("ts")
    )


def as_partitioned(rows: DataFrame) -> DataFrame:
    """Preserve the existing partitioning."""
    return rows


def _get_format_metadata(release: Release) -> dict[str, Any]:
    """Return the schema, layout and sort order inherited by a release that adds no new rows."""
    return {name: release.details[name] for name in ("schema", "layout", "order")}


def _get_live_runs(manifest: DataFrame) -> list[Row]:
    """Return each ``run`` with live subjects, along with its counts of ``live`` subjects and deletion ``markers``."""
    counts = exprs(
        "count_if(deleted_in IS NULL) AS live", "count(deleted_in) AS markers"
    )
    return manifest.groupBy("run").agg(*counts).filter("live > 0").collect()


def _select_runs_to_compact(
    runs: Sequence[Row], most_runs: int, most_superseded_share: float
) -> list[str]:
    """Select runs with too many deletion markers, plus enough of the smallest others to leave at most ``most_runs``."""
    healthy_runs = [
        row
        for row in runs
        if row.markers <= most_superseded_share * (row.live + row.markers)
    ]
    if len(healthy_runs) == len(runs) <= most_runs:
        return []
    retained_runs = sorted(healthy_runs, key=lambda row: (-row.live, row.run))[
        : most_runs - 1
    ]
    return sorted(row.run for row in runs if row not in retained_runs)


class SubjectTable:
    """A time series table versioned as numbered ``releases``, partitioned by the ``above`` columns and then by subject.

    A rerun writes only its own subjects. The release manifest maps each subject to its run and records deletion
    markers for replaced or emptied subjects. With ``in_days``, each subject is further partitioned by day so that its
    file paths sort chronologically. ``approve`` is a hook called after writing and before publishing. It can raise to
    abort the release, and its return value is stored in the release metadata.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        above: Sequence[str] = (),
        in_days: bool = False,
        approve: Callable[[], Mapping[str, Any]] = dict,
    ) -> None:
        self._spark = spark
        self._layout = {"above": list(above), "in_days": in_days}
        self._days = {"day": to_date("ts")} if in_days else {}
        self._partitions = [*above, "subject_id", *self._days]
        self._approve = approve
        self.releases = ReleaseLog(spark, path)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> SubjectTable:
        """Open the table at ``path`` using the partition layout of its current release."""
        return cls(
            spark, path, **ReleaseLog(spark, path).get().details.get("layout", {})
        )

    def exists(self) -> bool:
        """Return whether any release has been published, even an empty one."""
        return self.releases.count() > 0

    def replace(
        self,
        rows: DataFrame,
        get_covered_subjects: Callable[[], DataFrame] | None = None,
        partitioner: Callable[[DataFrame], DataFrame] = by_day,
        sort_columns: Sequence[str] = ("ts",),
    ) -> None:
        """Publish a release that overwrites the subjects in ``rows`` and leaves other subjects unchanged.

        ``get_covered_subjects`` returns all subjects in the run's scope, including those with no rows. It is only
        called if an existing subject has no new rows. Each file is sorted by ``sort_columns``.
        """
        run_id, details = self._write(partitioner(rows), sort_columns)
        self.releases.publish(
            lambda previous: self._revised(
                previous, run_id, details, get_covered_subjects
            )
        )

    def rebuild(self, rows: DataFrame) -> None:
        """Publish ``rows`` as a full overwrite of the table, without repartitioning."""
        run_id, details = self._write(rows, ["ts"])
        self.releases.publish(
            lambda previous: Release(previous.number + 1, {"rows": [run_id]}, details)
        )

    def withdraw(self, subjects: DataFrame) -> None:
        """Soft-delete each ``subject_id`` in ``subjects`` by publishing a release with deletion markers.

        No data rows are read or written. If no subject matches, no new release is created.
        """
        delete_keys = checkpoint_to_shared_storage(
            subjects.select("subject_id").distinct()
        )

        def build_next_release(previous: Release) -> Release:
            entries = checkpoint_to_shared_storage(self.manifest(previous))
            if (
                entries.filter("deleted_in IS NULL")
                .join(delete_keys, "subject_id", "semi")
                .isEmpty()
            ):
                return previous
            return self._superseding(
                previous,
                entries,
                delete_keys,
                entries.limit(0),
                _get_format_metadata(previous),
            )

        self.releases.publish(build_next_release)

    def compact(
        self,
        most_runs: int = MOST_RUNS,
        most_superseded_share: float = MOST_SUPERSEDED_SHARE,
    ) -> int:
        """Compact the table into fewer runs without changing its rows, and return the number of runs merged.

        Each rerun adds a directory that readers must list and that cannot be removed while it has a live subject.
        Only the smallest and heavily superseded runs are rewritten. With ``most_superseded_share=0``, no superseded
        rows remain in the release's directories. Concurrent updates to a subject are preserved.
        """
        if most_runs < 1 or not 0 <= most_superseded_share <= 1:
            raise ValueError("most_runs must be at least 1, and the share from 0 to 1")
        base_release = self.releases.get()
        base_entries = checkpoint_to_shared_storage(self.manifest(base_release))
        if not (
            source_runs := _select_runs_to_compact(
                _get_live_runs(base_entries), most_runs, most_superseded_share
            )
        ):
            return 0
        source_entries = base_entries.filter(
            f"deleted_in IS NULL AND run IN ({strings(source_runs)})"
        ).drop("deleted_in")
        rows = self._rows(base_release, source_runs)
        run_id = self._store(
            repartition_by_time_range(rows) if self._days else rows,
            base_release.details["order"],
        )

        def build_next_release(previous: Release) -> Release:
            entries = checkpoint_to_shared_storage(self.manifest(previous))
            live_entries = entries.filter("deleted_in IS NULL").selectExpr(
                "subject_id", "run", "true AS is_live"
            )
            new_entries = source_entries.join(
                live_entries, source_entries.columns, "left"
            ).selectExpr(
                "subject_id",
                f"'{run_id}' AS run",
                f"IF(is_live, NULL, {previous.number + 1}) AS deleted_in",
            )
            return self._superseding(
                previous,
                entries,
                source_entries,
                new_entries,
                _get_format_metadata(previous),
            )

        self.releases.publish(build_next_release)
        return len(source_runs)

    def read(
        self, schema: str | StructType | None = None, number: int | None = None
    ) -> DataFrame:
        """Read release ``number`` (default: current) using ``schema`` (default: the merged schema of all subjects)."""
        release = self.releases.get(number)
        return self._rows(release, release.runs.get("rows", []), schema)

    def manifest(self, release: Release) -> DataFrame:
        """Return one entry per ``subject_id`` and ``run``. ``deleted_in`` is the release that deleted it, if any."""
        run_ids = release.runs.get("rows")
        if not run_ids:
            return empty_table(self._spark, _MANIFEST_SCHEMA)
        if "manifest" not in release.runs:
            return self._written_by(*run_ids)
        entries = self.releases.read(
            "manifest", release.runs["manifest"], _MANIFEST_SCHEMA
        )
        return entries.filter(f"run IN ({strings(run_ids)})").drop(RUN_COLUMN)

    def subjects_revised_between(self, from_number: int, to_number: int) -> DataFrame:
        """Return the subjects whose files differ between two releases."""
        from_manifest, to_manifest = (
            self.manifest(self.releases.get(number))
            for number in (from_number, to_number)
        )
        live_counts = (
            from_manifest.union(to_manifest)
            .filter("deleted_in IS NULL")
            .groupBy("subject_id", "run")
            .count()
        )
        return live_counts.filter("count = 1").select("subject_id").distinct()

    def _rows(
        self,
        release: Release,
        run_ids: Sequence[str],
        schema: str | StructType | None = None,
    ) -> DataFrame:
        """Read a release's live rows from the given runs."""
        release_schema = (
            StructType.fromJson(release.details["schema"])
            if release.number
            else KEY_SCHEMA
        )
        stored_rows = self.releases.read("rows", run_ids, schema or release_schema)
        rows = stored_rows.selectExpr(STORED_SUBJECT_ID_EXPR, "* EXCEPT (subject_id)")
        if release.details.get("marker_count"):
            markers = self.manifest(release).filter("deleted_in IS NOT NULL")
            deleted_keys = LookupTable(
                markers.selectExpr(f"concat(run, subject_id) AS {RUN_COLUMN}"),
                [RUN_COLUMN],
            )
            rows = deleted_keys.not_matching(
                rows.withColumn(RUN_COLUMN, concat(RUN_COLUMN, "subject_id"))
            )
        return rows.drop(RUN_COLUMN, *self._days)

    def _write(
        self, rows: DataFrame, sort_columns: Sequence[str]
    ) -> tuple[str, dict[str, Any]]:
        run_id = self._store(rows, sort_columns)
        return run_id, {
            **self._approve(),
            "schema": rows.schema.jsonValue(),
            "layout": self._layout,
            "order": list(sort_columns),
        }

    def _store(self, rows: DataFrame, sort_columns: Sequence[str]) -> str:
        # If Catalyst detects a constant partition column, the writer re-sorts the data and loses the row order.
        keyed_rows = evaluated_once(rows.withColumns(self._days), *self._partitions)
        run_id = generate_run_id()
        sorted_rows = keyed_rows.sortWithinPartitions(*self._partitions, *sort_columns)
        write_partitioned(
            sorted_rows, self.releases.folder("rows", run_id), self._partitions
        )
        return run_id

    def _written_by(self, run_id: str) -> DataFrame:
        """Build a run's manifest from its file listing, without reading any data."""
        with batched_listing(self._spark):
            files = self._spark.read.load(
                self.releases.folder("rows", run_id), "binaryFile"
            )
        if "subject_id" not in files.columns:
            return empty_table(self._spark, _MANIFEST_SCHEMA)
        return files.selectExpr(
            STORED_SUBJECT_ID_EXPR, f"'{run_id}' AS run", "int(NULL) AS deleted_in"
        ).distinct()

    def _revised(
        self,
        previous: Release,
        run_id: str,
        details: dict[str, Any],
        get_covered_subjects: Callable[[], DataFrame] | None,
    ) -> Release:
        """Merge a run into the next release. The Spark job count is independent of the number of subjects."""
        number = previous.number + 1
        if not previous.number:
            return Release(number, {"rows": [run_id]}, details)
        entries = checkpoint_to_shared_storage(self.manifest(previous))
        new_entries = checkpoint_to_shared_storage(self._written_by(run_id))
        replaced_subjects = new_entries.select("subject_id")
        if (
            entries.filter("deleted_in IS NULL")
            .join(replaced_subjects, "subject_id", "anti")
            .isEmpty()
        ):
            return Release(number, {"rows": [run_id]}, details)
        if get_covered_subjects:
            replaced_subjects = replaced_subjects.union(
                get_covered_subjects().select("subject_id")
            ).distinct()
        release = self._superseding(
            previous, entries, replaced_subjects, new_entries, details
        )
        schemas = (
            [previous.details["schema"]] if set(release.runs["rows"]) - {run_id} else []
        )
        fields = {
            field["name"]: field
            for schema in (*schemas, details["schema"])
            for field in schema["fields"]
        }
        return Release(
            number,
            release.runs,
            release.details | {"schema": {"fields": list(fields.values())}},
        )

    def _superseding(
        self,
        previous: Release,
        entries: DataFrame,
        delete_keys: DataFrame,
        new_entries: DataFrame,
        details: dict[str, Any],
    ) -> Release:
        """Build the next release, marking ``entries`` matching ``delete_keys`` as deleted and adding ``new_entries``."""
        number = previous.number + 1
        joined = entries.join(
            delete_keys.selectExpr("*", f"{number} AS now"), delete_keys.columns, "left"
        )
        manifest = joined.selectExpr(
            "subject_id", "run", "coalesce(deleted_in, now) AS deleted_in"
        ).union(new_entries)
        manifest.write.parquet(
            self.releases.folder("manifest", manifest_id := generate_run_id())
        )
        live_runs = _get_live_runs(
            self.releases.read("manifest", [manifest_id], _MANIFEST_SCHEMA)
        )
        runs = {"rows": sorted(row.run for row in live_runs), "manifest": [manifest_id]}
        return Release(
            number,
            runs,
            details | {"marker_count": sum(row.markers for row in live_runs)},
        )
