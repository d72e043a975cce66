"""Merge-on-read Parquet tables updated by key in micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from somnigrid.functions.expressions import exprs
from somnigrid.sources.schemas import empty_table
from somnigrid.storage import list_matching_paths, get_size_bytes

SNAPSHOT_INTERVAL = 24


class MergeOnReadTable:
    """A keyed table whose upsert cost is proportional to the number of changed rows.

    Each batch writes its changes to a separate directory, and reads return the latest row per key. Replaying a batch
    after a failure is idempotent because it overwrites the same directory. Periodically, a batch also writes a new
    snapshot if the accumulated changes are larger than the last one. This keeps reads fast at a constant amortized
    cost per changed row, since older directories are no longer read. Snapshots are sorted by ``subject_id``, which is
    one of the keys, to enable data skipping when filtering by subject.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        self._write_changes(
            rows.selectExpr(*self._schema.names, "true AS is_live"), batch_id
        )

    def exchange(self, old_rows: DataFrame, new_rows: DataFrame, batch_id: int) -> None:
        """Diff the stored ``old_rows`` against ``new_rows``, deleting removed rows and upserting new or changed ones."""
        columns = self._schema.names
        combined = old_rows.selectExpr(*columns, "-1 AS change").unionByName(
            new_rows.selectExpr(*columns, "1 AS change")
        )
        changes = (
            combined.groupBy(*columns)
            .agg(*exprs("sum(change) AS change"))
            .filter("change != 0")
        )
        self._write_changes(
            changes.selectExpr(*columns, "change > 0 AS is_live"), batch_id
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ID ``before``."""
        snapshot_dirs, change_dirs = self._folders(before)
        return self._latest(snapshot_dirs + change_dirs)

    def _folders(self, before: int | None) -> tuple[list[str], list[str]]:
        """Return the directories of the latest snapshot, if any, and of subsequent changes."""
        snapshot_id = max(self._complete("snapshots", before), default=-1)
        change_dirs = [
            f"changes/{batch_id}"
            for batch_id in self._complete("changes", before)
            if batch_id > snapshot_id
        ]
        return [f"snapshots/{snapshot_id}"] if snapshot_id >= 0 else [], change_dirs

    def _has_outgrown_snapshot(self, batch_id: int) -> bool:
        snapshot_bytes, change_bytes = (
            sum(
                get_size_bytes(self._spark, f"{self._path}/{folder}")
                for folder in folders
            )
            for folders in self._folders(before=batch_id + 1)
        )
        return change_bytes > snapshot_bytes

    def _latest(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self._spark, self._schema)
        window_spec = (
            f"PARTITION BY {', '.join(self._keys)} ORDER BY batch DESC, is_live DESC"
        )
        ranked = self._scan(folders).selectExpr(
            "*", f"row_number() OVER ({window_spec}) AS age"
        )
        return ranked.filter("age = 1 AND is_live").select(*self._schema.names)

    def _write_changes(self, rows: DataFrame, batch_id: int) -> None:
        self._write(rows, "changes", batch_id)
        if (batch_id + 1) % self._snapshot_every == 0 and self._has_outgrown_snapshot(
            batch_id
        ):
            snapshot = self.read(before=batch_id + 1).selectExpr("*", "true AS is_live")
            self._write(
                snapshot.orderBy("subject_id", *self._keys), "snapshots", batch_id
            )

    def _write(self, rows: DataFrame, subdir: str, batch_id: int) -> None:
        rows.selectExpr("*", f"{batch_id}L AS batch").write.parquet(
            f"{self._path}/{subdir}/{batch_id}", mode="overwrite"
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        storage_schema = (
            StructType(list(self._schema))
            .add("is_live", "boolean")
            .add("batch", "long")
        )
        return self._spark.read.schema(storage_schema).parquet(
            *(f"{self._path}/{folder}" for folder in folders)
        )

    def _complete(self, subdir: str, before: int | None = None) -> list[int]:
        """Return the IDs of committed batches, identified by their ``_SUCCESS`` markers."""
        batch_ids = [
            int(path.split("/")[-2])
            for path in list_matching_paths(
                self._spark, f"{self._path}/{subdir}/*/_SUCCESS"
            )
        ]
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]
