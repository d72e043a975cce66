"""Persistent state for streaming jobs, so late-arriving rows can be combined with neighbouring rows seen earlier."""

from __future__ import annotations

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from somnigrid.functions.clocks import DAY
from somnigrid.functions.expressions import exprs
from somnigrid.session import get_task_count
from somnigrid.sources.folders import batched_listing
from somnigrid.storage import exists, make_folder, list_matching_paths, move

CELL_KEYS = ["cell", "subject_id"]
MERGE_FAN_IN = 16
ROWS_PER_PARTITION = 250_000

_MERGES = 3
_DAYS_PER_PATTERN = 200
_PARTITION_COLUMNS = ["part_day", "part_bucket"]


class PartialResultStore:
    """Stores partial results by ``subject_id`` and ``cell``, the index of a ``cell_width``-microsecond time window.

    Rows are partitioned by day and hashed by subject into ``buckets`` buckets, so lookup cost is independent of the
    total size of the store. Adjacent buckets within a day share a partition, ``<day>-<first bucket>-<last bucket>``, of
    about ``rows_per_part`` rows, which avoids small files when there are many subjects with few rows each. Files are
    compacted every ``merged_at_once`` batches, then through two more levels with the same fan-in. With the defaults, a
    day's bucket spans at most 45 files plus one per 4,096 batches. Compaction inputs are moved to the ``superseded``
    folder, which is never read.

    Rows within a batch must be distinct: retrying a failed batch or compaction appends them again, and reads
    deduplicate them. Set ``ignores_repeats`` to skip deduplication on read when duplicates cannot affect the result,
    as with a maximum.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cell_width: int,
        buckets: int = 64,
        merged_at_once: int = MERGE_FAN_IN,
        rows_per_part: int = ROWS_PER_PARTITION,
        ignores_repeats: bool = False,
    ) -> None:
        self._spark = spark
        self._path = path
        self._merged_at_once = merged_at_once
        self._rows_per_part = rows_per_part
        self._ignores_repeats = ignores_repeats
        day_expr = f"cell * {cell_width}L div {DAY}"
        bucket_expr = f"pmod(xxhash64(subject_id), {buckets})"
        self._slot = [f"{day_expr} AS part_day", f"{bucket_expr} AS part_bucket"]

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows of one batch."""
        self._write(
            rows.selectExpr("*", f"{batch_id}L AS batch"),
            0,
            batch_id // self._merged_at_once,
        )

    def completing(
        self, batch_df: DataFrame, batch_id: int, cells: DataFrame | None = None
    ) -> DataFrame:
        """Union ``batch_df`` with rows from earlier batches in ``cells``, which defaults to the batch's own cells."""
        cells = (batch_df if cells is None else cells).select(*CELL_KEYS).distinct()
        if not exists(self._spark, self._path):
            return batch_df
        schema = batch_df.selectExpr("*", "0L AS batch").schema
        self._merge_before(batch_id, schema)
        # Valid timestamps end in 2099, so this collects fewer than 50,000 rows (one per day).
        agg_exprs = exprs(
            "min(cell) AS first",
            "max(cell) AS last",
            "sort_array(collect_set(part_bucket)) AS buckets",
        )
        day_stats = (
            cells.selectExpr("cell", *self._slot)
            .groupBy("part_day")
            .agg(*agg_exprs)
            .collect()
        )
        if not (
            paths := self._parts_holding(
                {row["part_day"]: row["buckets"] for row in day_stats}
            )
        ):
            return batch_df
        min_cell = min(row["first"] for row in day_stats)
        max_cell = max(row["last"] for row in day_stats)
        history_df = self._read(paths, schema).filter(
            f"batch < {batch_id} AND cell BETWEEN {min_cell} AND {max_cell}"
        )
        matched_df = history_df.join(cells, CELL_KEYS, "semi")
        return batch_df.unionByName(
            (matched_df if self._ignores_repeats else matched_df.distinct()).drop(
                "batch"
            )
        )

    def _parts_holding(self, buckets: Mapping[int, Sequence[int]]) -> list[str]:
        """List partitions covering any of each day's sorted ``buckets``. Also accepts ``<day>-<bucket>`` names."""
        paths = []
        for days in batched(map(str, buckets), _DAYS_PER_PATTERN):
            for folder in list_matching_paths(
                self._spark, f"{self._path}/level-*/*/part={{{','.join(days)}}}-*"
            ):
                day, *bounds = map(int, folder.rpartition("=")[2].split("-"))
                if bisect_left(buckets[day], bounds[0]) < bisect_right(
                    buckets[day], bounds[-1]
                ):
                    paths.append(folder)
        return paths

    def _merge_before(self, batch_id: int, schema: StructType) -> None:
        """Compact each folder that can no longer receive batches into the next level."""
        for level in range(_MERGES):
            for folder in list_matching_paths(
                self._spark, f"{self._path}/level-{level}/*"
            ):
                if (
                    number := int(folder.rpartition("/")[2])
                ) < batch_id // self._merged_at_once ** (level + 1):
                    self._write(
                        self._read([folder], schema).distinct(),
                        level + 1,
                        number // self._merged_at_once,
                    )
                    make_folder(
                        self._spark, superseded_dir := f"{self._path}/superseded"
                    )
                    move(self._spark, folder, f"{superseded_dir}/{uuid.uuid4().hex}")

    def _write(self, rows: DataFrame, level: int, number: int) -> None:
        bucketed_df = rows.selectExpr("*", *self._slot)
        row_offset_expr = (
            "sum(count) OVER (PARTITION BY part_day ORDER BY part_bucket) - count"
        )
        min_bucket, max_bucket = (
            f"{agg}(part_bucket) OVER (PARTITION BY part_day, share)"
            for agg in ("min", "max")
        )
        partition_map_df = (
            bucketed_df.groupBy(*_PARTITION_COLUMNS)
            .count()
            .selectExpr(
                *_PARTITION_COLUMNS,
                f"({row_offset_expr}) div {self._rows_per_part} AS share",
            )
            .selectExpr(
                *_PARTITION_COLUMNS,
                f"concat_ws('-', part_day, {min_bucket}, {max_bucket}) AS part",
            )
        )
        assigned_df = bucketed_df.join(
            broadcast(partition_map_df), _PARTITION_COLUMNS, "left"
        ).drop(*_PARTITION_COLUMNS)
        repartitioned_df = assigned_df.repartition(get_task_count(self._spark), "part")
        writer = repartitioned_df.sortWithinPartitions(
            "part", "cell"
        ).write.partitionBy("part")
        writer.parquet(f"{self._path}/level-{level}/{number}", mode="append")

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        with batched_listing(self._spark):
            return self._spark.read.schema(schema).parquet(*folders).drop("part")
