"""List files on the executors, including the empty and hidden files that Spark's readers skip."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions.clocks import timestamp
from somnigrid.session import get_task_count
from somnigrid.storage import resolve_arrow_path, list_matching_paths

_LISTING_SCHEMA = pa.schema(
    {"source_file": pa.string(), "size_bytes": pa.int64(), "modified_t": pa.int64()}
)


def _list_files_recursively(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for folder in (
        folder for batch in batches for folder in batch["folder"].to_pylist()
    ):
        file_system, path = resolve_arrow_path(folder)
        info, prefix_length = file_system.get_file_info(path), path.rindex("/") + 1
        entries = (
            [info]
            if info.is_file
            else file_system.get_file_info(arrow_fs.FileSelector(path, recursive=True))
        )
        files = [
            (entry.path[prefix_length:], entry.size, entry.mtime_ns // 1000)
            for entry in entries
            if entry.is_file
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(files, pa.struct(_LISTING_SCHEMA))
        )


def list_files(spark: SparkSession, folder_glob: str) -> DataFrame:
    """Recursively list the files in folders matching ``folder_glob``, without reading their contents.

    Each returned path starts with the name of the matched folder.
    """
    matches = spark.createDataFrame(
        pa.table(
            {"folder": pa.array(list_matching_paths(spark, folder_glob), pa.string())}
        )
    )
    return (
        matches.repartition(get_task_count(spark))
        .mapInArrow(
            _list_files_recursively,
            "source_file STRING, size_bytes BIGINT, modified_t BIGINT",
        )
        .selectExpr(
            "xxhash64(source_file) AS file_id",
            "source_file",
            "size_bytes",
            f"{timestamp('modified_t')} AS modified_at",
        )
    )
