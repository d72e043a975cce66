"""Parquet writer optimized for large numbers of small partitions.

Without its native library, Hadoop spawns a ``chmod`` process for every local file and directory it creates, and the
driver then renames them sequentially. With only a few hundred rows per subject, this overhead dominates the write. On
local or mounted disks, each task therefore writes its files directly with Arrow, using Spark's directory layout.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from somnigrid.functions.expressions import identifier
from somnigrid.operators.flat_arrow import map_in_arrow
from somnigrid.sinks.named_files import whole_file
from somnigrid.storage import make_folder, qualify_path

ROWS_PER_GROUP = 100_000

# The null placeholder and the characters that must be escaped in Hive-style partition paths.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

# Compression codecs that have the same name in Spark and Arrow.
_CODECS = ("snappy", "gzip", "zstd")


def _format_partition_dir(column: str, value: str | None) -> str:
    return f"{column}={_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value or _HIVE_DEFAULT_PARTITION)}"


def _split_by_partition(
    batch: pa.RecordBatch, partitions: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield the directory and rows of each contiguous partition slice, with the partition columns dropped."""
    end_offsets = {
        end
        for name in partitions
        for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
    }
    rows, start = batch.drop_columns(list(partitions)), 0
    for end in sorted(end_offsets):
        yield "/".join(
            _format_partition_dir(name, batch[name][start].as_py())
            for name in partitions
        ), rows[start:end]
        start = end


def _iter_row_groups(
    batches: Iterable[pa.RecordBatch], rows_per_group: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= rows_per_group:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_task(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    partitions: Sequence[str],
    codec: str,
    rows_per_group: int,
) -> Iterator[pa.RecordBatch]:
    """Write one task's files, named by Spark partition ID so that a retry overwrites the previous attempt."""
    partition_id = TaskContext.get().partitionId()
    file_counts = Counter()
    options = {"compression": codec, "write_page_checksum": True, "store_schema": False}
    slices = (
        batch_slice
        for batch in batches
        for batch_slice in _split_by_partition(batch, partitions)
    )
    for partition_dir, partition_slices in groupby(slices, key=itemgetter(0)):
        row_groups = _iter_row_groups(
            map(itemgetter(1), partition_slices), rows_per_group
        )
        first_group = next(row_groups)
        path = f"{folder}/{partition_dir}/part-{partition_id:05}-{file_counts[partition_dir]:03}.{codec}.parquet"
        with whole_file(path) as stream, pq.ParquetWriter(
            stream, first_group.schema, **options
        ) as writer:
            for row_group in chain([first_group], row_groups):
                writer.write_table(row_group)
        file_counts[partition_dir] += 1
    yield pa.record_batch({"file_count": pa.array([file_counts.total()], pa.int64())})


def write_partitioned(rows: DataFrame, folder: str, partitions: Sequence[str]) -> None:
    """Write one file per task and partition, preserving row order. Each task's rows must be sorted by ``partitions``.

    ``folder`` must be new and must not be read until this returns. A failed write leaves partial output.
    """
    spark = rows.sparkSession
    target = qualify_path(spark, folder)
    codec = spark.conf.get("spark.sql.parquet.compression.codec").lower()
    if not target.startswith("file:") or codec not in _CODECS:
        rows.write.partitionBy(*partitions).parquet(folder)
        return
    make_folder(spark, target)
    columns = (
        f"string({name}) AS {name}" if name in partitions else identifier(name)
        for name in rows.columns
    )
    write = partial(
        _write_task,
        folder=target,
        partitions=list(partitions),
        codec=codec,
        rows_per_group=ROWS_PER_GROUP,
    )
    map_in_arrow(rows.selectExpr(*columns), write, "file_count BIGINT").write.format(
        "noop"
    ).mode("append").save()
