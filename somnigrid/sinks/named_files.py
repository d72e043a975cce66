"""Write text files with exact names, for tools that cannot read a folder of part files."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from somnigrid.functions import csv_text
from somnigrid.functions.clocks import truncate_to_second
from somnigrid.functions.expressions import exprs, identifier, string_literal, strings
from somnigrid.operators.blocks import BLOCK_DURATION, with_row_number
from somnigrid.operators.lookup import LookupTable
from somnigrid.session import get_task_count
from somnigrid.sources.extra_fields import EXTRA_FIELDS_COLUMN
from somnigrid.sources.schemas import TIMESTAMP_HEADER
from somnigrid.storage import (
    resolve_arrow_path,
    checkpoint_to_shared_storage,
    qualify_path,
    scratch_folder,
)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_LINES_PER_CHUNK = 1024
_FILE_METADATA_TYPE = pa.struct(
    {"path": pa.string(), "size_bytes": pa.int64(), "sha256": pa.string()}
)
_CSV_OPTIONS = {
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@contextmanager
def whole_file(path: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed to the fully qualified ``path`` once the write completes."""
    file_system, target = resolve_arrow_path(path)
    temp_path = posixpath.join(posixpath.dirname(target), f".draft-{uuid.uuid4().hex}")
    file_system.create_dir(posixpath.dirname(target))
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, target)


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["path"].to_pylist(), batch["chunk_no"], batch["text"])
    )
    file_metadata = []
    for path, file_chunks in groupby(chunks, key=itemgetter(0)):
        if {"", ".", ".."}.intersection(path.split("/")):
            raise ValueError(f"{path!r} is not a path inside the output folder")
        size, digest = 0, sha256()
        with whole_file(posixpath.join(folder, path)) as stream:
            for index, (_, chunk_no, text) in enumerate(file_chunks):
                if chunk_no.is_valid or not index:
                    size += stream.write(text.as_buffer())
                    digest.update(text.as_buffer())
        file_metadata.append((path, size, digest.hexdigest()))
    yield pa.RecordBatch.from_struct_array(pa.array(file_metadata, _FILE_METADATA_TYPE))


def plan_file_writes(chunks_df: DataFrame, folder: str) -> DataFrame:
    """Lazily write each ``path``'s ``text`` in ``chunk_no`` order, returning its ``size_bytes`` and ``sha256``.

    A chunk with a null ``chunk_no`` is written only if its file has no other chunks. Each file has a single writer,
    which only appends chunks built by other tasks. A failed or retried task never leaves a partial output file.
    """
    spark = chunks_df.sparkSession
    write_partition = partial(_write_files, folder=qualify_path(spark, folder))
    sorted_df = chunks_df.repartition(
        get_task_count(spark), "path"
    ).sortWithinPartitions("path", asc_nulls_last("chunk_no"))
    return sorted_df.mapInArrow(
        write_partition, "path STRING, size_bytes BIGINT, sha256 STRING"
    )


def _move_files(
    batches: Iterator[pa.RecordBatch], source: str, target: str
) -> Iterator[pa.RecordBatch]:
    """Move files from ``source`` to ``target``, skipping any that an earlier task attempt already moved."""
    (file_system, source_dir), (_, target_dir) = resolve_arrow_path(
        source
    ), resolve_arrow_path(target)
    for batch in batches:
        for path in batch["path"].to_pylist():
            file_system.create_dir(
                posixpath.dirname(final_path := f"{target_dir}/{path}")
            )
            try:
                file_system.move(staged_path := f"{source_dir}/{path}", final_path)
            except OSError:
                if (
                    file_system.get_file_info(staged_path).is_file
                    or not file_system.get_file_info(final_path).is_file
                ):
                    raise
        yield batch


def write_named_files(chunks_df: DataFrame, folder: str) -> int:
    """Write the files from ``plan_file_writes`` alongside those already in ``folder``, and return the number written.

    All files are fully written to a staging folder before any is renamed into place, so a failure while computing or
    writing leaves existing files unchanged.
    """
    spark = chunks_df.sparkSession
    target = qualify_path(spark, folder)
    with scratch_folder(spark, target) as staging_dir:
        staged_df = checkpoint_to_shared_storage(
            plan_file_writes(chunks_df, staging_dir).select("path")
        )
        return staged_df.mapInArrow(
            partial(_move_files, source=staging_dir, target=target), "path STRING"
        ).count()


def _trailing_fields_expr(array_expr: str) -> str:
    """Return SQL that formats a string array as trailing CSV fields, or as an empty string if the array is null."""
    return f"coalesce(array_join(transform({array_expr}, text -> concat(',', {csv_text.quote_field('text')})), ''), '')"


def _make_extra_field_names_transform(
    source_df: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``further_names``, each subject's sorted extra field names in ``source_df``."""
    if EXTRA_FIELDS_COLUMN not in source_df.columns:
        return lambda df: df.selectExpr(
            "*", "CAST(NULL AS ARRAY<STRING>) AS further_names"
        )
    exploded_df = source_df.selectExpr(
        "subject_id", f"explode(map_keys({EXTRA_FIELDS_COLUMN})) AS name"
    )
    names_df = exploded_df.groupBy("subject_id").agg(
        *exprs("sort_array(collect_set(name)) AS further_names")
    )
    return partial(LookupTable(names_df, ["subject_id"]).join, how="left")


def build_csv_chunks(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str],
    expected_files_df: DataFrame | None = None,
) -> DataFrame:
    """Build chunks for one CSV file per value of the ``path`` expression, with the timestamp and ``headers`` columns.

    ``headers`` maps column names to CSV headers. Each file holds one subject, whose extra fields come last. Rows are
    sorted by all of these columns with nulls last, and numbered from 0 in an unnamed index column. Nulls are written as
    empty fields. Hourly blocks are processed in parallel. A path and subject in ``expected_files_df`` with no rows
    produces a header-only file.
    """
    with_extra_names = _make_extra_field_names_transform(df)
    value_cols = ["ts", *(f"value_{index}" for index in range(len(headers)))]
    extra_fields_expr = _trailing_fields_expr(
        f"transform(further_names, name -> string(try_element_at({EXTRA_FIELDS_COLUMN}, name)))"
    )
    columns = (
        path,
        "subject_id",
        extra_fields_expr if EXTRA_FIELDS_COLUMN in df.columns else "''",
        "ts",
        *map(identifier, headers),
    )
    projected_df = (
        with_extra_names(df)
        .selectExpr(*columns)
        .toDF("path", "subject_id", "rest", *value_cols)
    )
    base_headers_expr = f"array({strings([TIMESTAMP_HEADER, *headers.values()])})"
    header_expr = rf"concat({_trailing_fields_expr(base_headers_expr)}, {_trailing_fields_expr('further_names')}, '\n')"
    options = ", ".join(
        f"{string_literal(key)}, {string_literal(value)}"
        for key, value in _CSV_OPTIONS.items()
    )
    line_expr = f"concat(to_csv(struct(row_no, {', '.join(value_cols)}), map({options})), rest) AS line"
    body_expr = r"array_join(sort_array(collect_list(struct(row_no, line))).line, '\n')"
    order_by = ", ".join(f"{name} NULLS LAST" for name in (*value_cols, "rest"))
    chunks_df = (
        with_row_number(
            projected_df,
            ["path"],
            order_by,
            block=f"{truncate_to_second('ts')} div {BLOCK_DURATION}",
        )
        .selectExpr(
            "block",
            "path",
            "subject_id",
            "row_no",
            f"row_no div {_LINES_PER_CHUNK} AS part",
            line_expr,
        )
        .groupBy("block", "path", "subject_id", "part")
        .agg(*exprs("min(row_no) AS chunk_no", rf"concat({body_expr}, '\n') AS text"))
        .select("path", "subject_id", "chunk_no", "text")
    )
    if expected_files_df is not None:
        chunks_df = chunks_df.union(
            expected_files_df.selectExpr("path", "subject_id", "NULL", "''")
        )
    return with_extra_names(chunks_df).selectExpr(
        "path", "chunk_no", f"concat(IF(chunk_no > 0, '', {header_expr}), text) AS text"
    )
