"""Helpers for the cluster's shared checkpoint folder and for file operations on any file system Spark can read."""

from __future__ import annotations

import os
import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cache
from threading import Lock

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from somnigrid.session import scoped_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are no longer needed once the result has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MOVE_LOCK = Lock()

Materializer = Callable[[DataFrame], DataFrame]


@cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="somnigrid-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = _get_process_temp_folder().name
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, folder: str | None, label: str) -> str:
    """Return ``folder`` if given, otherwise a unique path on shared storage."""
    return (
        str(folder).rstrip("/")
        if folder
        else f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


def checkpoint_to_shared_storage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary folder path under ``parent`` and delete the folder on exit."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as a temporary Parquet table on shared storage.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner size statistics. The
    tables are deleted on exit, so use ``checkpoint_to_shared_storage`` for any result needed after the block.
    """

    def materialize(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        with scoped_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    with scratch_folder(spark, get_shared_folder(spark)) as folder:
        yield materialize


def resolve_arrow_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Split a fully qualified path into a PyArrow file system and path, for tasks that open files directly."""
    if path.startswith("file:"):
        return arrow_fs.LocalFileSystem(), path.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def _try_hard_link(path: str, target: str) -> bool:
    """Hard-link a local file if supported. Unlike a local rename, this never overwrites a concurrent writer's file."""
    if not path.startswith("file:"):
        return False
    try:
        os.link(path.removeprefix("file:"), target.removeprefix("file:"))
    except FileExistsError:
        raise
    except OSError:
        return False
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. With concurrent writers, one succeeds and the rest raise an error."""
    temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())
    try:
        if not _try_hard_link(
            qualify_path(spark, temp_path), qualify_path(spark, path)
        ):
            move(spark, temp_path, path)
    finally:
        file_system.delete(hadoop_path, False)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if ``target`` already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with _MOVE_LOCK:
        if exists(spark, target) or not file_system.rename(
            hadoop_path, _resolve_hadoop_path(spark, target)[1]
        ):
            raise (FileExistsError if exists(spark, target) else OSError)(
                f"cannot move {path} to {target}"
            )


def _glob(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths matching a glob pattern."""
    return len(_glob(spark, pattern))


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern. Intended for a small number of matches."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]
