"""Read directories that may have a large number of subdirectories or may not exist yet."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from somnigrid.session import get_core_count, scoped_settings
from somnigrid.sources.schemas import empty_table
from somnigrid.storage import exists


def batched_listing(
    spark: SparkSession, may_be_streamed: bool = False
) -> AbstractContextManager[None]:
    """Temporarily configure file listing to use one task per core instead of Spark's one per directory.

    Partition type inference is disabled so that subject 007 is not read back as 7. The streaming sink's metadata log is
    only looked up if ``may_be_streamed`` is set, because that lookup logs a stack trace for glob paths.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_core_count(
            spark
        ),
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        "spark.sql.streaming.fileStreamSink.ignoreMetadata": not may_be_streamed,
    }
    return scoped_settings(spark, settings)


def read_stored_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Read a Parquet table with the given ``schema``, or return an empty DataFrame if it does not exist yet.

    If ``partitions`` are given, only those are listed and read, and they must exist. Corrupt pages raise an error.
    """
    if partitions is None:
        input_paths = [path] if exists(spark, path) else []
    else:
        input_paths = [f"{path}/{partition}" for partition in partitions]
    if not input_paths:
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).option(
        "parquet.page.verify-checksum.enabled", True
    )
    with batched_listing(spark, may_be_streamed=partitions is None):
        return reader.option("basePath", path).parquet(*input_paths)
