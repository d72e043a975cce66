"""Audits for missing, duplicate and overlapping exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices.records import file_spans
from somnigrid.functions import paths
from somnigrid.functions.clocks import SECOND, floor_to_bucket, timestamp
from somnigrid.functions.expressions import exprs, strings
from somnigrid.operators.blocks import over_all_blocks, with_block_summary
from somnigrid.operators.stack import union_by_name
from somnigrid.operators.time_joins import find_overlapping_spans
from somnigrid.sources.catalog import classify_files
from somnigrid.sources.schemas import FILE_KEYS, WHOLE_FILE_TABLES
from somnigrid.sources.study import Study, open_study
from somnigrid.sources.whole_files import compute_fingerprints
from somnigrid.storage import checkpoint_to_shared_storage

EXPECTED_EXPORTS = (
    *paths.CHANNELS,
    *(device for device in paths.RAW_EXPORTS if device != "empatica"),
)

_OVERLAPPING_EXPORT_TABLES = (
    "polar_files",
    "ticwatch_rows",
    "fitbit_rows",
    "applewatch_rows",
)
_COPY_BLOCKS = 256


def missing_exports(spark: SparkSession, study_dir: str) -> DataFrame:
    """Count the delivered files and bytes per subject for each of the 13 expected exports, and flag missing ones."""
    matches_export = "kind = 'raw' AND (device = export_name OR array_contains(channels, export_name))"
    return (
        classify_files(open_study(spark, study_dir)["export_files"])
        .filter("subject_id IS NOT NULL")
        .selectExpr("*", f"explode(array({strings(EXPECTED_EXPORTS)})) AS export_name")
        .groupBy("subject_id", "export_name")
        .agg(
            *exprs(
                f"count_if({matches_export}) AS file_count",
                f"sum(IF({matches_export}, size_bytes, 0)) AS total_bytes",
            )
        )
        .selectExpr("*", "total_bytes = 0 AS is_missing")
    )


def _compute_file_fingerprints(study: Study) -> DataFrame:
    """Compute a short content ``fingerprint`` for each file, to avoid shuffling the content itself.

    Whole-file tables use the SHA-256 of the text. Row-based files use the row count and two sums of independent
    64-bit row hashes, which are order-independent and partially aggregated map-side.
    """
    value_cols = ("ts_machine", "ts_empt", "reading")
    hash_args = ", ".join(
        ["channel", *value_cols, *(f"isnull({column})" for column in value_cols)]
    )
    hash_sums = ", ".join(
        f"sum(CAST(xxhash64({seed}, {hash_args}) AS DECIMAL(28, 0)))" for seed in (1, 2)
    )
    empatica_df = (
        study["empatica_channels"]
        .groupBy(*FILE_KEYS)
        .agg(*exprs(f"concat_ws(' ', count(*), {hash_sums}) AS fingerprint"))
    )
    dfs_by_table = {
        "empatica_channels": empatica_df,
        **{name: compute_fingerprints(study[name]) for name in WHOLE_FILE_TABLES},
    }
    return union_by_name(
        df.selectExpr(f"'{name}' AS table_name", "*")
        for name, df in dfs_by_table.items()
    )


def copied_recordings(spark: SparkSession, study_dir: str) -> DataFrame:
    """Find files that duplicate the content of another file for the same subject and would be double-counted."""
    keys = ["table_name", "subject_id", "fingerprint"]
    fingerprints_df = checkpoint_to_shared_storage(
        _compute_file_fingerprints(open_study(spark, study_dir))
    )
    grouped_df = with_block_summary(
        fingerprints_df.selectExpr(
            "*", f"pmod(hash(source_file), {_COPY_BLOCKS}) AS block"
        ),
        keys,
        ["min(source_file) AS least_path", "count(*) AS n"],
        [
            f"min(least_path) {over_all_blocks(keys)} AS original_file",
            f"sum(n) {over_all_blocks(keys)} AS group_size",
        ],
    )
    return grouped_df.filter("source_file != original_file").select(
        "table_name", *FILE_KEYS, "original_file", "group_size"
    )


def overlapping_recordings(spark: SparkSession, study_dir: str) -> DataFrame:
    """Find pairs of exports from the same subject and device whose time ranges overlap, at one-second resolution."""
    study = open_study(spark, study_dir)
    spans_df = union_by_name(
        file_spans(table, study[table]).selectExpr(
            f"'{table}' AS table_name",
            *FILE_KEYS,
            f"{floor_to_bucket(SECOND, 'first_t')} AS first_t",
            f"{floor_to_bucket(SECOND, 'last_t')} AS last_t",
        )
        for table in _OVERLAPPING_EXPORT_TABLES
    )
    valid_spans_df = checkpoint_to_shared_storage(
        spans_df.filter("first_t IS NOT NULL")
    )
    return find_overlapping_spans(
        valid_spans_df, ["table_name", "subject_id"], "source_file"
    ).selectExpr(
        "table_name",
        "subject_id",
        "first_name AS first_file",
        "second_name AS second_file",
        f"{timestamp('first_t')} AS overlap_from",
        f"{timestamp('last_t')} AS overlap_to",
        f"(last_t - first_t) div {SECOND} + 1 AS overlap_seconds",
    )
