"""Quarantine records with invalid timestamps, which all other jobs skip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import emfit, polar
from somnigrid.devices.records import CLOCKS
from somnigrid.functions.expressions import exprs
from somnigrid.operators.stack import union_by_name
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sources.schemas import FILE_KEYS, RECORDING_TABLES
from somnigrid.sources.study import open_study
from somnigrid.sources.whole_files import split_sections

QUARANTINE_SCHEMA = "table_name STRING, subject_id STRING, source_file STRING, raw_clock STRING, reason STRING, record STRING"

_PREAMBLE_LINES = {"emfit_files": 0, "polar_files": polar.PREAMBLE_LINES}


def get_rejected_records(table: str, raw_df: DataFrame) -> DataFrame:
    """Return a raw table's records with invalid timestamps, with their source file, raw clock value and reason."""
    clock = CLOCKS[table]
    is_invalid = f"{clock.micros} IS NULL"
    raw_clock = clock.written
    reason = clock.fault
    record = "line"
    if table == "polar_files":
        rejected_lines_expr = (
            f"explode(slice(body, {polar.READABLE_LINES} + 1, size(body))) AS line"
        )
        rejected_df = polar.parse_recordings(raw_df).selectExpr(
            "*", rejected_lines_expr
        )
        reason = f"IF(start_t IS NULL, {reason}, 'out_of_range')"
    elif table == "emfit_files":
        rejected_df = emfit.records(raw_df).filter(is_invalid)
        raw_clock = "clock_text"
        reason = emfit.CLOCK_FAULT
    else:
        rejected_df = raw_df.filter(is_invalid)
        record = f"to_json(struct(* EXCEPT ({', '.join(FILE_KEYS)})))"
    return rejected_df.selectExpr(
        f"'{table}' AS table_name",
        *FILE_KEYS,
        f"{raw_clock} AS raw_clock",
        f"{reason} AS reason",
        f"{record} AS record",
    )


def _count_records(table: str, raw_df: DataFrame) -> DataFrame:
    if table in _PREAMBLE_LINES:
        raw_df = split_sections(raw_df, _PREAMBLE_LINES[table])
        count_expr = "size(body)"
    else:
        count_expr = "1"
    return raw_df.selectExpr(
        f"'{table}' AS table_name",
        *FILE_KEYS,
        f"{count_expr} AS records",
        "0 AS rejects",
    )


def quarantine_unreadable_rows(
    spark: SparkSession, study_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine all records with invalid timestamps, and return per-file counts based on the written output.

    When the study is an export tree, lines with too many fields or an unclosed quote are also quarantined.
    """
    study = open_study(spark, study_dir)
    path = OutputStore(spark, output_dir).path("quarantine")
    malformed_dfs = [
        df.selectExpr(f"'{table}' AS table_name", *FILE_KEYS, "reason", "record")
        for table in RECORDING_TABLES
        for df in study.malformed_lines(table)
    ]
    invalid_time_dfs = (
        get_rejected_records(table, study[table]) for table in RECORDING_TABLES
    )
    union_by_name([*invalid_time_dfs, *malformed_dfs]).write.parquet(
        path, mode="overwrite"
    )
    quarantine_df = spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
    rejected_counts_df = quarantine_df.selectExpr(
        "table_name", *FILE_KEYS, "0 AS records", "1 AS rejects"
    )
    malformed_count_dfs = (
        df.selectExpr("table_name", *FILE_KEYS, "1 AS records", "0 AS rejects")
        for df in malformed_dfs
    )
    return (
        union_by_name(
            [
                rejected_counts_df,
                *malformed_count_dfs,
                *(_count_records(table, study[table]) for table in RECORDING_TABLES),
            ]
        )
        .groupBy("table_name", *FILE_KEYS)
        .agg(*exprs("sum(records) AS record_count", "sum(rejects) AS rejected_count"))
        .filter("rejected_count > 0")
    )
