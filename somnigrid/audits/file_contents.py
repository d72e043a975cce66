"""Content audits for the Polar and Emfit exports, which are stored as whole files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnigrid.devices import polar
from somnigrid.functions import csv_text
from somnigrid.functions.clocks import SECOND, timestamp
from somnigrid.functions.expressions import evaluated_once, exprs
from somnigrid.functions.measures import finite_or_null, is_valid_bpm
from somnigrid.sources.study import open_study
from somnigrid.sources.whole_files import split_sections


def polar_recordings(spark: SparkSession, study_dir: str) -> DataFrame:
    """List each chest-strap file with its sport, time range and status (``ok``, ``empty`` or ``bad_start``)."""
    recordings_df = polar.parse_recordings(
        open_study(spark, study_dir)["polar_files"]
    ).selectExpr("*", f"{csv_text.header_index('header', polar.RATE_FIELD)} AS rate_at")
    cells_expr = (
        f"transform(body, line -> get({csv_text.split_fields('line')}, rate_at))"
    )
    rates_expr = f"transform({cells_expr}, cell -> {csv_text.number(csv_text.unquote_field('cell'))})"
    valid_count_expr = f"size(filter({rates_expr}, rate -> {is_valid_bpm('rate')}))"
    counts_df = (
        evaluated_once(recordings_df, "rate_at")
        .groupBy("source_file", "subject_id", "sport", "start_t")
        .agg(
            *exprs(
                "sum(size(body)) AS sample_count",
                f"sum({valid_count_expr}) AS valid_count",
            )
        )
    )
    return counts_df.selectExpr(
        "source_file",
        "subject_id",
        "nullif(sport, '') AS sport",
        f"{timestamp('start_t')} AS start_ts",
        f"{timestamp(f'start_t + sample_count * {SECOND}')} AS end_ts",
        "sample_count",
        "valid_count",
        "CASE WHEN start_t IS NULL THEN 'bad_start' WHEN sample_count = 0 THEN 'empty' ELSE 'ok' END AS status",
    )


def emfit_column_profile(spark: SparkSession, study_dir: str) -> DataFrame:
    """Profile each field in the bed sensor's headers, with occurrence counts and the range of its numeric values."""
    dedup_header_expr = "transform(header, (name, place) -> IF(array_position(header, name) = place + 1, name, NULL))"
    sections_df = split_sections(open_study(spark, study_dir)["emfit_files"])
    files_df = evaluated_once(
        sections_df.selectExpr("*", f"{dedup_header_expr} AS names"), "names"
    )
    header_stats_df = (
        files_df.selectExpr(
            "subject_id",
            "piece_no",
            "size(body) AS lines",
            "posexplode(names) AS (place, field_name)",
        )
        .filter("field_name IS NOT NULL")
        .groupBy("field_name")
        .agg(
            *exprs(
                "count_if(piece_no = 0) AS file_count",
                "count(DISTINCT subject_id) AS subject_count",
                "count(DISTINCT place) AS position_count",
                "sum(lines) AS line_count",
            )
        )
    )
    values_df = (
        files_df.selectExpr("names", "explode(body) AS line")
        .selectExpr(
            "names", f"posexplode({csv_text.split_fields('line')}) AS (place, cell)"
        )
        .selectExpr(
            "get(names, place) AS field_name",
            f"{csv_text.number(csv_text.unquote_field('cell'))} AS value",
        )
    )
    value_stats_df = (
        evaluated_once(values_df, "value")
        .filter(f"{finite_or_null('value')} IS NOT NULL")
        .groupBy("field_name")
        .agg(
            *exprs(
                "count(*) AS found",
                "min(value) AS min_value",
                "max(value) AS max_value",
            )
        )
    )
    return header_stats_df.join(value_stats_df, "field_name", "left").selectExpr(
        "* EXCEPT (found, min_value, max_value)",
        "coalesce(found, 0) AS number_count",
        "min_value",
        "max_value",
    )
