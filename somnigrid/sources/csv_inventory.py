"""Prescan CSV files to extract their headers and determine whether they can be parsed line by line."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from somnigrid.functions import csv_text, paths
from somnigrid.functions.expressions import evaluated_once, exprs
from somnigrid.operators.lookup import LookupTable
from somnigrid.operators.stack import union_by_name
from somnigrid.sources.csv_records import (
    FileSet,
    is_blank,
    number_single_line_records,
    numbered_records,
    read_physical_lines,
    strip_line_ending,
)
from somnigrid.sources.schemas import empty_table
from somnigrid.storage import checkpoint_to_shared_storage

FILE_SCHEMA = "file_uri STRING, version STRING, preamble ARRAY<STRING>, header ARRAY<STRING>, is_assembled BOOLEAN"
RECORD_SCHEMA = (
    "file_uri STRING, of_version STRING, line_no BIGINT, record STRING, fault STRING"
)

# Files up to this size are read as a single string. Larger files are split across tasks and read line by line.
SMALL_FILE_BYTES = 4 << 20

_FIRST_LINE_PATTERN = r"(?<![^\n])[\x00-\x09\x0B-\x20]*+[^\x00-\x20][^\n]*+"


@dataclass(frozen=True)
class CsvInventory:
    """Metadata for non-blank ``files``, plus the numbered data ``records`` that a line-based scan cannot handle.

    ``records`` contains all records from files flagged ``is_assembled`` (those with quoted line breaks or that need
    line numbers) and malformed records from the rest. For those, ``fault`` is too_many_fields or unclosed_quote.
    """

    files: DataFrame
    records: DataFrame


def _summarize_whole_files(files: FileSet) -> DataFrame:
    """Compute the ``_outlines_of_lines`` summary for small files, reading one row per file instead of per line."""
    text_expr = r"replace(make_valid_utf8(line), '\r', '\n')"
    contents = evaluated_once(
        files.scan("text", wholetext=True).selectExpr(
            "file_uri", f"{text_expr} AS text"
        ),
        "text",
    )
    without_bom = contents.selectExpr(
        "file_uri", r"IF(startswith(text, '\uFEFF'), substring(text, 2), text) AS text"
    )
    open_quote_expr = csv_text.ends_in_quotes("line", begins_in_quotes=False)
    return (
        evaluated_once(without_bom, "text")
        .filter(f"NOT {is_blank('text')}")
        .selectExpr(
            "file_uri",
            f"regexp_extract(text, r'{_FIRST_LINE_PATTERN}', 0) AS first_line",
            rf"array_max(transform(split(text, '\n'), line -> {csv_text.count_fields('line')})) AS most_cells",
            rf"""contains(text, '"') AND exists(split(text, '\n'), line -> {open_quote_expr}) AS has_open_quotes""",
        )
        .transform(evaluated_once, "first_line", "most_cells", "has_open_quotes")
    )


def _outlines_of_lines(files: FileSet) -> DataFrame:
    """Return each non-blank file's ``first_line``, maximum field count (``most_cells``) and ``has_open_quotes``."""
    return (
        read_physical_lines(files)
        .filter(f"NOT {is_blank('line')}")
        .groupBy("file_uri")
        .agg(
            *exprs(
                f"{strip_line_ending('min_by(line, struct(block, place))')} AS first_line",
                f"array_max(collect_set({csv_text.count_fields('line')})) AS most_cells",
                "max(opens) = 1 AS has_open_quotes",
            )
        )
    )


def _prescan_files(files: FileSet, preamble_lengths: Mapping[str, int]) -> DataFrame:
    """Return one summary row per file, treating each line as a record. Only the summaries are shuffled."""
    length_exprs = [
        f"IF({condition}, {length}, NULL)"
        for condition, length in preamble_lengths.items()
    ]
    small_files, large_files = (
        replace(files, sizes=f"{operator} {SMALL_FILE_BYTES}")
        for operator in ("<=", ">")
    )
    return (
        union_by_name(
            [_summarize_whole_files(small_files), _outlines_of_lines(large_files)]
        )
        .repartition("file_uri")
        .selectExpr("*", f"{paths.decode_uri('file_uri')} AS source_file")
        .selectExpr(
            "*",
            f"coalesce({', '.join([*length_exprs, 'int(NULL)'])}) AS preamble_lines",
        )
        .selectExpr(
            "file_uri",
            "most_cells",
            "has_open_quotes",
            f"{csv_text.names('first_line')} AS header",
            "has_open_quotes OR preamble_lines IS NOT NULL AS is_assembled",
            "coalesce(preamble_lines, 0) AS header_place",
        )
    )


def _records(files: FileSet, selected_files: DataFrame) -> DataFrame:
    """Read numbered records from ``selected_files``, assembling multiline records only for files with open quotes."""

    def read_lines(file_lookup: LookupTable) -> DataFrame:
        return read_physical_lines(
            files.narrowed(file_lookup.table), file_lookup.matching
        )

    single_line_files, multiline_files = (
        LookupTable(selected_files.filter(condition).select("file_uri"), ["file_uri"])
        for condition in ("NOT has_open_quotes", "has_open_quotes")
    )
    record_dfs = (
        [
            number_single_line_records(
                checkpoint_to_shared_storage(read_lines(single_line_files))
            )
        ]
        if single_line_files.row_count
        else []
    )
    if multiline_files.row_count:
        record_dfs.append(
            checkpoint_to_shared_storage(numbered_records(read_lines(multiline_files)))
        )
    return union_by_name(record_dfs)


def take_inventory(
    files: FileSet, preamble_lengths: Mapping[str, int] | None = None, version: str = ""
) -> CsvInventory:
    """Build an inventory by scanning all files once and rereading only those that need record-level parsing.

    ``preamble_lengths`` maps predicates on ``source_file`` to the number of records before the header. Matching files
    are always assembled, so all their records have line numbers.
    """
    if not files.paths:
        return CsvInventory(
            empty_table(files.spark, FILE_SCHEMA),
            empty_table(files.spark, RECORD_SCHEMA),
        )
    preamble_lengths = preamble_lengths or {}
    summaries = checkpoint_to_shared_storage(_prescan_files(files, preamble_lengths))
    files_to_rescan = summaries.filter("is_assembled OR most_cells > size(header)")
    key_exprs = ("file_uri", f"'{version}' AS version")
    if files_to_rescan.isEmpty():
        metadata = summaries.selectExpr(
            *key_exprs,
            "CAST(NULL AS ARRAY<STRING>) AS preamble",
            "header",
            "is_assembled",
        )
        return CsvInventory(metadata, empty_table(files.spark, RECORD_SCHEMA))

    records = _records(files, files_to_rescan)
    leading_records = (
        records.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY file_uri ORDER BY line_no) AS record_no",
        )
        .filter(f"record_no <= {max(preamble_lengths.values(), default=0) + 1}")
        .groupBy("file_uri")
        .agg(*exprs("sort_array(collect_list(struct(line_no, record))) AS opening"))
    )
    metadata = summaries.join(leading_records, "file_uri", "left").selectExpr(
        *key_exprs,
        "slice(opening.record, 1, header_place) AS preamble",
        f"IF(opening IS NULL, header, {csv_text.names('get(opening.record, header_place)')}) AS header",
        "is_assembled",
        "get(opening.line_no, header_place) AS header_line",
    )
    header_lookup = LookupTable(metadata, ["file_uri"])
    fault_expr = f"""CASE WHEN is_unclosed THEN 'unclosed_quote'
                     WHEN {csv_text.count_fields("record")} > size(header) THEN 'too_many_fields' END AS fault"""
    inventory_records = (
        header_lookup.join(records)
        .selectExpr("*", fault_expr)
        .filter("line_no > header_line AND (is_assembled OR fault IS NOT NULL)")
        .selectExpr("file_uri", "version AS of_version", "line_no", "record", "fault")
    )
    return CsvInventory(header_lookup.table.drop("header_line"), inventory_records)
