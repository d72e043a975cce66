"""Read many CSV files, resolving columns against each file's own header.

Spark's CSV reader binds columns by position, so a file with reordered fields would silently swap values. Here, each
file's header comes from an inventory, and a single splittable scan reads the lines and selects fields by name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from somnigrid.functions import csv_text
from somnigrid.functions.expressions import evaluated_once, exprs
from somnigrid.operators.blocks import summarize_blocks, over_preceding_blocks
from somnigrid.operators.lookup import LookupTable
from somnigrid.operators.stack import union_by_name
from somnigrid.sources.csv_inventory import CsvInventory, take_inventory
from somnigrid.sources.csv_records import FileSet, read_lines_after_header
from somnigrid.sources.extra_fields import EXTRA_FIELDS_EXPR

LINES_PER_CHUNK = 4096

# Maps each output column to its ``(CSV field name, SQL type)``.
Fields = Mapping[str, tuple[str, str]]

_CONVERSIONS = {
    "STRING": lambda text: text,
    "DOUBLE": lambda text: f"IF({text} = 'NaN', double('NaN'), {csv_text.number(text)})",
    "BIGINT": lambda text: f"try_cast({csv_text.number(text)} AS BIGINT)",
}
_METADATA_COLUMNS = ("version", "of_version", "is_assembled")


def with_fields(lines: DataFrame, fields: Fields) -> DataFrame:
    """Add typed columns from ``cells`` by looking up field names in ``header``. Missing or empty fields are null."""
    positional_fields = {
        column: (csv_text.header_index("header", name), dtype)
        for column, (name, dtype) in fields.items()
    }
    return with_fields_by_position(lines, positional_fields)


def with_fields_by_position(lines: DataFrame, fields: Fields) -> DataFrame:
    """Add typed columns like ``with_fields``, locating each field by a position expression instead of by name.

    Fields of the same type are cast in a single loop. One expression per field would generate a method too large for
    the JVM to JIT-compile, making each line several times more expensive.
    """
    if not fields:
        return lines
    array_types = {f"{dtype.lower()}_cells": dtype for _, dtype in fields.values()}
    array_columns = {
        name: [column for column in fields if fields[column][1] == dtype]
        for name, dtype in array_types.items()
    }

    def extract_expr(name: str) -> str:
        return f"array({', '.join(f'get(cells, {fields[column][0]})' for column in array_columns[name])}) AS {name}"

    def cast_expr(name: str) -> str:
        unquoted = f"transform({name}, cell -> {csv_text.unquote_field('cell')})"
        return f"transform({unquoted}, text -> IF(text != '', {_CONVERSIONS[array_types[name]]('text')}, NULL)) AS {name}"

    passthrough = f"* EXCEPT ({', '.join(array_types)})"
    extracted = evaluated_once(
        lines.selectExpr("*", *map(extract_expr, array_types)), *array_types
    )
    typed = evaluated_once(
        extracted.selectExpr(passthrough, *map(cast_expr, array_types)), *array_types
    )
    column_exprs = {
        column: f"{name}[{i}] AS {column}"
        for name in array_types
        for i, column in enumerate(array_columns[name])
    }
    return typed.selectExpr(passthrough, *map(column_exprs.get, fields))


class CsvWithHeader:
    """Header-aware reader for CSV files, backed by an ``inventory`` that is built on construction if not provided.

    ``file_columns`` are computed once per file from ``file_uri`` and joined to its lines. ``file_filter`` filters files
    on those columns and on ``header``, the array of field names, and may add columns.
    """

    def __init__(
        self,
        files: FileSet,
        file_columns: Sequence[str],
        file_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        inventory: CsvInventory | None = None,
    ) -> None:
        self._files = files
        self._inventory = inventory or take_inventory(files)
        selected = file_filter(self._inventory.files.selectExpr("*", *file_columns))
        # Stop Catalyst from pushing file path predicates across the join, where they would be evaluated for every line.
        self._lookup = LookupTable(
            evaluated_once(selected, "file_uri").select(*selected.columns), ["file_uri"]
        )

    @property
    def file_count(self) -> int:
        """The number of selected, non-blank files."""
        return self._lookup.row_count

    @property
    def headers(self) -> DataFrame:
        """One row per selected, non-blank file: ``file_uri``, ``preamble``, ``header`` and the file columns."""
        return self._lookup.table.drop(*_METADATA_COLUMNS)

    def read(
        self,
        fields: Fields,
        extra_field_lookup: LookupTable | None = None,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read well-formed data lines with the file columns, ``fields``, and any columns added by ``transform``.

        ``transform`` runs before ``cells`` is dropped. If the lookup from ``build_extra_field_lookup`` is non-empty,
        the extra fields are returned as strings in the ``further`` map.
        """
        lines = transform(with_fields(self.lines(), fields))
        if extra_field_lookup and extra_field_lookup.row_count:
            lines = extra_field_lookup.join(lines, "left").selectExpr(
                "* EXCEPT (further_at)", EXTRA_FIELDS_EXPR
            )
        return lines.drop("file_uri", "preamble", "header", "record", "cells")

    def lines(self) -> DataFrame:
        """Return well-formed data lines as ``record`` and still-quoted ``cells``, joined with their file metadata."""
        assembled = self._inventory.records.filter(
            "fault IS NULL" if self._assembled_count else "false"
        )
        records = [assembled.select("file_uri", "of_version", "record")]
        if self._assembled_count < self.file_count:
            records.append(
                read_lines_after_header(
                    self._files.narrowed(self._lookup.table.filter("NOT is_assembled"))
                )
            )
        current = self._lookup.join(union_by_name(records)).filter(
            "of_version <=> IF(is_assembled, version, NULL)"
        )
        tokenized = current.drop(*_METADATA_COLUMNS).selectExpr(
            "*", f"{csv_text.split_fields('record')} AS cells"
        )
        return evaluated_once(tokenized, "cells").filter("size(cells) <= size(header)")

    def numbered(self) -> DataFrame:
        """Return the inventory's records for these files, with ``line_no``, any ``fault``, and file metadata."""
        return (
            self._lookup.join(self._inventory.records)
            .filter("of_version = version")
            .drop(*_METADATA_COLUMNS)
        )

    def pieces(self) -> DataFrame:
        """Split assembled files into chunks with file metadata, ``piece_no``, ``body`` lines and ``lines_before``.

        Every file has a chunk 0. In files with a preamble, a line's position determines its timestamp, so malformed
        lines are replaced with empty placeholders. In other files they are dropped.
        """
        usable_records = self.numbered().filter("fault IS NULL OR size(preamble) > 0")
        entry_expr = (
            "struct(line_no, IF(fault IS NULL, record, '\"\"') AS line) AS entry"
        )
        entries = usable_records.selectExpr(
            "file_uri", f"line_no div {LINES_PER_CHUNK} AS block", entry_expr
        )
        entries = union_by_name(
            [entries, self.headers.selectExpr("file_uri", "0L AS block")]
        )
        offset_expr = (
            f"coalesce(sum(n) {over_preceding_blocks(['file_uri'])}, 0) AS lines_before"
        )
        chunks = (
            entries.groupBy("block", "file_uri")
            .agg(*exprs("sort_array(collect_list(entry)).line AS body"))
            .join(
                summarize_blocks(
                    entries, ["file_uri"], ["count(entry) AS n"], [offset_expr]
                ),
                ["block", "file_uri"],
            )
        )
        return (
            self._lookup.join(chunks)
            .withColumnRenamed("block", "piece_no")
            .drop("file_uri", *_METADATA_COLUMNS)
        )

    @cached_property
    def _assembled_count(self) -> int:
        return self.file_count and self._lookup.table.filter("is_assembled").count()
