"""Parse CSV files into records with line numbers, regardless of how Spark splits the files.

A quoted field can contain line breaks, so whether a line ends a record depends on all preceding lines. As in pandas, a
quote only opens at the start of a field. Each line therefore preserves the in-quotes state, toggles it, or resets it to
a fixed value, and the state after a line is the last reset value plus the parity of the toggles since. An entire split
behaves like a single line. One prefix sum within each split and another over per-split summaries thus give every line
its quote state and line number, and no task needs more than its own split.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from somnigrid.functions import csv_text, paths
from somnigrid.functions.expressions import exprs
from somnigrid.operators.blocks import (
    over_all_blocks,
    over_preceding_blocks,
    block_window_spec,
)
from somnigrid.operators.lookup import LookupTable
from somnigrid.sources.folders import batched_listing
from somnigrid.sources.schemas import empty_table
from somnigrid.storage import (
    checkpoint_to_shared_storage,
    count_glob_matches,
    escape_glob,
)

# A quote that stays open for more lines than this is treated as malformed, like one that is never closed.
MAX_RECORD_LINES = 10_000

# Each glob pattern costs a JVM call, so names are batched. Only plain names qualify: Hadoop drops escapes in braces.
_NAMES_PER_PATTERN = 200
_PLAIN_NAME_PATTERN = re.compile(r"[\w ./()-]+")

_FILE_KEYS = ["file_uri"]
_LINE_WINDOW_SPEC = block_window_spec(_FILE_KEYS, "place")
_SPLIT_WINDOW_SPEC = "PARTITION BY file_uri ORDER BY block"


@dataclass(frozen=True)
class FileSet:
    """The files at or under ``paths`` whose names match ``file_name``. Both are glob patterns.

    ``root`` and ``names`` are only set by ``named``. ``sizes`` is a filter on file size in bytes, such as ``> 9``.
    """

    spark: SparkSession
    paths: Sequence[str]
    file_name: str = "*"
    root: str | None = None
    names: Sequence[str] = ()
    sizes: str | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, parent_glob: str, directory: str, file_name: str
    ) -> FileSet:
        """Select the matching files in a subdirectory of each parent. The set is empty if no parent has one."""
        pattern = f"{parent_glob}/{directory}"
        return cls(
            spark, [pattern] if count_glob_matches(spark, pattern) else [], file_name
        )

    @classmethod
    def named(cls, spark: SparkSession, root: str, names: Iterable[str]) -> FileSet:
        """Select an explicit list of files by their paths relative to ``root``."""
        names = sorted(names)
        return cls(
            spark,
            [f"{root}/{escape_glob(name)}" for name in names],
            root=root,
            names=names,
        )

    @property
    def patterns(self) -> list[str]:
        """The glob patterns passed to the reader, with plain names batched into brace groups."""
        if self.root is None:
            return list(self.paths)
        batches = batched(
            filter(_PLAIN_NAME_PATTERN.fullmatch, self.names), _NAMES_PER_PATTERN
        )
        batched_globs = [
            "{" + ",".join(batch) + "}" if len(batch) > 1 else batch[0]
            for batch in batches
        ]
        escaped_globs = [
            escape_glob(name)
            for name in self.names
            if not _PLAIN_NAME_PATTERN.fullmatch(name)
        ]
        return [f"{self.root}/{pattern}" for pattern in batched_globs + escaped_globs]

    def narrowed(self, selected_files: DataFrame) -> FileSet:
        """Prune a ``named`` set to the ``file_uri`` values in ``selected_files``, so scans skip the other files.

        Any other set is returned unchanged, since its number of file names is unbounded.
        """
        if self.root is None:
            return self
        suffixes = {
            suffix
            for (suffix,) in selected_files.selectExpr(
                paths.decode_uri("file_uri")
            ).collect()
        }
        selected_names = (
            name
            for name in self.names
            if "/".join(f"{self.root}/{name}".split("/")[-3:]) in suffixes
        )
        return self.named(self.spark, self.root, selected_names)

    def scan(self, file_format: str, **options: str | bool) -> DataFrame:
        """Read each ``line`` with its ``file_uri`` (last three path segments) and ``block`` (split offset)."""
        if not self.paths:
            return empty_table(self.spark, "file_uri STRING, block BIGINT, line STRING")
        reader = self.spark.read.options(pathGlobFilter=self.file_name, **options)
        with batched_listing(self.spark):
            lines = reader.load(self.patterns, file_format, "line STRING")
        if self.sizes:
            lines = lines.where(f"_metadata.file_size {self.sizes}")
        file_uri = "substring_index(_metadata.file_path, '/', -3) AS file_uri"
        return lines.selectExpr(file_uri, "_metadata.file_block_start AS block", "line")


def is_blank(line: str) -> str:
    """Build a SQL predicate for a line that contains only whitespace and control characters."""
    return rf"(NOT {line} RLIKE r'[^\x00-\x20]')"


def strip_line_ending(line: str) -> str:
    """Build a SQL expression that strips trailing CR and LF characters."""
    return rf"trim(TRAILING '\r\n' FROM {line})"


def read_lines_after_header(files: FileSet) -> DataFrame:
    """Read ``file_uri`` and ``record`` for every non-blank line after the header, without a shuffle.

    Spark's CSV reader is used only to skip the header and blank lines. With Unicode noncharacters as the separator and
    quote, it leaves the other lines unsplit, so its column limit does not apply.
    """
    return files.scan(
        "csv", header=True, sep=chr(0xFFFF), quote=chr(0xFFFE)
    ).selectExpr("file_uri", "line AS record")


def read_physical_lines(
    files: FileSet, file_filter: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Read every ``line`` with its LF, CRLF or CR terminator, and a ``place`` ID that increases within its split.

    ``opens`` and ``stays`` are 1 if the line ends inside quotes when it starts outside or inside them, respectively.
    Invalid UTF-8 is replaced with U+FFFD. ``file_filter`` may filter on ``file_uri``.
    """
    terminated = r"concat(make_valid_utf8(line), '\n')"
    split_on_cr = rf"IF(line LIKE '%\r_%', split({terminated}, r'(?<=\r)(?!\n)'), array({terminated}))"
    return (
        file_filter(files.scan("text", lineSep="\n"))
        .selectExpr(
            "file_uri",
            "block",
            rf"explode(IF(contains(line, '\r'), {split_on_cr}, array({terminated}))) AS line",
        )
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS place",
            f"int({csv_text.ends_in_quotes('line', begins_in_quotes=False)}) AS opens",
            f"int({csv_text.ends_in_quotes('line', begins_in_quotes=True)}) AS stays",
        )
    )


def _with_quote_parity(df: DataFrame, window_spec: str) -> DataFrame:
    """Add ``flips`` (running toggle count) and ``settled`` (last reset state plus prior toggles) to lines or splits."""
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    with_flips = df.selectExpr(
        "*",
        f"sum(int(opens > stays)) {running_window} AS flips",
        f"count(*) {running_window} AS step_no",
    )
    return with_flips.selectExpr(
        "*",
        f"last(IF(opens = stays, opens + flips, NULL), true) {running_window} AS settled",
    )


def _quote_state_after(initial_state: str | int) -> str:
    return f"int((coalesce(settled, {initial_state}) + flips) % 2)"


def _compute_split_contexts(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``entry``), line offset, and nearest record ends outside the split."""

    def record_end_exprs(agg_func: str) -> str:
        return ", ".join(
            f"{agg_func}(IF({_quote_state_after(state)} = 0, step_no, NULL))"
            for state in (0, 1)
        )

    splits = lines.groupBy("block", "file_uri").agg(
        *exprs(
            "count(*) AS n",
            f"max_by({_quote_state_after(0)}, step_no) AS opens",
            f"max_by({_quote_state_after(1)}, step_no) AS stays",
            f"array({record_end_exprs('min')}) AS first_ends",
            f"array({record_end_exprs('max')}) AS last_ends",
        )
    )
    split_states = _with_quote_parity(splits, _SPLIT_WINDOW_SPEC).selectExpr(
        "*",
        f"lag({_quote_state_after(0)}, 1, 0) OVER ({_SPLIT_WINDOW_SPEC}) AS entry",
        f"coalesce(sum(n) {over_preceding_blocks(_FILE_KEYS)}, 0) AS lines_before",
        f"sum(n) {over_all_blocks(_FILE_KEYS)} AS line_count",
    )
    return split_states.selectExpr(
        *("block", "file_uri", "entry", "lines_before", "line_count"),
        f"max(lines_before + last_ends[entry]) {over_preceding_blocks(_FILE_KEYS)} AS end_before",
        f"lead(lines_before + first_ends[entry]) IGNORE NULLS OVER ({_SPLIT_WINDOW_SPEC}) AS end_after",
    )


def number_single_line_records(lines: DataFrame) -> DataFrame:
    """Compute ``numbered_records`` when no line ends inside quotes, so that each line is one record.

    ``lines`` must be materialized output of ``read_physical_lines``. Line numbers are derived from the position within
    the split and the line counts of preceding splits, which avoids sorting the lines.
    """
    splits = lines.groupBy("block", "file_uri").agg(
        *exprs("count(*) AS n", "min(place) AS first_place")
    )
    offset_expr = f"coalesce(sum(n) {over_preceding_blocks(_FILE_KEYS)}, 0) + 1 - first_place AS shift"
    return (
        LookupTable(
            splits.selectExpr("block", "file_uri", offset_expr), ["block", "file_uri"]
        )
        .join(lines.where(f"NOT {is_blank('line')}"))
        .selectExpr(
            "place + shift AS line_no",
            "file_uri",
            f"{strip_line_ending('line')} AS record",
            "false AS is_unclosed",
        )
    )


def numbered_records(lines: DataFrame, most_lines: int = MAX_RECORD_LINES) -> DataFrame:
    """Assemble ``read_physical_lines`` output into non-blank ``record`` rows with a 1-based starting ``line_no``.

    If a quote is not closed within ``most_lines``, each line becomes its own record, and a line that opens a quote is
    flagged ``is_unclosed``. A file's last line may be truncated inside quotes and is accepted as is.
    """
    line_states = _with_quote_parity(
        checkpoint_to_shared_storage(lines), _LINE_WINDOW_SPEC
    )
    current_end = f"IF({_quote_state_after('entry')} = 0, line_no, NULL)"
    previous_end = f"max({current_end}) OVER ({_LINE_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    next_end = f"lead({current_end}) IGNORE NULLS OVER ({_LINE_WINDOW_SPEC})"
    record_expr = strip_line_ending(
        "array_join(sort_array(collect_list(struct(line_no, line))).line, '')"
    )
    return (
        line_states.join(_compute_split_contexts(line_states), ["block", "file_uri"])
        .selectExpr("*", "lines_before + step_no AS line_no")
        .selectExpr(
            "*",
            f"coalesce({previous_end}, end_before, 0) + 1 AS first_line",
            f"coalesce({current_end}, {next_end}, end_after) AS last_line",
        )
        .selectExpr(
            "*", f"coalesce(last_line - first_line < {most_lines}, false) AS is_closed"
        )
        .groupBy(*exprs("IF(is_closed, first_line, line_no) AS start", "file_uri"))
        .agg(
            *exprs(
                f"{record_expr} AS record",
                "any(NOT is_closed AND opens = 1 AND line_no < line_count) AS is_unclosed",
            )
        )
        .where(f"NOT {is_blank('record')}")
        .withColumnRenamed("start", "line_no")
    )
