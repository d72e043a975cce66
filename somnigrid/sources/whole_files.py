"""Explode tables that hold one whole CSV file or file chunk per row into one row per data line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from somnigrid.functions import csv_text
from somnigrid.functions.expressions import evaluated_once, exprs
from somnigrid.sources.extra_fields import EXTRA_FIELDS_EXPR
from somnigrid.sources.schemas import FILE_KEYS

CHUNK_COLUMNS = (*FILE_KEYS, "piece_no", "lines_before", "preamble", "header", "body")


def _is_chunked(files: DataFrame) -> bool:
    return "piece_no" in files.columns


def split_sections(files: DataFrame, preamble_lines: int = 0) -> DataFrame:
    """Return one row per chunk with its file's ``preamble`` lines and ``header`` names, and its own ``body`` lines.

    An unchunked file becomes chunk 0, with a data line offset (``lines_before``) of 0.
    """
    if _is_chunked(files):
        return files
    sections = files.selectExpr(
        *FILE_KEYS, f"{csv_text.lines('csv_text')} AS lines"
    ).selectExpr(
        *FILE_KEYS,
        "0L AS piece_no",
        "0L AS lines_before",
        f"slice(lines, 1, {preamble_lines}) AS preamble",
        f"{csv_text.names(f'get(lines, {preamble_lines})')} AS header",
        f"slice(lines, {preamble_lines + 2}, size(lines)) AS body",
    )
    return evaluated_once(sections, "preamble", "header", "body")


def explode_data_lines(
    sections: DataFrame,
    fields: Mapping[str, str],
    extra_indices_expr: str | None = None,
) -> DataFrame:
    """Return one row per body line, with the ``line``, its 1-based ``line_no`` and a string column per field.

    ``fields`` maps output columns to CSV field names. If ``extra_indices_expr`` is given, the fields at those indices
    are returned in the ``further`` map. Field indices are resolved once per chunk, from its own header. All other
    columns of ``sections`` are passed through.
    """
    index_exprs = {
        f"{column}_at": csv_text.header_index("header", name)
        for column, name in fields.items()
    }
    field_exprs = [
        f"{csv_text.field('cells', index_column)} AS {column}"
        for index_column, column in zip(index_exprs, fields)
    ]
    if extra_indices_expr:
        index_exprs["further_at"] = extra_indices_expr
        field_exprs.append(EXTRA_FIELDS_EXPR)
    indexed = sections.selectExpr(
        "* EXCEPT (preamble, header)",
        *(f"{expr} AS {name}" for name, expr in index_exprs.items()),
    )
    line_no_expr = "lines_before + line_index + 1 AS line_no"
    return (
        evaluated_once(indexed, *index_exprs)
        .selectExpr("* EXCEPT (body)", "posexplode(body) AS (line_index, line)")
        .selectExpr(
            "* EXCEPT (line_index)",
            line_no_expr,
            f"{csv_text.split_fields('line')} AS cells",
        )
        .selectExpr(f"* EXCEPT (cells, {', '.join(index_exprs)})", *field_exprs)
    )


def compute_fingerprints(files: DataFrame) -> DataFrame:
    """Compute each file's ``fingerprint``: the SHA-256 of its text, or of its ordered chunk digests."""
    if not _is_chunked(files):
        return files.selectExpr(*FILE_KEYS, "sha2(csv_text, 256) AS fingerprint")
    digests = "sort_array(collect_list(struct(piece_no, sha2(to_json(struct(preamble, header, body)), 256))))"
    return files.groupBy(*FILE_KEYS).agg(
        *exprs(f"sha2(to_json({digests}), 256) AS fingerprint")
    )


def reassemble_files(df: DataFrame) -> DataFrame:
    """Reassemble chunked files into one ``csv_text`` per file, the format that streaming jobs receive."""
    if not _is_chunked(df):
        return df
    header = (
        f"array_join(transform(header, name -> {csv_text.quote_field('name')}), ',')"
    )
    lines = f"concat(preamble, array({header}), flatten(sort_array(collect_list(struct(piece_no, body))).body))"
    reassembled = df.groupBy(*FILE_KEYS, "preamble", "header").agg(
        *exprs(rf"array_join({lines}, '\n') AS csv_text")
    )
    return reassembled.drop("preamble", "header")
