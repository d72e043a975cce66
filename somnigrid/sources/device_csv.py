"""Read preprocessed device tables from CSV: an unnamed index column, a timestamp and any measures."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from somnigrid.functions import paths
from somnigrid.functions.clocks import (
    CompositeClock,
    DropObserver,
    timestamp,
    unwatched,
)
from somnigrid.functions.expressions import strings
from somnigrid.sources.csv_inventory import CsvInventory
from somnigrid.sources.csv_records import FileSet
from somnigrid.sources.extra_fields import EXTRA_FIELDS_COLUMN, build_extra_field_lookup
from somnigrid.sources.headed_csv import CsvWithHeader
from somnigrid.sources.schemas import (
    TIMESTAMP_HEADER,
    CSV_HEADERS,
    FILE_KEYS,
    STANDARD_MEASURES,
    empty_table,
)

_CLOCK = CompositeClock("substring_index(clock_text, '.', 1)", fields=("clock_text",))

# Match standard names case-insensitively, unless the header also contains the canonical spelling.
_CANONICAL_NAME_EXPR = (
    f"try_element_at(map({', '.join(map(strings, CSV_HEADERS.items()))}), lower(name))"
)
_NORMALIZED_HEADER_EXPR = f"transform(header, name -> IF(NOT array_contains(header, {_CANONICAL_NAME_EXPR}), {_CANONICAL_NAME_EXPR}, name))"


def read_external_lines(
    spark: SparkSession,
    root: str,
    subject_folders: str = paths.SUBJECT_FOLDERS,
    file_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    inventory: CsvInventory | None = None,
) -> DataFrame:
    """Read the preprocessed tables in a study's directory tree, taking the measures from their headers.

    Auxiliary files such as working copies are skipped, and ``file_filter`` may exclude more. The result has the file
    keys, the ``device`` from the path, ``clock_text``, the standard measures present, and extra fields in ``further``.
    """
    is_usable = f"NOT {paths.is_auxiliary('source_file')} AND array_contains(header, '{TIMESTAMP_HEADER}')"
    reader = CsvWithHeader(
        FileSet.at(spark, f"{root}/{subject_folders}", *paths.EXTERNAL_TABLES),
        [
            *paths.FILE_COLUMNS,
            f"{paths.extract_device_name('source_file')} AS device",
            "'' AS owner",
        ],
        lambda headers: file_filter(headers.filter(is_usable)).withColumn(
            "header", expr(_NORMALIZED_HEADER_EXPR)
        ),
        inventory,
    )
    if not reader.file_count:
        return empty_table(
            spark,
            "subject_id STRING, source_file STRING, device STRING, ts TIMESTAMP_NTZ",
        )
    measures_expr = f"explode(array_intersect(header, array({strings(map(CSV_HEADERS.get, STANDARD_MEASURES))})))"
    measures = sorted(
        name.lower()
        for (name,) in reader.headers.selectExpr(measures_expr).distinct().collect()
    )
    fields = {
        "clock_text": (TIMESTAMP_HEADER, "STRING"),
        **{name: (CSV_HEADERS[name], "DOUBLE") for name in measures},
    }
    lines = reader.read(
        fields,
        build_extra_field_lookup(
            reader.headers, [TIMESTAMP_HEADER, *CSV_HEADERS.values()]
        ),
    )
    extra_columns = (
        [EXTRA_FIELDS_COLUMN] if EXTRA_FIELDS_COLUMN in lines.columns else []
    )
    return lines.select(*FILE_KEYS, "device", "clock_text", *measures, *extra_columns)


def with_timestamps(
    lines: DataFrame, drop_observer: DropObserver = unwatched
) -> DataFrame:
    """Parse ``clock_text`` from ``read_external_lines`` into ``ts``, truncated to the second.

    Rows with invalid timestamps are dropped. A DataFrame that already has ``ts`` is returned unchanged.
    """
    if "ts" in lines.columns:
        return lines
    columns = (
        f"{timestamp()} AS ts" if name == "clock_text" else name
        for name in lines.columns
    )
    return _CLOCK.place(lines, drop_observer).selectExpr(*columns)


def read_external_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read all preprocessed tables in a study's directory tree, ready for fusion."""
    return with_timestamps(read_external_lines(spark, root))
