"""Handle export fields that are not part of the known schema.

Extra fields are stored in a single map column, ``further``, keyed by their names in exported CSV files. This keeps plan
size independent of their number, keeps names case-sensitive, and stops one subject's fields from affecting another's
rows. Device tables store the original strings losslessly, and the grid stores the median of the numeric values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from somnigrid.functions import csv_text
from somnigrid.functions.expressions import exprs, string_literal, strings
from somnigrid.operators.lookup import LookupTable
from somnigrid.sources.schemas import TIMESTAMP_HEADER, CSV_HEADERS

EXTRA_FIELDS_COLUMN = "further"

# Select expression that builds the map from a line's ``cells`` and its file's name-to-position map, ``further_at``.
EXTRA_FIELDS_EXPR = f"transform_values(further_at, (name, place) -> {csv_text.field('cells', 'place')}) AS {EXTRA_FIELDS_COLUMN}"

_POSITION_EXPR = "int(array_position(header, name)) - 1"


def suffixed_positions_expr(known_fields: Iterable[str], suffix: str) -> str:
    """Build a SQL map from each extra field name in ``header``, with ``suffix`` appended, to its first position."""
    extra_names = f"array_except(header, array({strings(known_fields)}))"
    return f"map_from_entries(transform({extra_names}, name -> struct(concat(name, {string_literal(suffix)}), {_POSITION_EXPR})))"


def build_extra_field_lookup(
    headers: DataFrame, known_fields: Iterable[str]
) -> LookupTable:
    """Build a lookup of ``further_at`` for each file whose ``header`` has a named field not in ``known_fields``.

    A field keeps its name unless it collides with a standard header or with a field of an earlier ``owner`` for the
    same subject. It then gets the next free numeric suffix, as in ``lag_2``, because wristband channels are merged into
    the same rows and need distinct names.
    """
    is_standard = f"name IN ({strings([TIMESTAMP_HEADER, *CSV_HEADERS.values()])})"
    collision_rank = f"int({is_standard}) + dense_rank() OVER (PARTITION BY subject_id, name ORDER BY owner) AS claim"
    used_names = "collect_set(IF(name RLIKE '_[0-9]+$', name, NULL)) OVER (PARTITION BY subject_id) AS taken"
    candidate_names = "transform(sequence(2, claim + size(taken) + 1), number -> concat(name, '_', number))"
    unique_name = (
        f"IF(claim = 1, name, get(array_except({candidate_names}, taken), claim - 2))"
    )
    positions = (
        headers.selectExpr(
            "*",
            f"explode(array_except(header, array({strings(['', *known_fields])}))) AS name",
        )
        .selectExpr(
            "file_uri", "subject_id", "owner", "name", f"{_POSITION_EXPR} AS place"
        )
        .selectExpr("*", used_names)
        .selectExpr("*", collision_rank)
        .groupBy("subject_id", "file_uri")
        .agg(
            *exprs(
                f"map_from_entries(sort_array(collect_set(struct({unique_name}, place)))) AS further_at"
            )
        )
    )
    return LookupTable(positions.drop("subject_id"), ["file_uri"])
