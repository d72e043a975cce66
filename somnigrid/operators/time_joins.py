"""Temporal joins (as-of, band and interval overlap) that avoid a per-key cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from somnigrid.functions.clocks import SECOND
from somnigrid.functions.expressions import exprs, identifier
from somnigrid.operators.blocks import (
    between,
    block_window_spec,
    with_block_overlap,
    with_bounded_window_columns,
)

# Cell widths grow 16x per level to cover spans of any length within the supported 130-year time range.
_CELL_RATIO = 16
_CELL_WIDTHS = [SECOND * _CELL_RATIO**level for level in range(8)]
_OVERLAP_SALT_BUCKETS = 8

_BUCKETS_PER_GROUP = 60


def with_nearest_match(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    value: str,
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add ``match``, a struct of ``t`` and ``value`` from the key's nearest ``right_df`` row in range, or null.

    The match may be up to ``before`` microseconds earlier or ``after`` later; with ``after=0`` this is an as-of join.
    Ties resolve to the earlier row. ``right_df`` must be unique per key and time. The inputs are unioned and matched
    over a single window, so there is no join fan-out.
    """
    unioned_df = left_df.unionByName(
        right_df.selectExpr(*keys, "t", f"struct(t, {value}) AS offer"),
        allowMissingColumns=True,
    )
    earlier_expr = f"last(offer, true) OVER ({block_window_spec(keys)} RANGE UNBOUNDED PRECEDING) AS earlier"
    later_expr = f"first(offer, true) {between(keys, 0, after)} AS later"
    prefer_earlier = (
        f"t - earlier.t <= {before} AND (later IS NULL OR t - earlier.t <= later.t - t)"
    )
    return (
        with_bounded_window_columns(
            unioned_df, [earlier_expr, later_expr], before, after
        )
        .filter("offer IS NULL")
        .selectExpr(
            "* EXCEPT (offer, earlier, later)",
            f"IF({prefer_earlier}, earlier, later) AS match",
        )
    )


def _join_by_bucket_group(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    width: int,
) -> DataFrame:
    """Join each left row to right rows within ``tolerance`` of its bucket, shuffling each bucket group as one map."""
    group_width = width * _BUCKETS_PER_GROUP
    group_keys = ["stretch", *keys]
    fields = [
        "t AS other_t",
        *(identifier(name) for name in right_df.columns if name not in ("t", *keys)),
    ]
    bucket_groups_df = with_block_overlap(
        right_df, tolerance, tolerance, group_width
    ).withColumnRenamed("block", "stretch")
    candidates_df = (
        with_block_overlap(
            bucket_groups_df.repartition(*group_keys), tolerance, tolerance, width
        )
        .filter(f"block div {_BUCKETS_PER_GROUP} = stretch")
        .groupBy(*group_keys, "block")
        .agg(*exprs(f"collect_list(struct({', '.join(fields)})) AS entries"))
        .groupBy(*group_keys)
        .agg(*exprs("map_from_entries(collect_list(struct(block, entries))) AS near"))
    )
    joined_df = left_df.selectExpr("*", f"t div {group_width} AS stretch").join(
        candidates_df.hint("merge"), group_keys
    )
    return joined_df.selectExpr(
        "* EXCEPT (stretch, near)", f"inline(try_element_at(near, t div {width}))"
    )


def band_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    others_per_second: bool = False,
) -> DataFrame:
    """Join rows with the same key that are at most ``tolerance`` microseconds apart; the right time is ``other_t``.

    This is an equi-join on key and time bucket. Set ``others_per_second`` when ``right_df`` has at most one row per
    key and second, so a whole bucket group is small enough to collect into a map. Its pairs are then produced in one
    task, which lets per-key totals be partially aggregated before the shuffle.
    """
    width = 2 * tolerance
    if others_per_second:
        pairs_df = _join_by_bucket_group(left_df, right_df, keys, tolerance, width)
    else:
        candidates_df = with_block_overlap(
            right_df, tolerance, tolerance, width
        ).withColumnRenamed("t", "other_t")
        pairs_df = (
            left_df.selectExpr("*", f"t div {width} AS block")
            .join(candidates_df.hint("merge"), ["block", *keys])
            .drop("block")
        )
    return pairs_df.filter(f"abs(t - other_t) <= {tolerance}")


def find_overlapping_spans(
    spans_df: DataFrame, keys: Sequence[str], name_col: str
) -> DataFrame:
    """Find pairs of overlapping spans (``first_t`` to ``last_t``, inclusive) with the same key.

    Returns the keys, the lesser and greater ``name_col`` as ``first_name`` and ``second_name``, and the overlap's
    ``first_t`` and ``last_t``. When two spans overlap, one starts inside the other. Each span is indexed in at
    most 17 cells of a width chosen for its length, and each start probes one cell per width. A span is therefore
    compared only with starts inside or near it, and its cost is bounded regardless of its length. Salting spreads
    large groups of identical spans across tasks.
    """
    width_cases = " ".join(
        f"WHEN last_t - first_t < {width * _CELL_RATIO}L THEN {width}L"
        for width in _CELL_WIDTHS
    )
    indexed_df = spans_df.selectExpr(
        *keys,
        f"struct(first_t, {name_col} AS name, last_t) AS outer_span",
        f"CASE {width_cases} END AS width",
        f"pmod(hash({name_col}), {_OVERLAP_SALT_BUCKETS}) AS salt",
    ).selectExpr(
        "*",
        "explode(sequence(outer_span.first_t div width, outer_span.last_t div width)) AS cell",
    )
    probe_df = spans_df.selectExpr(
        *keys,
        f"struct(first_t, {name_col} AS name, last_t) AS inner_span",
        f"explode(array({', '.join(f'{width}L' for width in _CELL_WIDTHS)})) AS width",
    ).selectExpr(
        "*",
        "inner_span.first_t div width AS cell",
        f"explode(sequence(0, {_OVERLAP_SALT_BUCKETS - 1})) AS salt",
    )
    return (
        probe_df.join(indexed_df.hint("merge"), ["cell", "width", "salt", *keys])
        .filter("outer_span < inner_span AND inner_span.first_t <= outer_span.last_t")
        .selectExpr(
            *keys,
            "least(outer_span.name, inner_span.name) AS first_name",
            "greatest(outer_span.name, inner_span.name) AS second_name",
            "inner_span.first_t AS first_t",
            "least(outer_span.last_t, inner_span.last_t) AS last_t",
        )
    )
