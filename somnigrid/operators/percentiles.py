"""Exact percentiles of groups that are too large for Spark's ``percentile``, which holds a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from somnigrid.functions.expressions import double, exprs
from somnigrid.operators.blocks import (
    over_all_blocks,
    over_preceding_blocks,
    block_window_spec,
    with_block_summary,
)
from somnigrid.storage import checkpoint_to_shared_storage


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_width: float
) -> DataFrame:
    """Return each group's distinct values with their ``copies``, zero-based ``first_rank`` and the group's ``total``.

    Duplicate values are counted before the shuffle and then ranked within bins of ``bin_width``, so only the bin
    counts are sent to a single task. Aggregate the result with ``ranked_percentile_expr``.
    """
    # Checkpoint because both bin counts and ranks read this table, and a recomputed mean may differ in its last bit.
    value_counts_df = checkpoint_to_shared_storage(
        df.groupBy(*keys, value_col).agg(*exprs("count(*) AS copies"))
    )
    binned_df = with_block_summary(
        value_counts_df.selectExpr(
            "*", f"floor({value_col} / {double(bin_width)}) AS block"
        ),
        keys,
        ["sum(copies) AS n"],
        [
            f"sum(n) {over_preceding_blocks(keys)} AS in_lower_bins",
            f"sum(n) {over_all_blocks(keys)} AS total",
        ],
    )
    running_count = f"sum(copies) OVER ({block_window_spec(keys, value_col)} ROWS UNBOUNDED PRECEDING)"
    return binned_df.selectExpr(
        *keys,
        value_col,
        "copies",
        "total",
        f"coalesce(in_lower_bins, 0) + {running_count} - copies AS first_rank",
    )


def ranked_percentile_expr(value_col: str, quantile: float) -> str:
    """Return an aggregate over ``rank_distinct_values`` that interpolates linearly at ``quantile * (total - 1)``."""
    target_rank = f"{double(quantile)} * (total - 1)"
    rank_distance = f"greatest(first_rank - {target_rank}, {target_rank} - (first_rank + copies - 1), 0D)"
    return f"sum({value_col} * greatest(1 - {rank_distance}, 0D))"


def ranked_mean_expr(value_col: str) -> str:
    """Return an aggregate over ``rank_distinct_values`` that computes the mean of the original rows."""
    return f"(sum({value_col} * copies) / sum(copies))"
