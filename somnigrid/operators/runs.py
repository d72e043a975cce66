"""Sessionization of consecutive rows into runs (sessions, bouts, episodes), computed per block and then merged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from somnigrid.functions.expressions import exprs
from somnigrid.operators.blocks import (
    BLOCK_ID_EXPR,
    summarize_blocks,
    over_preceding_blocks,
    block_window_spec,
    lag_expr,
    repartition_by_block,
    with_block_overlap,
)


def _is_run_start_expr(
    keys: Sequence[str], max_gap: int, continues: str = "true"
) -> str:
    return (
        f"NOT coalesce(t - {lag_expr('t', keys)} <= {max_gap} AND ({continues}), false)"
    )


def summarize_runs(
    df: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregations: Mapping[str, tuple[str, str]],
    continues: str = "true",
    keep: str = "true",
    row_count: int = 0,
) -> DataFrame:
    """Return one row per run with the ``keys``, ``first_t``, ``last_t`` and the ``aggregations``.

    A row extends the previous row's run if it follows within ``max_gap`` microseconds and ``continues`` is true.
    ``t`` must be unique per key. Each aggregation is ``name: (function, expression)``, where the function is ``sum``,
    ``min`` or ``max``. ``continues`` and the expressions may use block windows that look back up to ``max_gap``.
    ``keep`` filters the completed runs. ``row_count`` is an estimate used to size tasks and does not affect results.

    Each block is pre-aggregated into partial runs. Only a block's first and last partial run can cross a block
    boundary, so only those go to the key's shared window partition (null ``lane``). Input rows are shuffled once.
    """
    aggregations = {"first_t": ("min", "t"), "last_t": ("max", "t"), **aggregations}
    flagged_df = (
        repartition_by_block(with_block_overlap(df, before=max_gap), keys, row_count)
        .selectExpr(
            *keys,
            "block",
            "t",
            f"{_is_run_start_expr(keys, max_gap, continues)} AS starts_run",
            f"lead(t) OVER ({block_window_spec(keys)}) IS NULL AS ends_block",
            *(
                f"{value_expr} AS part_{name}"
                for name, (_, value_expr) in aggregations.items()
            ),
        )
        .filter(f"block = {BLOCK_ID_EXPR}")
        .selectExpr(
            "*",
            f"count_if(starts_run) OVER ({block_window_spec(keys)} ROWS UNBOUNDED PRECEDING) AS piece",
        )
    )
    partial_runs_df = flagged_df.groupBy("block", *keys, "piece").agg(
        *exprs(
            "IF(piece = 0 OR max(ends_block), NULL, block) AS lane",
            *(
                f"{agg_func}(part_{name}) AS {name}"
                for name, (agg_func, _) in aggregations.items()
            ),
        )
    )
    merge_window = f"PARTITION BY lane, {', '.join(keys)} ORDER BY first_t ROWS UNBOUNDED PRECEDING"
    return (
        partial_runs_df.filter(f"lane IS NULL OR ({keep})")
        .selectExpr("*", f"count_if(piece > 0) OVER ({merge_window}) AS run")
        .groupBy("lane", *keys, "run")
        .agg(
            *exprs(
                *(
                    f"{agg_func}({name}) AS {name}"
                    for name, (agg_func, _) in aggregations.items()
                )
            )
        )
        .drop("lane", "run")
        .filter(keep)
    )


def with_run_start(df: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add ``run_start``, the start time of each row's run. A gap longer than ``max_gap`` starts a new run.

    Runs that started in an earlier block are looked up in a block summary. Rows in one bucket of width ``max_gap``
    always share a run, so the summary needs only the first and last time of each bucket.
    """

    def mark_run_starts(times_df: DataFrame) -> DataFrame:
        start_expr = f"IF({_is_run_start_expr(keys, max_gap)}, t, NULL) AS opened"
        return (
            with_block_overlap(times_df, before=max_gap)
            .selectExpr("*", start_expr)
            .filter(f"block = {BLOCK_ID_EXPR}")
        )

    bucket_bounds_df = (
        df.selectExpr(*keys, "t", f"t div {max_gap} AS cell")
        .groupBy("cell", *keys)
        .agg(*exprs("array(min(t), max(t)) AS ends"))
        .selectExpr(*keys, "explode(ends) AS t")
    )
    prior_start_expr = f"max(opened) {over_preceding_blocks(keys)} AS opened_earlier"
    summary_df = summarize_blocks(
        mark_run_starts(bucket_bounds_df),
        keys,
        ["max(opened) AS opened"],
        [prior_start_expr],
    )
    local_start_expr = (
        f"max(opened) OVER ({block_window_spec(keys)} ROWS UNBOUNDED PRECEDING)"
    )
    return (
        mark_run_starts(df)
        .join(summary_df, ["block", *keys], "left")
        .selectExpr(
            "* EXCEPT (block, opened, opened_earlier)",
            f"coalesce({local_start_expr}, opened_earlier) AS run_start",
        )
    )
