"""Order-dependent operations on time series that are too large for one task.

A window partitioned by subject or file would send the entire key to one task. These operators split each series into
blocks (one hour by default) and process the blocks in parallel. Information crosses block boundaries in
one of two ways:

* *overlap*: rows near a block boundary are replicated to the neighbouring block;
* *summary*: one or two rows per block are combined in a window over the key. Timestamps end in 2099, so a key has
  at most 1.2 million hourly blocks regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from somnigrid.functions.clocks import HOUR
from somnigrid.functions.expressions import exprs
from somnigrid.session import get_core_count, get_task_count
from somnigrid.storage import checkpoint_to_shared_storage

BLOCK_DURATION = HOUR
BLOCK_ID_EXPR = f"t div {BLOCK_DURATION}"

# An hour at 64 Hz has 230,400 rows.
SKEWED_BLOCK_ROWS = 1_000_000

SORTED_ROWS_PER_TASK = 500_000


def block_window_spec(keys: Sequence[str], order: str = "t") -> str:
    """Return a window specification partitioned by block and ``keys`` and ordered by ``order``."""
    return f"PARTITION BY block, {', '.join(keys)} ORDER BY {order}"


def between(keys: Sequence[str], start: int, end: int) -> str:
    """Return an ``OVER`` clause for the key's rows ``start`` to ``end`` microseconds after this row, inclusive."""
    return f"OVER ({block_window_spec(keys)} RANGE BETWEEN {start} FOLLOWING AND {end} FOLLOWING)"


def lag_expr(value: str, keys: Sequence[str]) -> str:
    """Return a per-key ``lag`` expression for ``value``, limited to the current block and its overlap."""
    return f"lag({value}) OVER ({block_window_spec(keys)})"


def over_all_blocks(keys: Sequence[str]) -> str:
    """Return an ``OVER`` clause spanning all of a key's block summaries."""
    return f"OVER (PARTITION BY {', '.join(keys)})"


def over_preceding_blocks(keys: Sequence[str]) -> str:
    """Return an ``OVER`` clause spanning a key's block summaries before the current block."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def repartition_by_block(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by block and key, using the approximate ``row_count`` to keep each task's sort small.

    Spark sizes partitions by compressed bytes, but sorting a time series takes many times that much memory.
    Repartitioning is skipped if the row count per core is already small.
    """
    spark = rows.sparkSession
    num_partitions = -(-row_count // SORTED_ROWS_PER_TASK)
    return (
        rows.repartition(max(num_partitions, get_task_count(spark)), "block", *keys)
        if num_partitions > get_core_count(spark)
        else rows
    )


def with_block_overlap(
    rows: DataFrame, before: int = 0, after: int = 0, width: int = BLOCK_DURATION
) -> DataFrame:
    """Add ``block``, replicating into each block the rows within ``before`` of its start or ``after`` of its end."""
    return rows.selectExpr(
        "*",
        f"explode(sequence((t - {after}) div {width}, (t + {before}) div {width})) AS block",
    )


def with_bounded_window_columns(
    rows: DataFrame, columns: Sequence[str], before: int = 0, after: int = 0
) -> DataFrame:
    """Add window ``columns`` in one shuffle. Their time lookback is limited to ``before``, lookahead to ``after``."""
    return (
        with_block_overlap(rows, before, after)
        .selectExpr("*", *columns)
        .filter(f"block = {BLOCK_ID_EXPR}")
        .drop("block")
    )


def summarize_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[str],
    window_exprs: Sequence[str],
) -> DataFrame:
    """Aggregate to one row per key and ``block`` with ``agg_exprs``, then evaluate ``window_exprs`` on the result."""
    return (
        rows.groupBy("block", *keys)
        .agg(*exprs(*agg_exprs))
        .selectExpr("block", *keys, *window_exprs)
    )


def with_block_summary(
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[str],
    window_exprs: Sequence[str],
) -> DataFrame:
    """Join each row to its ``summarize_blocks`` result. Including the block in the join key avoids hot keys."""
    return rows.join(
        summarize_blocks(rows, keys, agg_exprs, window_exprs), ["block", *keys], "left"
    )


def with_duplicate_counts(rows: DataFrame, is_skewed: bool) -> DataFrame:
    """Add ``copies``. If ``is_skewed``, collapse and count duplicate rows, such as those from a stuck clock."""
    if is_skewed:
        return rows.groupBy(*rows.columns).agg(*exprs("count(*) AS copies"))
    return rows.selectExpr("*", "1L AS copies")


def with_summary_and_duplicate_counts(
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[str],
    window_exprs: Sequence[str],
    crowded_above: int = SKEWED_BLOCK_ROWS,
) -> DataFrame:
    """Like ``with_block_summary``, for raw rows that will be sorted per block. Each row represents ``copies`` rows.

    A block's duration bounds its size only while the clock advances. If any block exceeds ``crowded_above`` rows,
    duplicates are collapsed and counted before the shuffle.
    """
    summary_df = checkpoint_to_shared_storage(
        summarize_blocks(
            rows,
            keys,
            [*agg_exprs, "count(*) AS block_rows"],
            [*window_exprs, "block_rows"],
        )
    )
    row_count, max_block_rows = summary_df.selectExpr(
        "coalesce(sum(block_rows), 0)", "coalesce(max(block_rows), 0)"
    ).first()
    counted_df = repartition_by_block(
        with_duplicate_counts(rows, max_block_rows > crowded_above), keys, row_count
    )
    return counted_df.join(summary_df.drop("block_rows"), ["block", *keys], "left")


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: str, block: str = BLOCK_ID_EXPR
) -> DataFrame:
    """Add ``block``, ``row_no`` (zero-based within the key, by ``order``) and ``key_rows`` (the key's row count).

    ``block`` must be non-decreasing in ``order``. Row numbers are offset by the row count of the preceding blocks.
    """
    counted_df = with_block_summary(
        rows.selectExpr("*", f"{block} AS block"),
        keys,
        ["count(*) AS n"],
        [
            f"sum(n) {over_preceding_blocks(keys)} AS rows_before",
            f"sum(n) {over_all_blocks(keys)} AS key_rows",
        ],
    )
    row_number_expr = f"coalesce(rows_before, 0) + row_number() OVER ({block_window_spec(keys, order)}) - 1"
    return counted_df.selectExpr(
        "* EXCEPT (rows_before)", f"{row_number_expr} AS row_no"
    )


def with_lag(
    rows: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Add ``value`` from the key's previous row as ``output_col``, across any time gap. ``t`` must be unique per key.

    Only each block's first and last rows go to the key's shared window partition; the rest stay partitioned by block.
    """
    is_block_start = f"{lag_expr('t', keys)} IS NULL"
    is_block_end = f"lead(t) OVER ({block_window_spec(keys)}) IS NULL"
    block_lag_df = rows.selectExpr("*", f"{BLOCK_ID_EXPR} AS block").selectExpr(
        "* EXCEPT (block)",
        f"{lag_expr(value, keys)} AS in_same_block",
        f"{is_block_start} AS opens_block",
        f"IF({is_block_start} OR {is_block_end}, NULL, block) AS lane",
    )
    cross_block_lag = (
        f"lag({value}) OVER (PARTITION BY lane, {', '.join(keys)} ORDER BY t)"
    )
    return block_lag_df.selectExpr(
        "* EXCEPT (in_same_block, opens_block, lane)",
        f"IF(opens_block, {cross_block_lag}, in_same_block) AS {output_col}",
    )
