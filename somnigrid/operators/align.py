"""Channel alignment on exact timestamps, equivalent to a multi-way full outer join in a single shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from somnigrid.functions.expressions import exprs, string_literal
from somnigrid.operators.blocks import with_row_number
from somnigrid.operators.flat_arrow import map_in_arrow
from somnigrid.operators.lookup import LookupTable
from somnigrid.operators.row_groups import (
    coalesce_batches,
    is_group_start,
    rebatch_by_group,
)
from somnigrid.session import get_task_count
from somnigrid.storage import checkpoint_to_shared_storage

_COMBINATIONS_PER_TASK = 100_000
_ROWS_PER_BATCH = 50_000

# Maps each channel name to its (output column, input value column).
Channels = Mapping[str, tuple[str, str]]


def _get_value_columns(channels: Channels) -> list[str]:
    return list(dict.fromkeys(value_col for _, value_col in channels.values()))


def _align_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], channels: Channels
) -> Iterator[pa.RecordBatch]:
    """Yield each key's Cartesian product of channel rows, selected by the combination index's mixed-radix digits."""
    for batch in rebatch_by_group(coalesce_batches(batches, _ROWS_PER_BATCH), keys):
        start_mask = is_group_start(batch, keys)
        group_ids, group_starts = np.cumsum(start_mask) - 1, np.flatnonzero(start_mask)
        channel_ids = (
            pc.index_in(batch["channel"], pa.array(list(channels)))
            .fill_null(-1)
            .to_numpy()
        )
        channel_rows = [
            np.flatnonzero(channel_ids == channel_id)
            for channel_id in range(len(channels))
        ]
        counts = np.array(
            [
                np.bincount(group_ids[row_indices], minlength=len(group_starts))
                for row_indices in channel_rows
            ]
        )
        offsets = counts.cumsum(axis=1) - counts
        radices = np.maximum(counts, 1)
        if radices.prod(axis=0, dtype=float).sum() >= 2**62:
            raise OverflowError(
                "the rows of equal stamps have too many combinations to be counted"
            )
        output_counts = radices.prod(axis=0)
        output_ends = output_counts.cumsum()
        for batch_start in range(0, output_ends[-1], _ROWS_PER_BATCH):
            combination_indices = np.arange(
                batch_start, min(batch_start + _ROWS_PER_BATCH, output_ends[-1])
            )
            output_groups = output_ends.searchsorted(combination_indices, "right")
            combination_indices -= (
                output_ends[output_groups] - output_counts[output_groups]
            )
            aligned = {
                key: batch[key].take(group_starts[output_groups]) for key in keys
            }
            for channel_id, (output_col, value_col) in enumerate(channels.values()):
                present = np.flatnonzero(counts[channel_id, output_groups])
                take_indices = np.full(len(output_groups), -1)
                combination_indices[present], digits = np.divmod(
                    combination_indices[present],
                    counts[channel_id, output_groups[present]],
                )
                take_indices[present] = channel_rows[channel_id][
                    offsets[channel_id, output_groups[present]] + digits
                ]
                aligned[output_col] = batch[value_col].take(
                    pa.array(take_indices, mask=take_indices < 0)
                )
            yield pa.record_batch(aligned)


def align_channels(
    rows: DataFrame,
    keys: Sequence[str],
    channels: Channels,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Full outer join the channels on ``keys``, returning every combination of one row per ``channel`` present.

    All rows for a key go to one task, so use this only when each key is known to have few rows. Chained joins would
    shuffle once per channel. This shuffles once, by ``keys`` or by ``spread_by`` expressions derived from them.
    """
    column_pairs = [*((key, key) for key in keys), *channels.values()]
    schema = StructType(
        [
            StructField(output_col, rows.schema[input_col].dataType)
            for output_col, input_col in column_pairs
        ]
    )
    sorted_df = (
        rows.select(*keys, "channel", *_get_value_columns(channels))
        .repartition(get_task_count(rows.sparkSession), *exprs(*(spread_by or keys)))
        .sortWithinPartitions(*keys)
    )
    return map_in_arrow(
        sorted_df,
        partial(_align_batches, keys=list(keys), channels=dict(channels)),
        schema,
    )


def align_crowded_channels(
    rows: DataFrame, keys: Sequence[str], channels: Channels
) -> DataFrame:
    """Compute ``align_channels`` for skewed keys, such as those from a stuck clock, at the cost of many shuffles.

    Rows are numbered per key and channel, and each key's combinations are enumerated across as many tasks as needed.
    Each combination index is decoded into row numbers as a mixed-radix number, with the channel row counts as radices.
    """
    rows = checkpoint_to_shared_storage(
        rows.selectExpr("*", "spark_partition_id() AS origin")
    )
    numbered_df = with_row_number(
        rows,
        [*keys, "channel"],
        ", ".join(_get_value_columns(channels)),
        block="origin",
    )
    join_keys = [*keys, "channel", "row_no"]

    radix_exprs = [
        f"greatest(counts[{channel_id}], 1)" for channel_id in range(len(channels))
    ]
    start_expr = f"part * {_COMBINATIONS_PER_TASK}"
    combinations_df = (
        rows.groupBy(*keys)
        .agg(
            *exprs(
                f"array({', '.join(f'count_if(channel = {string_literal(name)})' for name in channels)}) AS counts"
            )
        )
        .selectExpr("*", f"{' * '.join(radix_exprs)} AS total")
        .selectExpr(
            "*",
            f"explode(sequence(0, (total - 1) div {_COMBINATIONS_PER_TASK})) AS part",
        )
        .repartition(get_task_count(rows.sparkSession), *keys, "part")
        .selectExpr(
            "*",
            f"explode(sequence({start_expr}, least({start_expr} + {_COMBINATIONS_PER_TASK}, total) - 1)) AS number",
        )
    )
    stack_args = ", ".join(
        f"{string_literal(name)}, try_mod(number div ({' * '.join(['1', *radix_exprs[:channel_id]])}), counts[{channel_id}])"
        for channel_id, name in enumerate(channels)
    )
    row_numbers_df = combinations_df.selectExpr(
        *keys, "number", f"stack({len(channels)}, {stack_args}) AS (channel, row_no)"
    )
    joined_df = LookupTable(
        numbered_df.select(*join_keys, *_get_value_columns(channels)), join_keys
    ).join(row_numbers_df.filter("row_no IS NOT NULL"))
    pivot_exprs = (
        f"max(IF(channel = {string_literal(name)}, {value_col}, NULL)) AS {output_col}"
        for name, (output_col, value_col) in channels.items()
    )
    return joined_df.groupBy("number", *keys).agg(*exprs(*pivot_exprs)).drop("number")
