"""Helpers for grouping rows within a task's Arrow batches. As in Spark's grouping, null keys compare equal."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until each has at least ``min_rows`` rows. The last may have fewer, but none is empty."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def assign_group_ids(columns: Iterable[pa.Array], group_ids: np.ndarray) -> np.ndarray:
    """Subdivide ``group_ids`` by ``columns`` and return dense zero-based IDs, preserving the existing group order."""
    for column in columns:
        encoded = column.dictionary_encode("encode")
        group_ids = np.unique(
            group_ids * len(encoded.dictionary) + encoded.indices.to_numpy(),
            return_inverse=True,
        )[1]
    return group_ids


def is_group_start(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row and each row whose keys differ from the previous row's."""
    start_mask = np.arange(len(batch)) == 0
    for key in keys:
        previous = batch[key][:-1]
        current = batch[key][1:]
        is_equal = pc.equal(previous, current)
        if pa.types.is_floating(previous.type):
            is_equal = pc.or_(is_equal, pc.and_(previous.is_nan(), current.is_nan()))
        start_mask[1:] |= ~pc.coalesce(
            is_equal, pc.and_(previous.is_null(), current.is_null())
        ).to_numpy(zero_copy_only=False)
    return start_mask


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    compact: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group is split across batches.

    A group that spans many input batches is passed through ``compact`` each time its buffered size doubles.
    """
    buffer, compacted_bytes = None, 0
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if last_group_start := np.flatnonzero(is_group_start(buffer, keys))[-1]:
            yield buffer[:last_group_start]
            buffer = buffer[last_group_start:]
            compacted_bytes = 0
        elif compact and buffer.nbytes > 2 * compacted_bytes:
            buffer = compact(buffer)
            compacted_bytes = buffer.nbytes
    if buffer is not None:
        yield buffer
