"""Bounded heaps that keep the top-k entries by score, breaking ties by the smaller id.

Merging two heaps gives the top-k of all entries offered to either. Heaps can therefore be built independently and
merged in any order and grouping, both within and across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from somnigrid.functions.expressions import exprs

HEAP_TYPE = "ARRAY<STRUCT<score: BIGINT, id: BIGINT>>"
FAN_IN = 256

_EMPTY_SCORE = np.iinfo(np.int64).min


def _ranks_higher(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | (scores == other_scores) & (ids < other_ids)


class Heaps:
    """A vectorised batch of ``count`` binary min-heaps of ``size`` entries. Each root is the lowest-ranked entry."""

    def __init__(self, count: int, size: int) -> None:
        self._size = size
        self._scores = np.full((count, size), _EMPTY_SCORE)
        self._ids = np.zeros((count, size), np.int64)

    @property
    def floors(self) -> np.ndarray:
        """The minimum score in each heap. Entries that score lower are rejected."""
        return self._scores[:, 0]

    def offer(
        self, heap_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Insert entries into the heaps at ``heap_indices``. Only the top ``size`` new entries per heap are tried."""
        order = np.lexsort((ids, ~scores, heap_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            heap_indices[order], heap_indices[order]
        )
        for rank in range(self._size):
            selected = order[ranks == rank]
            self._replace_roots(heap_indices[selected], scores[selected], ids[selected])

    def to_arrow(self) -> pa.ListArray:
        """Return each heap's entries as a column of ``HEAP_TYPE``."""
        occupied = self._scores != _EMPTY_SCORE
        entries = pa.StructArray.from_arrays(
            [self._scores[occupied], self._ids[occupied]], ["score", "id"]
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(occupied.sum(axis=1))).astype(np.int32), entries
        )

    def _entry(
        self, heap_indices: np.ndarray, positions: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._scores[heap_indices, positions], self._ids[heap_indices, positions]

    def _replace_roots(
        self, heap_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Replace each root with the new entry if that ranks higher, then sift down. Takes at most one entry per heap."""
        active, positions = _ranks_higher(
            scores, ids, *self._entry(heap_indices, 0)
        ), np.zeros(len(heap_indices), np.int64)
        while active.any():
            heap_indices, scores, ids, positions = (
                heap_indices[active],
                scores[active],
                ids[active],
                positions[active],
            )
            left, right = (
                np.minimum(2 * positions + offset, self._size - 1) for offset in (1, 2)
            )
            min_child = np.where(
                _ranks_higher(
                    *self._entry(heap_indices, left), *self._entry(heap_indices, right)
                ),
                right,
                left,
            )
            child_scores, child_ids = self._entry(heap_indices, min_child)
            active = (2 * positions + 1 < self._size) & _ranks_higher(
                scores, ids, child_scores, child_ids
            )
            self._scores[heap_indices, positions] = np.where(
                active, child_scores, scores
            )
            self._ids[heap_indices, positions] = np.where(active, child_ids, ids)
            positions = min_child


def merge_heaps(
    partial_heaps: DataFrame,
    keys: Sequence[str],
    size: int,
    part_count: int,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Tree-merge the per-``part`` heaps, at most ``fan_in`` at a time, into one ``heap`` per key, best entry first."""
    sorted_expr = "sort_array(transform(flatten(collect_list(heap)), entry -> struct(~entry.score AS key, entry.id)))"
    top_k_expr = f"transform(slice({sorted_expr}, 1, {size}), entry -> struct(~entry.key AS score, entry.id)) AS heap"
    merged = partial_heaps.groupBy(*keys, *exprs(f"part div {fan_in} AS part")).agg(
        *exprs(top_k_expr)
    )
    if part_count <= fan_in:
        return merged.drop("part")
    return merge_heaps(merged, keys, size, -(-part_count // fan_in), fan_in)
