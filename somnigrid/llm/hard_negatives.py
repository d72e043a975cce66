"""Hard negative mining: find rows with a different label that score highly for an anchor, but well below a positive.

Vectors are quantised, so scores are exact integers and results do not depend on summation order. Anchors and
candidates are hash-partitioned into blocks, and each task multiplies one block of each, tile by tile, using Strassen's
algorithm. The first pass builds a heap of positives per anchor. Each positive defines a score window, and the second
pass builds a heap of negatives per window. Tasks output only the heaps, never the full score matrices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import expr

from somnigrid.functions.expressions import exprs, identifier
from somnigrid.llm import strassen
from somnigrid.llm.batches import bounds
from somnigrid.llm.heaps import HEAP_TYPE, Heaps, merge_heaps
from somnigrid.llm.vectors import to_matrix, is_complete_expr
from somnigrid.session import get_core_count
from somnigrid.storage import checkpoint_to_shared_storage

# Total number of vector components per block (16 MB).
BLOCK_VALUES = 1 << 21

_TILE_ROWS = 512
_LABEL_BUCKETS = 8

# The inner product of two vectors fits in 64 bits if both squared norms are below this limit.
_MAX_SQUARED_NORM = 2.0**62


@dataclass(frozen=True)
class _Block:
    """The ids, integer-encoded labels and vectors of a block of rows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class _BlockGrid:
    """The Cartesian product of ``blocks`` anchor blocks and ``parts`` candidate blocks."""

    blocks: int
    parts: int
    width: int

    def sweep(
        self,
        anchors: DataFrame,
        candidates: DataFrame,
        build_heaps: Callable[[pa.Table, _Block, _Block], dict],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block pair in one task, and return the columns from ``build_heaps`` plus the pair's ``part``."""

        def partition_and_replicate(
            df: DataFrame,
            hash_column: str,
            bucket_count: int,
            replica_column: str,
            replica_count: int,
        ) -> GroupedData:
            keys = (
                f"pmod(hash(id), {bucket_count}) AS {hash_column}",
                f"explode(sequence(0, {replica_count - 1})) AS {replica_column}",
            )
            keyed = df.toDF(*df.columns).selectExpr("*", *keys)
            return keyed.repartition(self.blocks * self.parts, "block", "part").groupBy(
                "block", "part"
            )

        def process_block_pair(
            key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table
        ) -> pa.Table:
            labels = left["label"].unique()
            columns = build_heaps(
                left, self._block(left, labels), self._block(right, labels)
            )
            return pa.table(
                {**columns, "part": pa.repeat(key[1], len(columns["heap"]))}
            )

        anchor_groups = partition_and_replicate(
            anchors, "block", self.blocks, "part", self.parts
        )
        candidate_groups = partition_and_replicate(
            candidates, "part", self.parts, "block", self.blocks
        )
        return anchor_groups.cogroup(candidate_groups).applyInArrow(
            process_block_pair, f"{schema}, heap {HEAP_TYPE}, part INT"
        )

    def _block(self, rows: pa.Table, labels: pa.Array) -> _Block:
        codes = pc.index_in(rows["label"], labels).fill_null(-1)
        return _Block(
            rows["id"].to_numpy(),
            codes.to_numpy(),
            to_matrix(rows["vector"], self.width),
        )


def _score_tiles(
    anchors: _Block, candidates: _Block, rows: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the anchor indices, candidate indices and score matrix for each tile of ``rows`` by ``columns``."""
    for row_start, col_start in product(
        range(0, len(rows), _TILE_ROWS), range(0, len(columns), _TILE_ROWS)
    ):
        tile_rows = rows[row_start : row_start + _TILE_ROWS]
        tile_cols = columns[col_start : col_start + _TILE_ROWS]
        yield tile_rows, tile_cols, strassen.multiply(
            anchors.vectors[tile_rows], candidates.vectors[tile_cols].T.copy()
        )


def _build_positive_heaps(anchors: _Block, candidates: _Block, size: int) -> dict:
    """Build each anchor's heap of positives. Multiplying only rows in the same label bucket avoids most of the work."""
    heaps = Heaps(len(anchors.ids), size)
    for bucket in range(_LABEL_BUCKETS):
        bucket_indices = (
            np.flatnonzero(np.fmod(block.labels, _LABEL_BUCKETS) == bucket)
            for block in (anchors, candidates)
        )
        for rows, columns, scores in _score_tiles(anchors, candidates, *bucket_indices):
            same_label = anchors.labels[rows, None] == candidates.labels[columns]
            different_id = anchors.ids[rows, None] != candidates.ids[columns]
            match_rows, match_cols = np.nonzero(
                same_label & different_id & (scores >= heaps.floors[rows, None])
            )
            heaps.offer(
                rows[match_rows],
                scores[match_rows, match_cols],
                candidates.ids[columns[match_cols]],
            )
    return {"id": anchors.ids, "heap": heaps.to_arrow()}


def _percent_of(scores: np.ndarray, percent: int) -> np.ndarray:
    """Return ``percent`` percent of each score, rounded down. Divides before multiplying to avoid overflow."""
    return scores // 100 * percent + scores % 100 * percent // 100


def _build_window_heaps(
    anchors: _Block,
    candidates: _Block,
    positives: pa.ListArray,
    size: int,
    window: tuple[int, int],
) -> dict:
    offsets, (positive_scores, positive_ids) = (
        bounds(positives),
        positives.flatten().flatten(),
    )
    min_scores = -_percent_of(-positive_scores.to_numpy(), window[0])
    max_scores = _percent_of(positive_scores.to_numpy(), window[1])
    heaps = Heaps(len(min_scores), size)
    counts = np.diff(offsets)
    for rows, columns, scores in _score_tiles(
        anchors, candidates, np.flatnonzero(counts), np.arange(len(candidates.ids))
    ):
        different_label = anchors.labels[rows, None] != candidates.labels[columns]
        for positive_index in range(counts[rows].max()):
            heap_indices = offsets[rows] + positive_index % counts[rows]
            in_window = (
                scores
                >= np.maximum(min_scores[heap_indices], heaps.floors[heap_indices])[
                    :, None
                ]
            ) & (scores <= max_scores[heap_indices, None])
            match_rows, match_cols = np.nonzero(
                in_window & different_label & (positive_index < counts[rows, None])
            )
            heaps.offer(
                heap_indices[match_rows],
                scores[match_rows, match_cols],
                candidates.ids[columns[match_cols]],
            )
    return {
        "anchor_id": np.repeat(anchors.ids, counts),
        "positive_id": positive_ids,
        "positive_score": positive_scores,
        "heap": heaps.to_arrow(),
    }


def _quantise_vectors(df: DataFrame, scale: int) -> DataFrame:
    """Drop invalid rows, quantise the vectors to integers and deduplicate by id."""
    scaled_expr = f"double(entry) * {scale}"
    return (
        df.filter(
            f"id IS NOT NULL AND label IS NOT NULL AND {is_complete_expr('vector')}"
        )
        .filter(
            f"aggregate(vector, 0D, (total, entry) -> total + pow(abs({scaled_expr}) + 1, 2)) < {_MAX_SQUARED_NORM}D"
        )
        .withColumn("vector", expr(f"transform(vector, entry -> floor({scaled_expr}))"))
        .groupBy("id")
        .agg(*exprs("min(struct(label, vector, is_anchor)) AS row"))
        .select("id", "row.*")
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return exact (``anchor_id``, ``positive_id``, ``negative_id``) triplets with both scores and the negative's rank.

    Each component x is quantised to floor(``scale`` * x), and a row's score is its inner product with the anchor. For
    each anchor, the top ``positives`` other rows with the same label are selected. Each positive is paired with the top
    ``negatives`` rows that have a different label and score within ``window``, an inclusive percentage range of the
    positive's score; ``rank`` starts at 1. Ties are broken by the smaller id. A positive with a score below zero has an
    empty window.

    A row is excluded if its id, label or vector is null, if a component is null or non-finite, or if its quantised norm
    is about 2**31 or more, which could overflow the scores. Shorter or empty vectors are zero-padded. Rows with the
    same id are deduplicated to the smallest by label and vector. Other columns are ignored regardless of their names,
    and input with no rows or no anchors produces no triplets.
    """
    if min(positives, negatives) < 1 or not 0 <= window[0] < window[1] <= 100:
        raise ValueError(
            "positives and negatives must be at least 1, and the window must rise within 0 to 100"
        )
    input_columns = exprs(
        f"CAST({identifier(id_column)} AS BIGINT)",
        identifier(label_column),
        identifier(vector_column),
    )
    quantised = checkpoint_to_shared_storage(
        _quantise_vectors(
            vectors.select(*input_columns, is_anchor).toDF(
                "id", "label", "vector", "is_anchor"
            ),
            scale,
        )
    )
    row_count, anchor_count, dimension = quantised.selectExpr(
        "count(*)", "count_if(is_anchor)", "max(size(vector))"
    ).first()
    rows_per_block = max(block_values // (dimension or 1), 1)
    part_count = max(
        1 + row_count // rows_per_block,
        min(1 + row_count // _TILE_ROWS, 2 * get_core_count(vectors.sparkSession)),
    )
    grid = _BlockGrid(1 + anchor_count // rows_per_block, part_count, dimension or 0)
    anchors = quantised.filter("is_anchor").drop("is_anchor")
    candidates = quantised.drop("is_anchor")

    positive_heaps = grid.sweep(
        anchors,
        candidates,
        lambda _, left, right: _build_positive_heaps(left, right, positives),
        "id BIGINT",
    )
    negative_heaps = grid.sweep(
        anchors.join(merge_heaps(positive_heaps, ["id"], positives, part_count), "id"),
        candidates,
        lambda table, left, right: _build_window_heaps(
            left, right, table["heap"].combine_chunks(), negatives, window
        ),
        "anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT",
    )
    return (
        merge_heaps(
            negative_heaps,
            ["anchor_id", "positive_id", "positive_score"],
            negatives,
            part_count,
        )
        .selectExpr("*", "posexplode(heap) AS (place, entry)")
        .selectExpr(
            "anchor_id",
            "positive_id",
            "place + 1 AS rank",
            "entry.id AS negative_id",
            "positive_score",
            "entry.score AS negative_score",
        )
    )
