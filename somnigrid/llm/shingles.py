"""Word shingle sets, each ordered by corpus-wide document frequency.

Most shingles occur in only one text and can never contribute to an overlap. To find them without shuffling a row per
shingle, the distinct texts are hash-partitioned into chunks. Each chunk emits one request per hash range, holding an
array of pre-aggregated counts, and receives a response with the totals of the shared shingles. In a large corpus,
groups of chunks (the ``team`` column) first merge their counts for a range and emit combined requests over finer
ranges, recursing as needed. This tree aggregation keeps the rows emitted per chunk and received per group bounded,
regardless of corpus size or shingle frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from somnigrid.functions.expressions import exprs
from somnigrid.llm.batches import bounds, get_byte_buffer, release_memory, run_bounds
from somnigrid.llm.words import hash_words, mix64, split_at
from somnigrid.session import get_task_count

CHUNK_BYTES = 2 << 20

# A chunk group has at most 2**FAN_BITS members and emits requests to at most that many ranges.
FAN_BITS = 10

_CHUNKS_PER_TASK = 4
_FREQUENCY_SCHEMA = (
    "range BIGINT, chunk BIGINT, cells ARRAY<BIGINT>, totals ARRAY<BIGINT>"
)
_SHINGLE_SET_SCHEMA = pa.schema(
    {"fingerprint": pa.binary(), "size": pa.int64(), "shared": pa.list_(pa.int64())}
)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text with at least one but fewer than ``width`` words yields a single shingle.
    """
    lowered = pc.ascii_lower(texts)
    data = get_byte_buffer(lowered)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    words = split_at(lowered, in_word != np.roll(in_word, 1), in_word)
    offsets = bounds(words)
    padded = np.insert(hash_words(words.flatten()), np.repeat(offsets[1:], width), 0)
    shingles = padded[: len(padded) - width + 1]
    for i in range(1, width):
        shingles = mix64(shingles) + padded[i : i + len(shingles)]
    sets = []
    for start, count in zip(
        offsets[:-1] + width * np.arange(len(texts)), np.diff(offsets)
    ):
        hashes = np.sort(
            shingles[start : start + max(count - width + 1, min(count, 1))]
        )
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def _flatten_list_columns(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(rows[name]).to_numpy() for name in names]


def _build_frequency_table(
    asked: pa.Table, cells: np.ndarray, totals: np.ndarray
) -> pa.Table:
    """Return the shared cells and their totals for each request in ``asked``, given its flattened ``cells``."""
    shared = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared, bounds(asked["cells"].combine_chunks())).astype(
        np.int32
    )
    list_columns = [
        pa.ListArray.from_arrays(offsets, values[shared]) for values in (cells, totals)
    ]
    responses = pa.table(
        [asked["range"], asked["chunk"], *list_columns],
        ["range", "chunk", "cells", "totals"],
    )
    return responses.filter(np.diff(offsets) > 0)


def _aggregate_cell_counts(asked: pa.Table) -> pa.Table:
    """Sum the counts per cell within one leaf range and return the shared cells' totals for each request."""
    cells, counts = _flatten_list_columns(asked, "cells", "counts")
    keys = np.sort(cells.astype(np.int64) << 32 | np.arange(len(cells)))
    order = keys.astype(np.int32)
    runs = run_bounds(keys >> 32)
    totals = np.empty(len(cells), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], runs[:-1], dtype=np.int64), np.diff(runs)
    )
    return _build_frequency_table(
        asked,
        asked["range"][0].as_py() << 32 | cells.view(np.uint32).astype(np.int64),
        totals,
    )


def _propagate_cell_counts(asked: pa.Table, answered: pa.Table) -> pa.Table:
    """Propagate a chunk group's totals in ``answered`` to its members' requests in ``asked``."""
    (cells,), (shared, totals) = _flatten_list_columns(
        asked, "cells"
    ), _flatten_list_columns(answered, "cells", "totals")
    return _build_frequency_table(
        asked,
        cells,
        pc.take(totals, pc.index_in(cells, pa.array(shared))).fill_null(1).to_numpy(),
    )


@dataclass(frozen=True)
class _ShingleFrequencyCounter:
    """Counts shingles by cell: a hash prefix made up of the range bits and the next 32 bits.

    Shingles that collide in a cell are overcounted, which only changes their position in the global ordering.
    """

    width: int
    threshold: Fraction
    range_bits: int

    def _cells(self, shingles: np.ndarray) -> np.ndarray:
        return (shingles >> np.uint64(32 - self.range_bits)).view(np.int64)

    def totals(self, chunks: DataFrame) -> DataFrame:
        """Return the shared ``cells`` and their ``totals`` for each ``chunk`` of ``texts`` and each hash range."""
        bits = min(FAN_BITS, self.range_bits)

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(
                    partial(self._asks_of_chunk, bits=bits),
                    batch["chunk"],
                    batch["texts"],
                )
            release_memory()

        return self._answered(
            chunks.mapInArrow(count_shingles, self._ask_schema(bits)), bits
        )

    def _asks_of_chunk(
        self, chunk: pa.Scalar, texts: pa.ListScalar, bits: int
    ) -> pa.RecordBatch:
        """Return a chunk's cell counts as one request row per ``bits``-bit hash prefix."""
        cells = np.sort(
            self._cells(np.concatenate(compute_shingle_sets(texts.values, self.width)))
        )
        runs = run_bounds(cells)
        return self._asks(chunk, cells[runs[:-1]], np.diff(runs), bits)

    def _asks_of_team(self, asked: pa.Table, bits: int) -> pa.Table:
        cells, counts = _flatten_list_columns(asked, "cells", "counts")
        distinct_cells, inverse = np.unique(cells, return_inverse=True)
        merged_counts = (
            np.bincount(inverse, counts)
            .clip(max=np.iinfo(np.int32).max)
            .astype(np.int32)
        )
        return pa.table(
            self._asks(asked["team"][0], distinct_cells, merged_counts, bits)
        )

    def _asks(
        self, chunk: pa.Scalar, cells: np.ndarray, counts: np.ndarray, bits: int
    ) -> pa.RecordBatch:
        """Build one request row per range. Within a leaf range, the low 32 bits are enough to identify a cell."""
        offsets = run_bounds(prefixes := cells >> 32 + self.range_bits - bits)
        return pa.record_batch(
            {
                "range": prefixes[offsets[:-1]],
                "chunk": pa.repeat(chunk, len(offsets) - 1),
                "cells": pa.ListArray.from_arrays(
                    offsets,
                    cells.astype(np.int32) if bits == self.range_bits else cells,
                ),
                "counts": pa.ListArray.from_arrays(offsets, counts),
            }
        )

    def _ask_schema(self, bits: int) -> str:
        cell_type = "INT" if bits == self.range_bits else "BIGINT"
        return (
            f"range BIGINT, chunk BIGINT, cells ARRAY<{cell_type}>, counts ARRAY<INT>"
        )

    def _answered(self, requests: DataFrame, bits: int) -> DataFrame:
        if bits == self.range_bits:
            return requests.groupBy("range").applyInArrow(
                _aggregate_cell_counts, _FREQUENCY_SCHEMA
            )

        def group_requests() -> GroupedData:
            return (
                requests.toDF(*requests.columns)
                .selectExpr("*", f"chunk >> {FAN_BITS} AS team")
                .groupBy("range", "team")
            )

        next_bits = min(bits + FAN_BITS, self.range_bits)
        merged = group_requests().applyInArrow(
            lambda asked: self._asks_of_team(asked, next_bits),
            self._ask_schema(next_bits),
        )
        responses = self._answered(merged, next_bits).selectExpr(
            f"range >> {next_bits - bits}", "chunk", "cells", "totals"
        )
        grouped_responses = responses.toDF("range", "team", "cells", "totals").groupBy(
            "range", "team"
        )
        return (
            group_requests()
            .cogroup(grouped_responses)
            .applyInArrow(_propagate_cell_counts, _FREQUENCY_SCHEMA)
        )

    def order(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, cells, totals in zip(
                batch["texts"], batch["cells"], batch["totals"]
            ):
                yield self._order_chunk(
                    texts.values, cells.values.to_numpy(), totals.values.to_numpy()
                )
        release_memory()

    def _order_chunk(
        self, texts: pa.Array, cells: np.ndarray, totals: np.ndarray
    ) -> pa.RecordBatch:
        cell_order = np.argsort(cells)
        cells = np.append(cells[cell_order], np.iinfo(np.int64).max)
        totals = totals[cell_order]
        sets = compute_shingle_sets(texts, self.width)
        ordered = []
        for shingles in sets:
            text_cells = self._cells(shingles)
            indices = np.searchsorted(cells, text_cells)
            shared = np.flatnonzero(cells[indices] == text_cells)
            if len(shared) < max(ceil(self.threshold * len(shingles)), 1):
                ordered.append(None)
            else:
                ordered.append(
                    shingles[
                        shared[np.argsort(totals[indices[shared]], kind="stable")]
                    ].view(np.int64)
                )
        fingerprints = [sha256(text.as_buffer()).digest()[:16] for text in texts]
        return pa.record_batch(
            [fingerprints, list(map(len, sets)), ordered], schema=_SHINGLE_SET_SCHEMA
        )


def build_ordered_shingle_sets(
    texts: DataFrame, total_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ``fingerprint``, set ``size`` and ``shared`` shingles (rarest first) of each distinct ``text``.

    ``shared`` is null if there are too few to reach a Jaccard similarity of ``threshold`` with any other text.
    """
    task_count = get_task_count(texts.sparkSession)
    chunk_count = max(
        total_bytes // CHUNK_BYTES,
        min(_CHUNKS_PER_TASK * task_count, 1 + total_bytes * 16 // CHUNK_BYTES),
    )
    counter = _ShingleFrequencyCounter(
        width, threshold, range_bits=(chunk_count // 2).bit_length()
    )
    chunks = (
        texts.selectExpr(f"pmod(xxhash64(text), {chunk_count}) AS chunk", "text")
        .groupBy("chunk")
        .agg(*exprs("collect_set(text) AS texts"))
    )
    frequencies = (
        counter.totals(chunks)
        .groupBy("chunk")
        .agg(*exprs("collect_list(struct(cells, totals)) AS answers"))
    )
    chunks_with_frequencies = chunks.join(
        frequencies.hint("merge"), "chunk", "left"
    ).selectExpr(
        "texts",
        *(
            f"coalesce(flatten(answers.{name}), array()) AS {name}"
            for name in ("cells", "totals")
        ),
    )
    return chunks_with_frequencies.mapInArrow(
        counter.order, "fingerprint BINARY, size BIGINT, shared ARRAY<BIGINT>"
    )
