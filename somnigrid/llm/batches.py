"""Utilities for processing text in size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import DataType

from somnigrid.functions.expressions import identifier

BATCH_SIZE = 4 << 20


def sanitize_text(column: str) -> str:
    """Build the expression all operators use to read text: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return f"make_valid_utf8(coalesce(CAST({identifier(column)} AS STRING), ''))"


def fingerprint(text_expr: str) -> str:
    """Build an expression for a 128-bit content hash of a text."""
    return f"unhex(substr(sha2({text_expr}, 256), 1, 32))"


def lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def bounds(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list in the flattened data, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths(values))]).astype(np.int32)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary).astype(np.int32)


def bounded_slices(values: pa.Array, batch_size: int) -> list[slice]:
    """Return slices of about ``batch_size`` bytes or elements each. Oversized values are never split."""
    return [
        slice(start, end)
        for start, end in pairwise(run_bounds(bounds(values)[:-1] // batch_size))
    ]


def get_byte_buffer(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all texts."""
    _, offsets, data = texts.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return np.frombuffer(data, np.uint8)[start:end]


def split_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Split a byte buffer at ``offsets`` into an Arrow string or binary array."""
    return pa.Array.from_buffers(
        dtype,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)],
    )


def byte_offsets(texts: pa.Array) -> np.ndarray:
    """Return the start offset of each text in ``get_byte_buffer(texts)``, followed by the final end offset."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return offsets - offsets[0]


def pack_as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the numbers between consecutive offsets into binary values, so ``take`` copies each run in one step."""
    return split_byte_buffer(
        values.view(np.uint8), offsets * values.itemsize, pa.binary()
    )


def expand_distinct(
    lists: pa.ListArray, expand: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map ``expand`` over each list, computing the expansion only once per distinct element."""
    encoded = lists.flatten().dictionary_encode()
    expansions = expand(encoded.dictionary).take(encoded.indices)
    return pa.ListArray.from_arrays(
        bounds(expansions)[bounds(lists)], expansions.flatten()
    )


class CachedExpander:
    """Wrapper that caches the results of an ``expand`` function across a task's batches, up to ``max_bytes``."""

    def __init__(
        self, expand: Callable[[pa.Array], pa.ListArray], max_bytes: int = 32 << 20
    ) -> None:
        self._expand, self._max_bytes = expand, max_bytes
        self._pieces = pa.array([], pa.string())
        self._runs = expand(self._pieces)

    def __call__(self, pieces: pa.Array) -> pa.ListArray:
        cache_indices = np.full(len(pieces), -1)
        input_indices = pc.index_in(self._pieces, pieces)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        expansions = pa.concat_arrays([self._runs, self._expand(cache_misses)])
        if (
            self._pieces.nbytes + cache_misses.nbytes + expansions.nbytes
            <= self._max_bytes
        ):
            self._pieces, self._runs = (
                pa.concat_arrays([self._pieces, cache_misses]),
                expansions,
            )
        return expansions.take(cache_indices)


def release_memory() -> None:
    """Release freed memory to the OS when a task ends. An idle worker would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if trim_heap := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim_heap(0)


def apply_in_batches(
    func: Callable[[pa.Array], pa.Array],
    source: str,
    return_type: str | DataType,
    batch_size: int = BATCH_SIZE,
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``bounded_slices`` of the strings or lists in the ``source`` expression."""

    def process_batch(values: pa.Array) -> Iterator[pa.Array]:
        values = (
            values.cast(pa.string())
            if pa.types.is_large_string(values.type)
            else values
        )
        return (
            func(values[batch_slice])
            for batch_slice in bounded_slices(values, batch_size)
        )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from chain.from_iterable(map(process_batch, batches))
        release_memory()

    # Mark the UDF nondeterministic so that Catalyst does not re-evaluate it for every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(expr(source))
