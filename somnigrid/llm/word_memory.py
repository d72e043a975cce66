"""Cache the token IDs of short words in a fixed-size hash table."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from somnigrid.llm.batches import bounds, byte_offsets, get_byte_buffer, pack_as_binary
from somnigrid.llm.words import MAX_EXACT_KEY_BYTES, compute_exact_keys, mix64

_WORD_BATCH_SIZE = 16_384
_ID_BYTES = 4


class WordEncodingCache:
    """Map lists of words to token IDs, calling ``encode`` only for deduplicated cache misses.

    The cache is direct-mapped and each slot stores the full word, so collisions never cause false hits. Entries are
    never evicted, which favours frequent words. Inserts stop once the cached IDs reach ``max_bytes``.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        max_bytes: int,
        slot_bits: int = 20,
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._slot_bits = slot_bits
        # Each slot holds both halves of a word's key and the index of its run of token IDs. Index 0 means empty.
        self._table = np.zeros((1 << slot_bits, 3), np.uint64)
        self._runs = pa.array([b""])

    def __call__(self, texts: pa.ListArray) -> pa.ListArray:
        words = texts.flatten()
        run_indices = np.empty(len(words), np.int32)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            slots, heads, tails = self._placed(words.slice(start, _WORD_BATCH_SIZE))
            cached_heads, cached_tails, cached_indices = self._table.take(
                slots, axis=0
            ).T
            run_indices[start : start + _WORD_BATCH_SIZE] = cached_indices * (
                (cached_heads == heads) & (cached_tails == tails)
            )
        misses = np.flatnonzero(run_indices == 0)
        missed_words = words.take(misses).dictionary_encode()
        run_indices[misses] = len(self._runs) + missed_words.indices.to_numpy()
        ids = self._runs_with(missed_words.dictionary).take(run_indices)
        return pa.ListArray.from_arrays(
            byte_offsets(ids)[bounds(texts)] // _ID_BYTES,
            get_byte_buffer(ids).view(np.uint32),
        )

    def _placed(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        heads, tails = compute_exact_keys(words)
        return (
            (mix64(heads + 31 * tails) >> 64 - self._slot_bits).view(np.int64),
            heads,
            tails,
        )

    def _runs_with(self, words: pa.Array) -> pa.Array:
        """Encode ``words``, cache those that fit, and return the existing token ID runs followed by the new ones."""
        ids = self._encode(words)
        runs = pa.concat_arrays(
            [self._runs, pack_as_binary(ids.flatten().to_numpy(), bounds(ids))]
        )
        if len(words) and runs.nbytes <= self._max_bytes:
            slots, heads, tails = self._placed(words)
            cacheable = np.flatnonzero(
                (self._table[slots, 2] == 0)
                & (np.diff(byte_offsets(words)) <= MAX_EXACT_KEY_BYTES)
            )
            to_insert = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
            run_indices = (len(self._runs) + to_insert).astype(np.uint64)
            self._table[slots[to_insert]], self._runs = (
                np.column_stack([heads[to_insert], tails[to_insert], run_indices]),
                runs,
            )
        return runs
