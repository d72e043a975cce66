"""Vectorized byte-pair encoding (BPE) of plain words, for tokenizers with an end-of-word suffix."""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from somnigrid.llm.batches import bounds, get_byte_buffer, lengths

_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
LETTERS = "".join(re.findall(_LETTER_PATTERN, "".join(map(chr, range(0x100)))))
PLAIN_WORD_PATTERN = f"^{_LETTER_PATTERN}{{1,40}}$"


class WordMerges:
    """Apply a BPE tokenizer's merge rules to the lowercased bytes of words matching ``PLAIN_WORD_PATTERN``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        model = json.loads(tokenizer.to_str())["model"]
        vocab = model["vocab"]
        suffixes = ("", model["end_of_word_suffix"])
        self._byte_ids = np.zeros((256, len(suffixes)), np.int32)
        for letter in LETTERS:
            for byte, symbol in zip(
                letter.encode(), tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            ):
                self._byte_ids[byte] = [
                    vocab.get(symbol + suffix, 0) for suffix in suffixes
                ]
        merges = {
            vocab[left] << 32 | vocab[right]: vocab.get(left + right, 0)
            for left, right in model["merges"]
        }
        # A pandas Index reuses its hash table across merge steps.
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array(list(merges.values()), np.int64)

    def __call__(self, words: pa.Array) -> pa.ListArray:
        """Encode words by repeatedly merging each word's lowest-ranked pair, taking the leftmost on ties.

        Words with the same symbol count form the rows of one matrix. After a merge they are batched with the words that
        started one symbol shorter, and only the two pairs adjacent to the merge are re-ranked.
        """
        data = get_byte_buffer(pc.utf8_lower(words))
        word_offsets = bounds(words)
        sizes = lengths(words)
        byte_ids = self._byte_ids[data, 0]
        token_ids = np.full(len(data), -1, np.int32)
        byte_ids[word_offsets[1:] - 1] = self._byte_ids[data[word_offsets[1:] - 1], 1]
        initial_ranks = self._ranks(byte_ids, np.roll(byte_ids, -1))
        max_size = sizes.max(initial=0)
        starts, (symbols, ranks) = np.empty(0, np.int64), np.empty(
            (2, 0, max_size), np.int32
        )
        for size in range(max_size, 0, -1):
            positions = word_offsets[:-1][sizes == size, None] + np.arange(size)
            starts = np.concatenate([starts, positions[:, 0]])
            symbols, ranks = np.vstack([symbols, byte_ids[positions]]), np.vstack(
                [ranks, initial_ranks[positions]]
            )
            ranks[:, -1] = len(self._pairs)
            merge_positions = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(ranks)), merge_positions] == len(self._pairs)
            token_ids[starts[is_done, None] + np.arange(size)] = symbols[is_done]
            starts, *pending = (
                rows.compress(~is_done, axis=0)
                for rows in (starts, symbols, ranks, merge_positions)
            )
            symbols, ranks = self._merged_at(*pending)
        token_positions = np.flatnonzero(token_ids >= 0)
        offsets = np.searchsorted(token_positions, word_offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, token_ids[token_positions].view(np.uint32)
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. Pairs with no merge rule rank last."""
        indices = self._pairs.get_indexer(left_ids.astype(np.int64) << 32 | right_ids)
        return np.where(indices < 0, len(self._pairs), indices).astype(np.int32)

    def _merged_at(
        self, symbols: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair per row and update the ranks. A row's last rank is undefined, as no pair starts there."""
        (num_rows, size), keep_mask = symbols.shape, np.ones(symbols.size, bool)
        old_indices = np.arange(num_rows) * size + positions
        new_indices = np.arange(num_rows) * (size - 1) + positions
        merged_ids, keep_mask[old_indices + 1] = (
            self._merged[ranks.take(old_indices)],
            False,
        )
        symbols = symbols.ravel()[keep_mask]
        ranks = ranks.ravel()[keep_mask]
        symbols[new_indices] = merged_ids
        ranks[new_indices - 1] = self._ranks(symbols[new_indices - 1], merged_ids)
        ranks[new_indices] = self._ranks(
            merged_ids, symbols.take(new_indices + 1, mode="clip")
        )
        return symbols.reshape(num_rows, size - 1), ranks.reshape(num_rows, size - 1)
