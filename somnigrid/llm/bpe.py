"""Byte-level BPE encoding and decoding, with merges replayed over many documents at once.

Each task collects the distinct uncached words from a few megabytes of text into a single linked list. An inverted
index maps each merge rank to the positions of the adjacent pairs it joins. Merges are then applied in rank order,
each to all its positions in one step, and only the pairs adjacent to a merged token are reindexed.
Documents are never shuffled.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from somnigrid.functions.expressions import identifier
from somnigrid.llm.batches import (
    CachedExpander,
    apply_in_batches,
    bounds,
    get_byte_buffer,
    split_byte_buffer,
    expand_distinct,
    run_bounds,
    sanitize_text,
)
from somnigrid.llm.words import classify_characters, is_character_start, split_at

# The published pre-tokenization pattern of the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

REPLAY_BYTES = 4 << 20

_NO_MERGE = -1
_NO_TOKEN = -1
_DECODED_IDS = 1 << 20


@dataclass(frozen=True)
class ByteVocabulary:
    """Tokens indexed by id, and every token pair that concatenates to another token. A token's id is its merge rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> ByteVocabulary:
        """Build a vocabulary from ``ranks``, which must contain all 256 bytes and rank the merges in training order."""
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        keys, pair_ranks = np.array([*pairs, (np.iinfo(np.int64).max, _NO_MERGE)]).T
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        return cls(
            tokens=pa.array(
                [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pair_keys=keys.copy(),
            pair_ranks=pair_ranks.astype(np.int32),
            pattern=pattern,
        )

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteVocabulary:
        """Read a ``.tiktoken`` file: one base64 token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or a negative value if the pair cannot be merged."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )


class _MergeReplay:
    """A doubly linked list of tokens with sentinels around each word, and an index of adjacent pairs by merge rank."""

    def __init__(self, vocabulary: ByteVocabulary, words: pa.Array) -> None:
        self._vocabulary = vocabulary
        self._gaps = bounds(words) + np.arange(len(words) + 1)
        self._tokens = np.insert(
            vocabulary.byte_ids[get_byte_buffer(words)], bounds(words), _NO_TOKEN
        )
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._rank_at = np.full(len(positions), _NO_MERGE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []
        self._index_pairs(positions[:-1])

    def run(self) -> pa.ListArray:
        """Apply all merges and return each word's token ids."""
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            candidates = np.concatenate(self._index.pop(rank))
            valid_positions = candidates[self._rank_at[candidates] == rank]
            if len(valid_positions):
                self._merge(self._leftmost(valid_positions), rank)
        has_token = self._tokens != _NO_TOKEN
        return pa.ListArray.from_arrays(
            np.cumsum(has_token, dtype=np.int32)[self._gaps], self._tokens[has_token]
        )

    def _index_pairs(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.merge_ranks(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        self._rank_at[positions] = ranks
        entries = np.sort(
            (ranks.astype(np.int64) << 32 | positions)[ranks != _NO_MERGE]
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        runs = run_bounds(ranks)
        for rank, (start, end) in zip(
            ranks[runs[:-1]].tolist(), pairwise(runs.tolist())
        ):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._waiting, rank)
            self._index[rank].append(positions[start:end])

    def _leftmost(self, positions: np.ndarray) -> np.ndarray:
        """Deduplicate positions. Where pairs overlap, as with a repeated letter, keep every other one from the left."""
        positions = np.sort(positions)
        positions = positions[run_bounds(positions)[:-1]]
        overlaps = self._after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _merge(self, left: np.ndarray, rank: int) -> None:
        right = self._after[left]
        self._tokens[left], self._tokens[right], self._rank_at[right] = (
            rank,
            _NO_TOKEN,
            _NO_MERGE,
        )
        self._after[left] = self._after[right]
        self._before[self._after[left]] = left
        self._index_pairs(np.concatenate([self._before[left], left]))


def _encode_words(vocabulary: ByteVocabulary, words: pa.Array) -> pa.ListArray:
    """Encode each word. A word found in the vocabulary becomes a single token, even if merging would not produce it."""
    word_ids = pc.index_in(words.cast(pa.binary()), vocabulary.tokens)
    singleton_lists = pa.ListArray.from_arrays(
        np.arange(len(words) + 1, dtype=np.int32), word_ids
    )
    return pc.if_else(
        word_ids.is_valid(), singleton_lists, _MergeReplay(vocabulary, words).run()
    )


def _find_standard_split_offsets(texts: pa.Array) -> np.ndarray:
    """Return a mask of the bytes that start a ``SPLIT_PATTERN`` match. Ten times faster than running the regex."""
    data = get_byte_buffer(texts)
    text_bounds = bounds(texts)
    classes = classify_characters(data, [r"\s", r"\p{L}", r"\p{N}"])
    is_text_start = np.zeros(len(data) + 3, bool)
    is_text_start[text_bounds] = True
    split_mask = is_text_start | np.append(classes != np.roll(classes, 1), [True] * 3)

    # Split off the last whitespace character before a word; it attaches to that word only if it is a plain space.
    after_space = 1 + np.flatnonzero(
        (classes[:-1] == 0) & (classes[1:] != 0) & ~is_text_start[1 : max(len(data), 1)]
    )
    last_space = after_space - 1
    is_lead_byte = is_character_start(data)
    for _ in range(2):
        last_space -= ~is_lead_byte[last_space]
    split_mask[last_space] = True
    split_mask[after_space] = data[last_space] != ord(" ")

    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[: len(data)])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, byte in enumerate(suffix, 1):
            starts = starts[~is_text_start[starts + offset]]
            starts = starts[data[starts + offset] == byte]
        split_mask[starts + 1], split_mask[starts + 1 + len(suffix)] = False, True
    return split_mask[: len(data)]


def split_words(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Split each text into the matches of ``pattern``."""
    if pattern == SPLIT_PATTERN:
        return split_at(texts, _find_standard_split_offsets(texts))
    find_matches = regex.compile(pattern).findall
    return pa.concat_arrays(
        [
            pa.array([find_matches(text.as_py())], pa.list_(pa.string()))
            for text in texts
        ]
    )


def _make_encoder(vocabulary: ByteVocabulary) -> Callable[[pa.Array], pa.ListArray]:
    encode_words = CachedExpander(lambda words: _encode_words(vocabulary, words))
    return lambda texts: expand_distinct(
        split_words(texts, vocabulary.pattern), encode_words
    )


def _decode_ids(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    pieces = tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
    ).fill_null("\ufffd".encode())
    return split_byte_buffer(
        get_byte_buffer(pieces), bounds(pieces)[bounds(id_lists)], pa.binary()
    )


def encode(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    text_column: str = "text",
    replay_bytes: int = REPLAY_BYTES,
) -> DataFrame:
    """Add a ``token_ids`` column by encoding each match of the split pattern independently.

    There are no special tokens. If a merge applies at several positions, the leftmost goes first. Null or empty texts
    produce no ids, and texts are never truncated. All rows and columns are preserved, including duplicate rows, except
    that an existing ``token_ids`` column is replaced. ``replay_bytes`` sets the batch size and never affects the result.
    """
    return docs.withColumn(
        "token_ids",
        apply_in_batches(
            _make_encoder(vocabulary),
            sanitize_text(text_column),
            "ARRAY<INT>",
            replay_bytes,
        ),
    )


def decode(
    df: DataFrame, vocabulary: ByteVocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which is valid UTF-8 unless the ids end mid-character.

    A null list decodes to empty bytes, and a null or unknown id to U+FFFD. An existing ``decoded`` column is replaced.
    """
    tokens = vocabulary.tokens
    ids_expr = f"coalesce({identifier(ids_column)}, array())"
    return df.withColumn(
        "decoded",
        apply_in_batches(
            lambda id_lists: _decode_ids(tokens, id_lists),
            ids_expr,
            "BINARY",
            _DECODED_IDS,
        ),
    )


def round_trip(
    docs: DataFrame, vocabulary: ByteVocabulary, text_column: str = "text"
) -> DataFrame:
    """Return the result of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    encode_texts = _make_encoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encode_texts(texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_ids(vocabulary.tokens, ids)], ["ids", "bytes"]
        )

    result_column = apply_in_batches(
        encode_and_decode,
        sanitize_text(text_column),
        "STRUCT<ids: ARRAY<INT>, bytes: BINARY>",
        REPLAY_BYTES,
    )
    df = docs.withColumn("token_ids", result_column)
    return df.withColumns(
        {"token_ids": df["token_ids.ids"], "decoded": df["token_ids.bytes"]}
    )
