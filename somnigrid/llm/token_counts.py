"""Exact token counts for every prefix of a text, using a SentencePiece BPE model.

Truncating a text changes its last tokens, so a prefix's count cannot be derived from the full text's tokens. However,
a sequence of pieces is the BPE encoding of its own text if and only if every adjacent pair is (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). So of all pieces that end at a position, exactly one is compatible with
the last piece of the preceding prefix, and ``count[end] = count[end - len(piece)] + 1``. This dynamic programming table
is computed once per distinct word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from math import inf
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    expr,
    get,
    greatest,
    least,
    left,
    lit,
    reverse,
    transform,
    when,
)

from somnigrid.llm.batches import (
    CachedExpander,
    apply_in_batches,
    bounds,
    get_byte_buffer,
    expand_distinct,
    lengths,
    sanitize_text,
)
from somnigrid.llm.words import is_character_start, split_at

_SPACE_MARKER = "\u2581"
_MAX_CACHE_SIZE = 1 << 18

# A model that leaves this string unchanged is assumed to apply no normalization.
_NORMALIZATION_PROBE = "  A\tb\n\ufb01 \uff21e\u0301\u00a0 "


class _BoundedCache(dict):
    """Memoizes a single-argument function, clearing all entries when the cache is full."""

    def __init__(self, func: Callable) -> None:
        self._answer = func

    def __missing__(self, key):
        if len(self) == _MAX_CACHE_SIZE:
            self.clear()
        return self.setdefault(key, self._answer(key))


class PieceVocabulary:
    """A model's pieces and their merge scores. Out-of-vocabulary characters fall back to one token per byte."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._endings, self._fitting = _BoundedCache(self._read), _BoundedCache(
            self._is_own_encoding
        )
        self._joinable = np.zeros((256, 256), bool)
        for first, second in {
            pair for piece in scores for pair in pairwise(piece.encode())
        }:
            self._joinable[first, second] = True

    @classmethod
    def load(cls, path: str | Path) -> PieceVocabulary:
        """Load a BPE ``.model`` file. It must use byte fallback and normalize only by adding a leading space."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        preserves_input = (
            model.normalize(_NORMALIZATION_PROBE).replace(_SPACE_MARKER, " ")
            == f" {_NORMALIZATION_PROBE}"
        )
        if not (preserves_input and model.is_byte(model.piece_to_id("<0x00>"))):
            raise ValueError(f"{path} normalises its input or has no byte fallback")
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in reserved_checks)
        ]
        return cls(
            {
                model.id_to_piece(piece).replace(_SPACE_MARKER, " "): model.get_score(
                    piece
                )
                for piece in ids
            }
        )

    def split_words(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at boundaries that no piece can span, so that each word can be encoded independently."""
        data = get_byte_buffer(texts)
        joinable = self._joinable.ravel()[
            np.roll(data, 1).astype(np.uint16) << 8 | data
        ]
        return split_at(texts, is_character_start(data) & ~joinable)

    def _is_own_encoding(self, pair: tuple[str, str]) -> bool:
        """Check that two concatenated pieces encode back to the same pair. The first is empty at a word's start."""
        parts = list("".join(pair))
        get_score = self._scores.get
        while len(parts) > 1:
            merge_scores = [
                get_score(first + second, -inf)
                for first, second in zip(parts, parts[1:])
            ]
            if (best_score := max(merge_scores)) == -inf:
                break
            index = merge_scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == [piece for piece in pair if piece]

    def _read(self, tail: str) -> tuple[str, list[str]]:
        """Return the longest suffix that is a proper prefix of a piece, and the multi-character pieces ending here."""
        suffixes = [tail[start:] for start in range(len(tail))]
        partial_match = next(
            (suffix for suffix in suffixes if suffix in self._beginnings), ""
        )
        return partial_match, [
            suffix for suffix in suffixes[:-1] if suffix in self._scores
        ]

    @cached_property
    def _beginnings(self) -> set[str]:
        return {piece[:size] for piece in self._scores for size in range(1, len(piece))}

    def count_steps(self, words: pa.Array) -> pa.ListArray:
        """Return the change in prefix token count at each character of each word.

        Words are processed in sorted order, so each reuses the table for the prefix it shares with the previous word.
        """
        suffix_matches = self._endings
        is_valid_pair = self._fitting
        order = pc.sort_indices(words).to_numpy()
        words = words.take(order)
        prev_word = ""
        table = [("", "", 0)]
        deltas = []
        all_deltas = []
        for word in words.to_pylist():
            prefix_length = len(commonprefix((prev_word, word)))
            del table[prefix_length + 1 :], deltas[prefix_length:]
            tail, _, count = table[-1]
            for character in word[prefix_length:]:
                tail, pieces = suffix_matches[tail + character]
                for piece in pieces:
                    _, prev_piece, prev_count = table[-len(piece)]
                    if is_valid_pair[prev_piece, piece]:
                        delta = prev_count + 1 - count
                        break
                else:
                    piece = character
                    delta = 1 if character in self._scores else len(character.encode())
                count += delta
                table.append((tail, piece, count))
                deltas.append(delta)
            all_deltas += deltas
            prev_word = word
        offsets = np.append(0, np.cumsum(pc.utf8_length(words))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(all_deltas, pa.int16())).take(
            np.argsort(order)
        )


def _compute_prefix_token_counts(
    vocabulary: PieceVocabulary, compute_deltas: Callable, texts: pa.Array
) -> pa.ListArray:
    space_prefixed = pc.binary_join_element_wise(
        "", pc.replace_substring(texts, _SPACE_MARKER, " "), " "
    )
    deltas = expand_distinct(vocabulary.split_words(space_prefixed), compute_deltas)
    flat_deltas = deltas.flatten().to_numpy()
    starts = bounds(deltas)[:-1]
    counts = np.cumsum(flat_deltas, dtype=np.int32)
    counts -= np.repeat(counts[starts] - flat_deltas[starts], lengths(deltas))
    # Reuse the entry for the model's leading space as the empty prefix.
    counts[starts] = 0
    return pa.ListArray.from_arrays(bounds(deltas), counts)


def with_token_counts(
    docs: DataFrame, vocabulary: PieceVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens``, whose entry k (0-based) is the token count of the first k characters.

    No BOS or EOS token is added, and special token strings are treated as ordinary text. Null or empty text has 0
    tokens and ``prefix_tokens`` of ``[0]``; long texts are not truncated. All rows, including duplicates, and all
    columns are preserved; existing columns with either output name are replaced.
    """
    compute_deltas = CachedExpander(vocabulary.count_steps)
    prefix_counts = apply_in_batches(
        lambda texts: _compute_prefix_token_counts(vocabulary, compute_deltas, texts),
        sanitize_text(text_column),
        "ARRAY<INT>",
    )
    return docs.withColumn("prefix_tokens", prefix_counts).withColumn(
        "n_tokens", element_at("prefix_tokens", -1)
    )


def tokens_in_prefix(characters: int | Column) -> Column:
    """Return the token count of the prefix of length ``characters``, or of the whole text if it is shorter."""
    return get(
        "prefix_tokens",
        greatest(lit(0), least(lit(characters), F.size("prefix_tokens") - 1)),
    )


def longest_prefix_within(budget: int | Column) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens, or 0 for a negative budget.

    Adding a character can lower the token count, so this finds the last prefix within budget rather than stopping at
    the first one that exceeds it.
    """
    size = F.size("prefix_tokens")
    position_from_end = array_position(
        reverse(transform("prefix_tokens", lambda count: count <= budget)), True
    )
    return (
        when(col("n_tokens") <= budget, size - 1)
        .otherwise((size - position_from_end) % size)
        .cast("int")
    )


def truncated(budget: int | Column, text_column: str = "text") -> Column:
    """Return the longest prefix of the text that encodes to at most ``budget`` tokens."""
    return left(expr(sanitize_text(text_column)), longest_prefix_within(budget))
