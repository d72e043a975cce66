"""Vectorized splitting and hashing of text batches, with no per-word Python loop."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from somnigrid.llm.batches import (
    bounds,
    byte_offsets,
    get_byte_buffer,
    split_byte_buffer,
)

MAX_EXACT_KEY_BYTES = 15

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIXER, _SECOND_MIXER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _read(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (
        np.ndarray(len(data) + 1, "<u8", padded, strides=1)[starts]
        & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data.view(np.int8) >= -0x40


def classify_characters(data: np.ndarray, patterns: Sequence[str]) -> np.ndarray:
    """Label each UTF-8 byte with the index of the first pattern its character matches, or ``len(patterns)`` if none.

    ``regex`` recognizes letters and digits that tokenizers do not support yet, so characters that are unassigned in
    Arrow's Unicode tables are classified as U+FFFD.
    """
    combined_pattern = regex.compile(
        "|".join(f"({pattern})" for pattern in [*patterns, "."]), regex.DOTALL
    )

    def classify(characters: Iterable[str]) -> bytes:
        return bytes(
            combined_pattern.match(character).lastindex - 1 for character in characters
        )

    classes = np.frombuffer(
        bytearray(data).translate(classify(map(chr, range(0x80))) * 2), np.uint8
    )
    starts = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    distinct, inverse = np.unique(_read(data, starts, sizes), return_inverse=True)
    multibyte = pa.array(
        [packed.to_bytes(4, "little").decode()[0] for packed in distinct.tolist()],
        pa.string(),
    )
    assigned = pc.if_else(
        pc.or_(pc.utf8_is_printable(multibyte), pc.utf8_is_space(multibyte)),
        multibyte,
        "\ufffd",
    )
    multibyte_classes = np.frombuffer(classify(assigned.to_pylist()), np.uint8)[inverse]
    for offset in range(4):
        classes[starts[sizes > offset] + offset] = multibyte_classes[sizes > offset]
    return classes


def split_at(
    texts: pa.Array, start_mask: np.ndarray, keep_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Split texts before each byte set in ``start_mask``, dropping spans whose first byte is unset in ``keep_mask``."""
    text_offsets = bounds(texts)
    is_boundary = np.append(start_mask, True)
    is_boundary[text_offsets] = True
    span_offsets = np.flatnonzero(is_boundary)
    spans = split_byte_buffer(get_byte_buffer(texts), span_offsets, pa.string())
    starts = span_offsets[:-1]
    if keep_mask is not None:
        spans = spans.filter(keep_mask[starts])
        starts = starts[keep_mask[starts]]
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, text_offsets).astype(np.int32), spans
    )


def find_spans(
    texts: pa.Array, start_mask: np.ndarray, keep_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ``split_at`` span's start and size without copying. ``keep_mask`` must be constant within a span."""
    is_boundary = np.append(start_mask, True)
    is_boundary[byte_offsets(texts)] = True
    starts = np.flatnonzero(is_boundary[:-1] & keep_mask)
    return starts, np.flatnonzero(is_boundary[1:] & keep_mask) + 1 - starts


def split_tokens(texts: pa.Array, standalone_pattern: str) -> pa.ListArray:
    """Tokenize texts into runs of letters, marks and digits.

    Each character matching ``standalone_pattern`` becomes its own token. All other characters are delimiters.
    """
    data = get_byte_buffer(texts)
    classes = classify_characters(data, [standalone_pattern, r"[\p{L}\p{M}\p{N}]"])
    return split_at(
        texts,
        (classes != np.roll(classes, 1)) | (classes == 0) & is_character_start(data),
        classes < 2,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ values >> 30) * _FIRST_MIXER
    values ^= values >> 27
    values *= _SECOND_MIXER
    values ^= values >> 31
    return values


def compute_exact_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word's prefix and length into two uint64s, collision-free for words up to ``MAX_EXACT_KEY_BYTES``."""
    data = get_byte_buffer(words)
    word_offsets = byte_offsets(words).astype(np.int64)
    starts = word_offsets[:-1]
    sizes = np.diff(word_offsets)
    tails = np.minimum(sizes, MAX_EXACT_KEY_BYTES + 1).view(np.uint64) << 56
    long_indices = np.flatnonzero(sizes > 8)
    tails[long_indices] |= _read(
        data,
        starts[long_indices] + 8,
        np.minimum(sizes[long_indices], MAX_EXACT_KEY_BYTES) - 8,
    )
    return _read(data, starts, sizes), tails


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    word_offsets = bounds(words)
    return hash_spans(get_byte_buffer(words), word_offsets[:-1], np.diff(word_offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash spans of a byte buffer, producing the same values as ``hash_words``."""
    hashes = (
        mix64(_read(data, starts, sizes) + _GOLDEN) + sizes.astype(np.uint64) * _GOLDEN
    )
    long_indices = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_indices] - 1) // 8
    first_chunks = np.cumsum(extra_chunks) - extra_chunks
    span_indices = np.repeat(long_indices, extra_chunks)
    chunk_offsets = 8 * (
        np.arange(len(span_indices)) - np.repeat(first_chunks, extra_chunks) + 1
    )
    chunks = _read(
        data, starts[span_indices] + chunk_offsets, sizes[span_indices] - chunk_offsets
    )
    hashes[long_indices] += np.add.reduceat(
        mix64(chunks + chunk_offsets.astype(np.uint64) * _GOLDEN), first_chunks
    )
    return hashes
