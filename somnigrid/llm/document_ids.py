"""Encode documents as token IDs using a ``tokenizers`` file, caching so that each distinct word is encoded once."""

from __future__ import annotations

from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from somnigrid.llm.batches import bounded_slices, bounds, get_byte_buffer
from somnigrid.llm.word_memory import WordEncodingCache
from somnigrid.llm.word_merges import LETTERS, PLAIN_WORD_PATTERN, WordMerges
from somnigrid.llm.words import split_at

_SPACE, _LETTER, _MARK, _OTHER = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b'!"#$%&()*,.:;?')] = _MARK

# The characters from À to ÿ share a UTF-8 lead byte. All are letters except two, listed by continuation byte.
_ACCENTED = 0xC3
_NO_LETTERS = list("×÷".encode()[1::2])

_PROBE_TEXT = "It's  one,\ttwo.\r\n Thrée!? \v\f'll 4.5 \u0301x a\"b a#b a$b a%b a&b a(b a)b a*b a:b a;b a?b ß, à.é "
_PROBE_WORDS = [
    *LETTERS,
    LETTERS[::3],
    "The",
    "unbelievably",
    "aaaaaaa",
    "Größenwahn",
    "préférée",
]
_SPLIT_BYTES = 256 << 10
_WORDS_PER_CALL = 1000
_CACHE_BYTES = 8 << 20


def _words(texts: pa.Array) -> pa.ListArray:
    """Split texts on ASCII whitespace, which is dropped, and between a letter and a following punctuation mark."""
    data = get_byte_buffer(texts)
    classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    accented_positions = np.flatnonzero(data == _ACCENTED) + 1
    classes[
        accented_positions[np.isin(data[accented_positions], _NO_LETTERS, invert=True)]
    ] = _LETTER
    prev_classes = np.roll(classes, 1)
    is_word_start = (
        (classes == _SPACE)
        | (prev_classes == _SPACE)
        | (classes == _MARK) & (prev_classes == _LETTER)
    )
    return split_at(texts, is_word_start, classes != _SPACE)


class DocumentEncoder:
    """Encode each text to the same IDs as ``tokenizers``, without added special tokens, and append ``end_id``.

    Many tokenizers drop whitespace and never merge a letter with punctuation. If a probe text confirms this, each
    worker encodes each distinct word once and caches the result. The library is slow on single words, so plain words
    use ``WordMerges`` if it matches the library on a second probe. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, path: str | Path, end_id: int) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id

    def __getstate__(self) -> dict[str, object]:
        return {"_definition": self._definition, "_end_id": self._end_id}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self.goes_by_words:
            words = pa.concat_arrays(
                [
                    _words(texts[batch_slice])
                    for batch_slice in bounded_slices(texts, _SPLIT_BYTES)
                ]
            )
            ids = self._memory(words)
        else:
            ids = self._encode(texts)
        offsets = bounds(ids)
        terminated_ids = np.insert(ids.flatten().to_numpy(), offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), terminated_ids
        )

    @cached_property
    def goes_by_words(self) -> bool:
        """Whether encoding the probe text word by word gives the same token IDs as encoding it in full."""
        probe = pa.array([_PROBE_TEXT])
        return (
            self._encode(_words(probe).flatten()).flatten()
            == self._encode(probe).flatten()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> WordEncodingCache:
        return WordEncodingCache(self._encode_words, _CACHE_BYTES)

    @cached_property
    def _merges(self) -> WordMerges | None:
        if (
            not getattr(self._tokenizer.model, "end_of_word_suffix", None)
            or self._tokenizer.pre_tokenizer is None
        ):
            return None
        merges = WordMerges(self._tokenizer)
        probe = pa.array(_PROBE_WORDS)
        return merges if merges(probe) == self._encode(probe) else None

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self._merges is None or not is_plain.any():
            return self._encode(words)
        plain_first_ids = pa.concat_arrays(
            [
                self._merges(words.filter(is_plain)),
                self._encode(words.filter(~is_plain)),
            ]
        )
        return plain_first_ids.take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        ids, token_counts = [], [[0]]
        for batch in batched(texts.to_pylist(), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        offsets = np.cumsum(np.concatenate(token_counts), dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.uint32)
        )
