"""BM25 (Robertson and Zaragoza, 2009) with corpus-wide statistics and a per-shard inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from somnigrid.functions.expressions import exprs
from somnigrid.llm.batches import (
    bounded_slices,
    byte_offsets,
    get_byte_buffer,
    lengths,
    run_bounds,
)
from somnigrid.llm.words import hash_spans, find_spans

# Document frequencies are counted per term hash slot, so memory use is independent of corpus size.
TERM_SLOTS = 1 << 18

_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
_SPLIT_BYTES = 256 << 10

# An index is pruned when less than this fraction of its postings belongs to unused texts.
_MIN_UNUSED_FRACTION = 0.7

# A term id holds the term's length, capped at _LONGEST, in the high bits and its hash in the low bits.
_TERM_BITS, _HASH_BITS, _LONGEST = 40, 36, 12

# Tokenization class of each UTF-8 byte. Kana and Han characters have lead bytes 0xE3 to 0xE9, and each starts a term.
_SEPARATES, _CONTINUES, _OPENS = range(3)
_BYTE_CLASSES = np.full(256, _SEPARATES, np.uint8)
_BYTE_CLASSES[[*(ascii_lowercase + digits).encode(), *range(0x80, 0x100)]] = _CONTINUES
_BYTE_CLASSES[0xE3:0xEA] = _OPENS


@dataclass(frozen=True)
class Postings:
    """One posting per distinct (text, term), in sorted order, with its term frequency (``uses``), plus text lengths."""

    texts: np.ndarray
    terms: np.ndarray
    uses: np.ndarray
    text_lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Postings:
        """Tokenize texts into hashed, lowercased runs of letters and digits. Non-ASCII characters count as letters."""
        entries, term_freqs, text_lengths = [], [], []
        for chunk in bounded_slices(texts, _SPLIT_BYTES):
            lowered = pc.utf8_lower(texts[chunk].cast(pa.string()))
            byte_classes = np.frombuffer(
                get_byte_buffer(lowered).tobytes().translate(_BYTE_CLASSES), np.uint8
            )
            in_term = byte_classes != _SEPARATES
            starts, term_sizes = find_spans(
                lowered,
                (in_term != np.roll(in_term, 1)) | (byte_classes == _OPENS),
                in_term,
            )
            text_lengths.append(np.diff(np.searchsorted(starts, byte_offsets(lowered))))
            text_keys = np.repeat(
                np.arange(chunk.start, chunk.stop, dtype=np.int64) << _TERM_BITS,
                text_lengths[-1],
            )
            term_ids = np.minimum(term_sizes, _LONGEST) << _HASH_BITS
            term_ids |= (
                hash_spans(get_byte_buffer(lowered), starts, term_sizes)
                >> 64 - _HASH_BITS
            ).view(np.int64)
            runs = run_bounds(sorted_keys := np.sort(text_keys | term_ids))
            entries.append(sorted_keys.take(runs[:-1]))
            term_freqs.append(np.diff(runs))
        entries, term_freqs, text_lengths = map(
            np.concatenate, (entries, term_freqs, text_lengths)
        )
        return cls(
            entries >> _TERM_BITS,
            entries & (1 << _TERM_BITS) - 1,
            term_freqs,
            text_lengths,
        )

    @property
    def slots(self) -> np.ndarray:
        """The hash slot of each posting's term."""
        return self.terms & TERM_SLOTS - 1

    @property
    def topics(self) -> np.ndarray:
        """The most salient term of each text, or 0 if it has no terms. Ties go to the largest term id.

        Salience increases with term frequency and term length. Length is a proxy for rarity, so topics can be
        assigned in the same pass that computes the corpus counts.
        """
        salience = np.minimum(
            self.uses * (self.terms >> _HASH_BITS) ** 3, 1 << 62 - _TERM_BITS
        )
        best = np.zeros(len(self.text_lengths), np.int64)
        np.maximum.at(best, self.texts, salience << _TERM_BITS | self.terms)
        return best & (1 << _TERM_BITS) - 1


def compute_corpus_counts(texts: DataFrame, bytes_per_text: int = 0) -> DataFrame:
    """Aggregate the ``text`` column into counts ``n``: corpus statistics keyed by ``place``, and bytes per ``topic``.

    Each task pre-aggregates its own rows, so frequent terms do not become hot keys.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(TERM_SLOTS + 3, np.int64)
        for batch in filter(len, batches):
            for chunk in bounded_slices(batch["text"], 8 * _SPLIT_BYTES):
                postings = Postings.of(batch["text"][chunk])
                sizes = lengths(batch["text"][chunk]).astype(np.int64)
                np.add.at(counts, postings.slots, 1)
                counts[TERM_SLOTS:] += (
                    len(sizes),
                    postings.text_lengths.sum(),
                    sizes.sum(),
                )
                yield pa.record_batch(
                    {"key": ~postings.topics, "n": sizes + bytes_per_text}
                )
        yield pa.record_batch({"key": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "key BIGINT, n BIGINT"
    )
    totals = partial_counts.groupBy("key").agg(*exprs("sum(n) AS n"))
    return totals.selectExpr(
        "IF(key >= 0, key, NULL) AS place", "IF(key < 0, ~key, NULL) AS topic", "n"
    )


@dataclass(frozen=True)
class CorpusStatistics:
    """Text, term and byte counts for a corpus, and the inverse document frequency (``rarity``) of each hash slot."""

    text_count: int
    term_count: int
    byte_count: int
    rarity: np.ndarray

    @classmethod
    def of(cls, corpus_counts: DataFrame) -> CorpusStatistics:
        """Build statistics from the output of ``compute_corpus_counts``, collecting one row per slot to the driver."""
        totals = (
            corpus_counts.filter("place IS NOT NULL").select("place", "n").toArrow()
        )
        counts = np.zeros(TERM_SLOTS + 3, np.int64)
        counts[totals["place"].to_numpy()] = totals["n"].to_numpy()
        doc_freqs, (text_count, term_count, byte_count) = (
            counts[:TERM_SLOTS],
            counts[TERM_SLOTS:].tolist(),
        )
        return cls(
            text_count,
            term_count,
            byte_count,
            np.log((text_count + 1) / (doc_freqs.clip(max=text_count) + 0.5)),
        )

    def weights(self, postings: Postings) -> np.ndarray:
        """Return each posting's contribution to its text's BM25 score when the query contains its term."""
        relative_lengths = postings.text_lengths * (
            self.text_count / max(self.term_count, 1)
        )
        length_norms = _SATURATION * (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * relative_lengths
        )
        saturated_tf = (
            postings.uses
            * (_SATURATION + 1)
            / (postings.uses + length_norms[postings.texts])
        )
        return self.rarity[postings.slots] * saturated_tf


class ShardIndex:
    """Inverted index over one shard of texts, with postings weighted by corpus-wide statistics."""

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics) -> None:
        postings = Postings.of(texts)
        by_term = np.argsort(postings.terms)
        self._holders = postings.texts.take(by_term)
        self._weights = statistics.weights(postings).take(by_term)
        self._list_bounds = run_bounds(postings.terms.take(by_term)).astype(np.int64)
        self._own_lists = np.empty(len(by_term), np.int64)
        self._own_lists[by_term] = np.repeat(
            np.arange(len(self._list_bounds) - 1), np.diff(self._list_bounds)
        )
        self._text_bounds = np.searchsorted(postings.texts, np.arange(len(texts) + 1))
        self._entry_counts = np.diff(self._text_bounds)

    def scores(self, query_index: int) -> np.ndarray:
        """Score every indexed text against the distinct terms of the text at ``query_index``."""
        list_ids = self._own_lists[
            self._text_bounds[query_index] : self._text_bounds[query_index + 1]
        ]
        ends = self._list_bounds[1:].take(list_ids)
        sizes = ends - self._list_bounds.take(list_ids)
        entries = (ends - sizes.cumsum()).repeat(sizes)
        entries += np.arange(len(entries))
        totals = np.bincount(
            self._holders.take(entries),
            self._weights.take(entries),
            len(self._entry_counts),
        )
        return totals.astype(float, copy=False)

    def scores_of_unused(self, query_index: int, unused: np.ndarray) -> np.ndarray:
        """Return ``scores``, valid only for ``unused`` texts. Other texts may be permanently pruned from the index."""
        if self._entry_counts.dot(unused) < _MIN_UNUSED_FRACTION * len(self._holders):
            keep_mask = unused.take(self._holders)
            self._list_bounds = np.append(0, keep_mask.cumsum()).take(self._list_bounds)
            self._holders, self._weights = self._holders.compress(
                keep_mask
            ), self._weights.compress(keep_mask)
        return self.scores(query_index)
