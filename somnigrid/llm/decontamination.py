"""Detect benchmark contamination in documents using fuzzy matching.

A document is contaminated by an item if one of its passages is within a small word-level edit distance of that item.
A sliding window moves over each document one word at a time. Windows and items that share an LSH key from the CGK
embedding become candidates, which are verified by computing the exact edit distance. CGK walks rarely resynchronize
after a long insertion or deletion, so long items are split into parts that are embedded separately. By the pigeonhole
principle, at least one part has no more than its share of the edits. A later part of one window is the first part of
another, so each position is embedded only once per size class. The items are shipped to the executors, so the search
needs no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sort_array

from somnigrid.functions.expressions import exprs, identifier
from somnigrid.llm.batches import apply_in_batches, bounds, fingerprint, sanitize_text
from somnigrid.llm.cgk import PADDING, EditHash, find_closest_passage
from somnigrid.llm.words import hash_words, split_tokens
from somnigrid.operators.lookup import LookupTable
from somnigrid.operators.stack import union_by_name
from somnigrid.storage import scratch_tables

MATCHES_TYPE = (
    "ARRAY<STRUCT<edit_distance: INT, item_id: BIGINT, first_word: INT, n_words: INT>>"
)
BENCHMARK_BYTES_PER_PASS = 2 << 20
MIN_PASSAGE_WORDS = 5

_MATCH_ARROW_TYPE = pa.struct(
    {
        "edit_distance": pa.int32(),
        "item_id": pa.int64(),
        "first_word": pa.int32(),
        "n_words": pa.int32(),
    }
)
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_PART_WORDS = 15
_SIZE_CLASS_RATIO = 1.25
_PAIR_BITS = 22
_EMBEDDING_BATCH_SIZE = 1 << 21


def tokenize_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into NFKC-normalized, case-folded words, dropping punctuation.

    In scripts written without spaces, each character is a word.
    """
    normalized = [
        unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
    ]
    return split_tokens(pa.array(normalized, pa.string()), _UNSPACED_SCRIPTS)


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and each text's offsets into it."""
    words = tokenize_words(texts)
    return hash_words(words.flatten()), bounds(words)


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    """Hash each bigram along the last axis to a bucket. Bigrams of two identical words map to bucket 0."""
    first, second = words[..., :-1], words[..., 1:]
    return ((first - second) >> np.uint64(64 - _PAIR_BITS)).view(np.int64)


class _ItemPart(NamedTuple):
    """A slice of an item, ``size`` words long from offset ``start``, with its share of the item's edit budget."""

    size: int
    edits: int
    item: int
    start: int


def _split_item(item: int, size: int, edits: int) -> list[_ItemPart]:
    num_parts = max(size // _PART_WORDS, 1)
    offsets = (size * i // num_parts for i in range(num_parts + 1))
    return [
        _ItemPart(end - start, edits // num_parts, item, start)
        for start, end in pairwise(offsets)
    ]


class _SizeClass:
    """An LSH index of item parts whose word count equals or slightly exceeds the window size."""

    def __init__(
        self,
        part_indices: list[int],
        windows: np.ndarray,
        edits: int,
        hash_family: EditHash,
    ) -> None:
        self._size = windows.shape[1]
        self._family = hash_family
        self._at_once = max(_EMBEDDING_BATCH_SIZE // hash_family.coins.size, 1)
        batch_starts = range(0, len(windows), self._at_once)
        keys = np.concatenate(
            [
                hash_family.keys(windows[start : start + self._at_once])
                for start in batch_starts
            ]
        )
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._items = np.array(part_indices, np.int32)[order // keys.shape[1]]

        bigram_hashes = _hash_bigrams(windows)
        self._known_pairs = np.zeros(1 << _PAIR_BITS, bool)
        self._known_pairs[bigram_hashes[bigram_hashes > 0]] = True
        self._pairs_needed = int((bigram_hashes > 0).sum(axis=1).min()) - 2 * edits

    def _viable_starts(self, bigram_hashes: np.ndarray) -> np.ndarray:
        """Return the start offsets of the windows that pass the bigram count filter.

        An edit changes at most two bigrams, so a window with too few indexed bigrams cannot match any item.
        """
        if self._pairs_needed <= 0:
            return np.arange(len(bigram_hashes) + 1)
        is_known = np.concatenate(
            [[False], self._known_pairs[bigram_hashes], np.zeros(self._size, bool)]
        )
        prefix_sums = np.cumsum(is_known, dtype=np.int32)
        return np.flatnonzero(
            prefix_sums[self._size - 1 : -1] - prefix_sums[: -self._size]
            >= self._pairs_needed
        )

    def candidates(
        self, words: np.ndarray, bigram_hashes: np.ndarray, text_bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(part index, text index, window start)`` for every window that shares an LSH key with a part."""
        viable_starts = self._viable_starts(bigram_hashes)
        for batch_start in range(0, len(viable_starts), self._at_once):
            starts = viable_starts[batch_start : batch_start + self._at_once]
            text_indices = np.searchsorted(text_bounds, starts, "right") - 1
            positions = starts[:, None] + np.arange(self._size)
            in_text = positions < text_bounds[text_indices + 1, None]
            keys = self._family.keys(
                np.where(in_text, words.take(positions, mode="clip"), PADDING)
            )
            lower_bounds = np.searchsorted(self._keys, keys)
            window_indices, key_indices = np.nonzero(
                self._keys.take(lower_bounds, mode="clip") == keys
            )
            lower_bounds = lower_bounds[window_indices, key_indices]
            bucket_sizes = (
                np.searchsorted(self._keys, keys[window_indices, key_indices], "right")
                - lower_bounds
            )
            entries = np.arange(bucket_sizes.sum()) + np.repeat(
                lower_bounds + bucket_sizes - np.cumsum(bucket_sizes), bucket_sizes
            )
            pairs = np.unique(
                np.repeat(window_indices, bucket_sizes) << 32 | self._items[entries]
            )
            yield from zip(
                pairs.astype(np.int32).tolist(),
                text_indices[pairs >> 32].tolist(),
                starts[pairs >> 32].tolist(),
            )


class _BenchmarkSearcher:
    """Search texts for a batch of benchmark items.

    Only the items' words and the hash functions are shipped to executors; each task computes the LSH keys itself.
    """

    def __init__(
        self, items: list[tuple[int | None, str]], max_edit_rate: float, recall: float
    ) -> None:
        words, offsets = _symbols(pa.array([text for _, text in items], pa.string()))
        size_order = [
            item_idx
            for item_idx in np.argsort(np.diff(offsets))
            if offsets[item_idx] < offsets[item_idx + 1]
        ]
        self._words = [
            words[offsets[item_idx] : offsets[item_idx + 1]] for item_idx in size_order
        ]
        self._ids = [items[item_idx][0] for item_idx in size_order]
        self._edits = [
            int(max_edit_rate * len(item_words) + 1e-9) for item_words in self._words
        ]
        sizes = map(len, self._words)
        self._parts = sorted(
            chain.from_iterable(
                map(_split_item, range(len(size_order)), sizes, self._edits)
            )
        )
        self._members: dict[int, list[int]] = {}
        size = 0
        for part_idx, part in enumerate(self._parts):
            size = size if part.size <= _SIZE_CLASS_RATIO * size else part.size
            self._members.setdefault(size, []).append(part_idx)
        self._most_edits = {
            size: max(self._parts[i].edits for i in part_indices)
            for size, part_indices in self._members.items()
        }
        self._families = {
            size: EditHash.with_recall(size, edits, recall)
            for size, edits in self._most_edits.items()
        }

    @cached_property
    def _classes(self) -> list[_SizeClass]:
        suffixes = [self._words[part.item][part.start :] for part in self._parts]
        return [
            _SizeClass(
                part_indices,
                np.array([suffixes[i][:size] for i in part_indices]),
                self._most_edits[size],
                self._families[size],
            )
            for size, part_indices in self._members.items()
        ]

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, text_bounds = _symbols(texts)
        bigram_hashes = _hash_bigrams(words)
        offsets = text_bounds.tolist()
        candidate_regions = set()
        for size_class in self._classes if len(words) else []:
            for part_idx, text_idx, start in size_class.candidates(
                words, bigram_hashes, text_bounds
            ):
                _, _, item_idx, part_start = self._parts[part_idx]
                size = len(self._words[item_idx])
                if (
                    size >= MIN_PASSAGE_WORDS
                    or size == offsets[text_idx + 1] - offsets[text_idx]
                ):
                    candidate_regions.add(
                        (
                            text_idx,
                            item_idx,
                            max(start - part_start - offsets[text_idx], 0) // size,
                        )
                    )
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text_idx, item_idx, region_idx in candidate_regions:
            size = len(self._words[item_idx])
            max_edits = self._edits[item_idx]
            region_start = max(region_idx * size - 2 * max_edits, 0)
            region = words[offsets[text_idx] : offsets[text_idx + 1]][
                region_start : (region_idx + 2) * size + 2 * max_edits
            ]
            distance, start, end = find_closest_passage(self._words[item_idx], region)
            if distance <= max_edits:
                match = (distance, region_start + start, end - start)
                best_matches[text_idx, item_idx] = min(
                    match, best_matches.get((text_idx, item_idx), match)
                )
        matches_by_text = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), (
            distance,
            first_word,
            word_count,
        ) in best_matches.items():
            matches_by_text[text_idx].append(
                (distance, self._ids[item_idx], first_word, word_count)
            )
        return pa.array(matches_by_text, pa.list_(_MATCH_ARROW_TYPE))


def _search_in_passes(
    docs: DataFrame, text_expr: str, searches: Iterable[Column]
) -> DataFrame:
    """Add ``benchmark_matches`` from several searches. Each pass stores only its hits, keyed by text fingerprint."""

    def find_hits(search: Column) -> DataFrame:
        hits = docs.select(expr(text_expr).alias("text"), search.alias("found")).filter(
            "size(found) > 0"
        )
        return hits.selectExpr(f"{fingerprint('text')} AS key", "found").distinct()

    with scratch_tables(docs.sparkSession) as materialize:
        all_hits = union_by_name(materialize(find_hits(search)) for search in searches)
        hits_lookup = LookupTable(
            all_hits.groupBy("key").agg(
                *exprs("flatten(collect_list(found)) AS found")
            ),
            ["key"],
        )
    joined = hits_lookup.join(
        docs.selectExpr(f"{fingerprint(text_expr)} AS key", "struct(*) AS row"), "left"
    )
    matches = expr("sort_array(coalesce(found, array()))")
    return joined.select(
        col("row").withField("benchmark_matches", matches).alias("row")
    ).select("row.*")


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    max_edit_rate: float = 0.2,
    recall: float = 0.99,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Add ``contaminated`` and ``benchmark_matches``, the closest passage per matched item sorted by edit distance.

    An item of n words (see ``tokenize_words``) matches a passage within ``floor(max_edit_rate * n)`` word edits. There
    are no false positives and exact matches are always found; a match at the maximum distance is found with probability
    ``recall``. Ties go to the earliest passage, and ``first_word`` is zero-based. Items shorter than five words would
    occur by chance, so they only match texts that contain no other words.

    Texts and items that are null or have no words never match, and texts are searched in full regardless of length.
    Items are deduplicated, and null item IDs are reported as null. All input rows, including duplicates, and all
    columns are preserved, except that existing columns with the two output names are replaced. Either table may be
    empty. The benchmark is measured and split into passes of about ``bytes_per_pass`` to bound task memory; each
    additional pass rescans the texts.
    """
    if not 0 <= max_edit_rate < 0.5 or not 0 < recall < 1:
        raise ValueError("max_edit_rate must be in [0, 0.5) and recall in (0, 1)")
    item_id_expr = f"CAST({identifier(item_id_column)} AS BIGINT) AS item_id"
    items = benchmark.selectExpr(
        item_id_expr, f"{sanitize_text(item_text_column)} AS text"
    ).distinct()
    num_passes = (
        1
        + items.selectExpr("coalesce(sum(octet_length(text) + 8), 0)").first()[0]
        // bytes_per_pass
    )

    def build_search_column(pass_idx: int) -> Column:
        pass_items = items.filter(
            f"pmod(xxhash64(item_id, text), {num_passes}) = {pass_idx}"
        ).collect()
        return apply_in_batches(
            _BenchmarkSearcher(pass_items, max_edit_rate, recall),
            sanitize_text(text_column),
            MATCHES_TYPE,
        )

    if num_passes == 1:
        docs_with_matches = docs.withColumn(
            "benchmark_matches", sort_array(build_search_column(0))
        )
    else:
        docs_with_matches = _search_in_passes(
            docs,
            sanitize_text(text_column),
            map(build_search_column, range(num_passes)),
        )
    return docs_with_matches.withColumn("contaminated", F.size("benchmark_matches") > 0)
