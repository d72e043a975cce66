"""A quality classifier: gradient-boosted trees over document-level text statistics that need no word lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from somnigrid.llm.batches import apply_in_batches, lengths, run_bounds, sanitize_text
from somnigrid.llm.boosted_trees import BoostingParams, Forest, fit_forest
from somnigrid.llm.labelled import MAX_TRAINING_ROWS, sample_labelled_texts
from somnigrid.llm.words import mix64

# Each of these statistics is the fraction of a text's words that match the pattern.
_WORD_SHAPES = {
    "letterless_words": r"^\PL+$",
    "shouted_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "capitalised_words": r"^\p{Lu}",
    "short_words": r"^\pL{1,3}$",
    "long_words": r"^.{16}",
    "words_with_digits": r"\pN",
    "words_with_symbols": r"[\pS#%&*@_\\{}\[\]]",
    "words_with_piled_marks": r"[\pP\pS]{2}",
    "sentence_ends": r"[.?。？]$",
    "exclamations": r"[!！]$",
    "pauses": r"[,;:，、]$",
}

STATISTICS = (
    "log_words",
    "word_length",
    "word_length_spread",
    "log_words_per_line",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "repeated_triples",
    "repeated_lines",
    *_WORD_SHAPES,
)


def _pieces(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text index and dictionary code of each non-empty list element, plus the dictionary."""
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = lengths(encoded.dictionary)[codes] > 0
    return (
        np.repeat(np.arange(len(lists)), lengths(lists))[non_empty],
        codes[non_empty].astype(np.int64),
        encoded.dictionary,
    )


def _count_codes_per_text(
    text_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, code) pair."""
    keys = np.sort(text_ids << 32 | codes)
    runs = run_bounds(keys)
    return keys[runs[:-1]] >> 32, np.diff(runs)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Ratios with a zero denominator are 0."""
    word_text_ids, words, vocabulary = _pieces(pc.utf8_split_whitespace(texts))
    line_text_ids, lines, _ = _pieces(pc.split_pattern(texts, "\n"))

    def sum_per_text(
        text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts))

    def compute_duplicate_ratio(text_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        code_text_ids, code_counts = _count_codes_per_text(text_ids, codes)
        return sum_per_text(code_text_ids, code_counts - 1) / np.maximum(
            sum_per_text(text_ids), 1
        )

    word_count = sum_per_text(word_text_ids)
    per_word = 1 / np.maximum(word_count, 1)
    word_lengths = pc.utf8_length(vocabulary).to_numpy().astype(float)[words]
    mean_length = sum_per_text(word_text_ids, word_lengths) * per_word
    term_text_ids, term_counts = _count_codes_per_text(word_text_ids, words)
    max_term_count = np.zeros(len(texts), term_counts.dtype)
    np.maximum.at(max_term_count, term_text_ids, term_counts)
    repeats_previous = (words[1:] == words[:-1]) & (
        word_text_ids[1:] == word_text_ids[:-1]
    )
    trigrams = (
        mix64((words[:-2] << 42 ^ words[1:-1] << 21 ^ words[2:]).view(np.uint64)) >> 32
    ).view(np.int64)
    within_text = word_text_ids[2:] == word_text_ids[:-2]

    statistics = {
        "log_words": np.log1p(word_count),
        "word_length": mean_length,
        "word_length_spread": np.sqrt(
            np.maximum(
                sum_per_text(word_text_ids, word_lengths**2) * per_word
                - mean_length**2,
                0,
            )
        ),
        "log_words_per_line": np.log1p(
            word_count / np.maximum(sum_per_text(line_text_ids), 1)
        ),
        "distinct_words": sum_per_text(term_text_ids) * per_word,
        "commonest_word": max_term_count * per_word,
        "stuttered_words": sum_per_text(word_text_ids[1:][repeats_previous]) * per_word,
        "repeated_triples": compute_duplicate_ratio(
            word_text_ids[2:][within_text], trigrams[within_text]
        ),
        "repeated_lines": compute_duplicate_ratio(line_text_ids, lines),
    }
    for name, pattern in _WORD_SHAPES.items():
        matches = pc.match_substring_regex(vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        statistics[name] = sum_per_text(word_text_ids[matches[words]]) * per_word
    return np.column_stack([statistics[name] for name in STATISTICS])


def _compute_statistics_array(texts: pa.Array) -> pa.ListArray:
    return pa.array(list(compute_text_statistics(texts)), pa.list_(pa.float64()))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit the classifier on at most ``max_rows`` texts from ``sample_labelled_texts``.

    Only the statistics and labels are collected to the driver. The fit does not depend on row order or partitioning.
    With no labels, every score is 0.5.
    """
    sample = sample_labelled_texts(
        docs, labels, label_column, id_column, text_column, max_rows
    )
    table = sample.select(
        "label",
        apply_in_batches(_compute_statistics_array, "text", "ARRAY<DOUBLE>").alias(
            "point"
        ),
    ).toArrow()
    features = pc.list_flatten(table["point"]).to_numpy().reshape(-1, len(STATISTICS))
    targets = table["label"].to_numpy()
    order = np.lexsort([targets, *features.T])
    return fit_forest(features[order], targets[order], params)


def with_quality(
    docs: DataFrame, forest: Forest, text_column: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability (0 to 1) that a text is high quality. Texts are scored independently.

    Null text is treated as empty, and empty text is scored with all statistics at 0. Long texts are not truncated.
    All rows, including duplicates, and all columns are preserved; an existing ``quality_score`` column is replaced.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(compute_text_statistics(texts)))

    return docs.withColumn(
        "quality_score",
        apply_in_batches(score_batch, sanitize_text(text_column), "DOUBLE"),
    )
