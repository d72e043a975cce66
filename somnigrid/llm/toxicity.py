"""Toxicity scoring based on the clauses matched by the abuse grammar.

A text's clause weights are aggregated into an evidence value, and the score's log-odds are linear in that value.
The default model needs no training; ``toxicity_fit`` fits its lexicon and weights to labelled texts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from somnigrid.llm import abuse_grammar as grammar
from somnigrid.llm.batches import apply_in_batches, bounds, sanitize_text
from somnigrid.llm.words import split_tokens

_STEM_SIZES = range(8, 3, -1)
_PUNCTUATION_PATTERN = """[.!?;…。！？"“”„«»,:]"""
_TEXT_REPLACEMENTS = {"\n": ".", "n't": " not", "n’t": " not"}
_CLAUSE_TYPE = pa.struct(
    {
        "token_no": pa.int32(),
        "word": pa.string(),
        "pattern": pa.list_(pa.string()),
        "strength": pa.float64(),
        "weight": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct(
    {"score": pa.float64(), "n_tokens": pa.int32(), "clauses": pa.list_(_CLAUSE_TYPE)}
)
_HALF_DILUTION_TOKENS = 200
_MIN_DILUTION = 1e-3


def tokenize_texts(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercase words and punctuation. Newlines become full stops, and ``n't`` becomes ``not``."""
    texts = pc.utf8_lower(texts)
    for substring, replacement in _TEXT_REPLACEMENTS.items():
        texts = pc.replace_substring(texts, substring, replacement)
    return split_tokens(texts, _PUNCTUATION_PATTERN)


def get_candidate_terms(tokens: pa.Array) -> list[pa.Array]:
    """Return each token's lexicon lookup keys in priority order: the token, then its stems suffixed with ``*``."""
    token_lengths = pc.utf8_length(tokens)
    stemmable_tokens = {
        size: pc.if_else(pc.greater(token_lengths, size), tokens, None)
        for size in _STEM_SIZES
    }
    stems = [
        pc.utf8_slice_codeunits(words, 0, size)
        for size, words in stemmable_tokens.items()
    ]
    return [tokens, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]


@dataclass(frozen=True)
class ToxicityModel:
    """Scoring parameters. ``insults`` maps terms to strengths from 0 to 1, and ``weights`` holds the grammar weights.

    The log-odds are ``bias + gain * evidence``, where the evidence is a power mean of the clause weights normalised by
    text length. A ``dilution`` of 0 gives the maximum clause weight, and 1 gives the weight density. The evidence is
    continuous in text length, and never decreases when a clause is added or the text is repeated.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(
            grammar.SEED_WORDS[grammar.INSULT].split(), 1.0
        )
    )
    weights: Mapping[str, float] = field(default_factory=grammar.DEFAULT_WEIGHTS.copy)
    bias: float = -4.5
    gain: float = 7.5
    dilution: float = 0.0

    def log_odds(
        self,
        token_counts: np.ndarray,
        text_indices: np.ndarray,
        weights: np.ndarray,
        counts: np.ndarray | int = 1,
    ) -> np.ndarray:
        """Return toxicity log-odds per text, given token counts and each clause's text index, weight and count."""
        dilution = max(self.dilution, _MIN_DILUTION)
        max_weights = np.full(len(token_counts), np.finfo(float).tiny)
        np.maximum.at(max_weights, text_indices, weights)
        power_sums = np.bincount(
            text_indices,
            counts * (weights / max_weights[text_indices]) ** (1 / dilution),
            len(token_counts),
        )
        return (
            self.bias
            + self.gain
            * max_weights
            * (power_sums / (1 + token_counts / _HALF_DILUTION_TOKENS)) ** dilution
        )


class _ClauseMatcher:
    """Maps tokens to lexicon entries and runs the grammar on each clause containing an insult or harm term."""

    def __init__(self, model: ToxicityModel) -> None:
        cue_words = {
            symbol: words
            for symbol, words in grammar.SEED_WORDS.items()
            if symbol != grammar.INSULT
        }
        entries = [
            ("", grammar.WORD, 1.0),
            *(
                (term, grammar.INSULT, strength)
                for term, strength in model.insults.items()
            ),
            *(
                (term, symbol, 1.0)
                for symbol, words in cue_words.items()
                for term in words.split()
            ),
        ]
        self._terms, symbols, strengths = zip(*entries)
        self._symbols = np.array(symbols, np.int8)
        self._strengths = np.array(strengths)
        self._machine = grammar.compile_abuse_machine()
        self._model = model

    def _entries(self, tokens: pa.Array) -> np.ndarray:
        encoded = tokens.dictionary_encode()
        lexicon = pa.array(self._terms)
        entry_ids = pc.coalesce(
            *(
                pc.index_in(terms, lexicon)
                for terms in get_candidate_terms(encoded.dictionary)
            )
        )
        return entry_ids.fill_null(0).take(encoded.indices).to_numpy()

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        tokens = tokenize_texts(texts)
        words = tokens.flatten()
        text_bounds = bounds(tokens)
        entry_ids = self._entries(words)
        symbols = self._symbols[entry_ids]
        clause_bounds = np.sort(
            np.concatenate([text_bounds, np.flatnonzero(symbols == grammar.CLAUSE_END)])
        )
        trigger_positions = np.flatnonzero(
            (symbols == grammar.INSULT) | (symbols == grammar.HARM)
        )
        clause_indices = np.unique(
            np.searchsorted(clause_bounds, trigger_positions, "right") - 1
        )
        starts = clause_bounds[clause_indices]
        ends = clause_bounds[clause_indices + 1]

        text_indices = np.searchsorted(text_bounds, starts, "right") - 1
        weights = []
        matches = [[] for _ in range(len(texts))]
        for text_index, start, end in zip(text_indices, starts, ends):
            clause_symbols = symbols[start:end].tolist()
            strengths = self._strengths[entry_ids[start:end]].tolist()
            weight, position, pattern = self._machine.best_path(
                clause_symbols, strengths, self._model.weights
            )
            word = words[start + position].as_py()
            token_no = start + position - text_bounds[text_index]
            matches[text_index].append(
                (token_no, word, pattern, strengths[position], weight)
            )
            weights.append(weight)
        token_counts = np.diff(text_bounds)
        scores = 0.5 * (
            1
            + np.tanh(
                self._model.log_odds(token_counts, text_indices, np.array(weights)) / 2
            )
        )
        return pa.StructArray.from_arrays(
            [scores, token_counts, pa.array(matches, pa.list_(_CLAUSE_TYPE))],
            type=_RESULT_TYPE,
        )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` struct column with a ``score`` from 0 to 1, ``n_tokens`` and the matched ``clauses``.

    Each clause contributes its highest-weight parse, with ties broken by the later match. The score depends only on
    the text. Null or empty texts have no clauses and get the model's minimum score; long texts are never truncated.
    All rows, including duplicates, and all columns are preserved, except that an existing ``toxicity`` column is
    overwritten. Empty input returns an empty DataFrame.
    """
    return docs.withColumn(
        "toxicity",
        apply_in_batches(
            _ClauseMatcher(model),
            sanitize_text(text_column),
            from_arrow_type(_RESULT_TYPE),
        ),
    )
