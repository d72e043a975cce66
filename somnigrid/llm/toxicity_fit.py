"""Fit the toxicity model to labelled texts: first the insult lexicon, then the grammar weights."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from math import exp

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from somnigrid.functions.expressions import exprs, strings
from somnigrid.llm.batches import bounded_slices, lengths, release_memory, run_bounds
from somnigrid.llm.labelled import sample_labelled_texts
from somnigrid.llm.toxicity import (
    ToxicityModel,
    get_candidate_terms,
    tokenize_texts,
    with_toxicity,
)
from somnigrid.session import get_core_count
from somnigrid.storage import scratch_tables

MAX_TRAINING_ROWS = 10_000

_TERM_COUNT_BATCH_BYTES = 2 << 20
_MIN_DOC_FREQUENCY = 2
_MIN_PRECISION = 0.6
_NUM_SWEEPS = 12
_STEP_SIZES = np.array([0, -2, -0.6, -0.15, 0.15, 0.6, 2])
_PRIOR_STDDEV = 2.0

# Log-odds bounds for a single clause: the minimum for a plain insult or threat, and the maximum for a mitigated one.
_PLAIN_LOG_ODDS, _DOUBTFUL_LOG_ODDS = 2.5, 0.2
_BASE_WEIGHT_NAMES = ("insult", "threat")
_MITIGATING_WEIGHT_NAMES = (
    "no_intent",
    "unaimed_insult",
    "unaimed_threat",
    "negated",
    "reported",
)


def _count_codes_per_text(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, code) pairs and their counts, ignoring negative codes."""
    packed_keys = np.sort((text_indices << 32 | codes)[codes >= 0])
    run_offsets = run_bounds(packed_keys)
    return (
        packed_keys[run_offsets[:-1]] >> 32,
        packed_keys[run_offsets[:-1]].astype(np.int32),
        np.diff(run_offsets),
    )


def _count_term_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield the number of distinct matching tokens per text and term, one chunk of texts at a time."""
    for batch in batches:
        for chunk in (
            batch[row_slice]
            for row_slice in bounded_slices(batch["text"], _TERM_COUNT_BATCH_BYTES)
        ):
            tokens = tokenize_texts(chunk["text"])
            encoded = tokens.flatten().dictionary_encode()
            text_indices = np.repeat(np.arange(len(chunk)), lengths(tokens))
            text_indices, codes, _ = _count_codes_per_text(
                text_indices, encoded.indices.to_numpy()
            )
            candidates = get_candidate_terms(encoded.dictionary)
            terms = pa.concat_arrays(candidates).dictionary_encode()
            term_ids = (
                terms.indices.fill_null(-1).to_numpy().reshape(len(candidates), -1)
            )
            text_indices, codes, counts = _count_codes_per_text(
                text_indices, term_ids[:, codes]
            )
            metadata = {
                name: chunk[name].take(text_indices) for name in ("text_id", "label")
            }
            yield pa.table(
                {
                    **metadata,
                    "term": pa.DictionaryArray.from_arrays(codes, terms.dictionary),
                    "uses": counts,
                }
            )
    release_memory()


def _select_candidate_terms(sample: DataFrame, seeds: list[str]) -> list[Row]:
    """Return document counts and precision for the observed seeds and all terms associated with toxic texts."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for counts in _count_term_matches(batches):
            totals = counts.group_by(["term", "label"], use_threads=False).aggregate(
                [("uses", "count"), ("uses", "sum")]
            )
            yield from totals.set_column(
                0, "term", totals["term"].cast(pa.string())
            ).to_batches()

    is_seed = f"term IN ({strings(seeds)})" if seeds else "false"
    return (
        sample.mapInArrow(
            aggregate_partition,
            "term STRING, label INT, uses_count BIGINT, uses_sum BIGINT",
        )
        .groupBy("term")
        .agg(
            *exprs(
                "sum(uses_count) AS texts",
                "sum(uses_count * label) AS toxic",
                "sum(uses_sum * label) / sum(uses_sum) AS precision",
            )
        )
        .filter(
            f"{is_seed} OR toxic >= {_MIN_DOC_FREQUENCY} AND precision >= {_MIN_PRECISION}"
        )
        .collect()
    )


def _collect_toxic_term_counts(
    sample: DataFrame, terms: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect term indices, text indices and match counts for the toxic texts, sorted by term and text."""

    def lookup_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _count_term_matches(batches):
            term_ids = pc.index_in(
                counts["term"].cast(pa.string()), pa.array(terms, pa.string())
            )
            yield from counts.select(["text_id", "uses"]).add_column(
                0, "term", term_ids
            ).drop_null().to_batches()

    matches = (
        sample.filter("label = 1")
        .mapInArrow(lookup_terms, "term INT, text_id BIGINT, uses INT")
        .toArrow()
    )
    matches = matches.sort_by([("term", "ascending"), ("text_id", "ascending")])
    return (
        matches["term"].to_numpy(),
        np.unique(matches["text_id"], return_inverse=True)[1],
        matches["uses"].to_numpy(),
    )


def _terms_overlap(first: str, second: str) -> bool:
    """Return whether two terms can match the same token."""
    pairs = ((first, second), (second, first))
    return first == second or any(
        stem.endswith("*") and term.startswith(stem[:-1]) for stem, term in pairs
    )


def _fit_insult_lexicon(
    sample: DataFrame, text_count: int, seeds: dict[str, float]
) -> dict[str, float]:
    """Extend the seed lexicon by greedily selecting the term that best explains the residual toxicity.

    Rare words can occur only in toxic texts by coincidence. To avoid selecting them, each matched insult halves a
    text's residual weight, and a term's evidence, excluding its top text, must exceed what any candidate would reach
    by chance. A term's strength is the smoothed fraction of texts containing it that are toxic.
    """
    term_stats = sorted(_select_candidate_terms(sample, list(seeds)))
    terms = [row["term"] for row in term_stats]
    precision = np.array([row["precision"] for row in term_stats])
    term_ids, text_indices, counts = _collect_toxic_term_counts(sample, terms)
    selected = np.isin(terms, list(seeds))
    excluded = np.array(
        [any(_terms_overlap(term, seed) for seed in seeds) for term in terms]
    )
    while len(term_ids):
        residuals = 0.5 ** np.bincount(
            text_indices, counts * (selected & (precision >= _MIN_PRECISION))[term_ids]
        )
        support = residuals[text_indices] * counts
        max_support = np.zeros(len(terms))
        np.maximum.at(max_support, term_ids, support)
        log_lift = np.log(np.maximum(precision * text_count / (residuals.sum() + 1), 1))
        evidence = np.where(
            excluded,
            0,
            (np.bincount(term_ids, support, len(terms)) - max_support) * log_lift,
        )
        if evidence.max() <= 2 * np.log(len(terms) + 1):
            break
        best_id = max(
            np.flatnonzero(evidence == evidence.max()),
            key=lambda term_id: len(terms[term_id].rstrip("*")),
        )
        selected[best_id] = True
        excluded |= [_terms_overlap(term, terms[best_id]) for term in terms]
    selected_stats = [
        row for row, is_selected in zip(term_stats, selected) if is_selected
    ]
    return seeds | {
        row["term"]: (row["toxic"] + seeds.get(row["term"], 0.5)) / (row["texts"] + 1)
        for row in selected_stats
    }


def _apply_grammar_constraints(model: ToxicityModel) -> ToxicityModel:
    """Clamp parameters so target, negation and reported speech still matter without benign training examples."""
    base_weights = [model.weights[name] for name in _BASE_WEIGHT_NAMES]
    bias = min(model.bias, -_PLAIN_LOG_ODDS)
    gain = max(model.gain, (_PLAIN_LOG_ODDS - bias) / min(base_weights))
    weight_cap = (_DOUBTFUL_LOG_ODDS - bias) / (gain * max(base_weights))
    weights = {
        name: min(weight, weight_cap) if name in _MITIGATING_WEIGHT_NAMES else weight
        for name, weight in model.weights.items()
    }
    return replace(model, weights=weights, bias=bias, gain=gain)


def _fit_weights(
    matches: list[Row], unmatched_counts: tuple[int, int], initial_model: ToxicityModel
) -> ToxicityModel:
    """Minimise log loss by coordinate descent, with a Gaussian prior centred on the initial parameters.

    ``unmatched_counts`` holds the number of non-toxic and toxic texts with no grammar match.
    """
    weight_names = list(initial_model.weights)
    weight_mask = np.array(
        [[name in match["pattern"] for name in weight_names] for match in matches]
    ).reshape(-1, len(weight_names))
    columns = ("text_id", "label", "n_tokens", "strength", "count")
    text_ids, labels, token_counts, strengths, counts = (
        np.array([match[name] for match in matches]) for name in columns
    )
    _, first_rows, text_indices = np.unique(
        text_ids, return_index=True, return_inverse=True
    )
    signs, token_counts = np.append(2 * labels[first_rows] - 1, [-1, 1]), np.append(
        token_counts[first_rows], [0, 0]
    )
    sample_weights = np.append(np.ones(len(first_rows)), unmatched_counts)

    def apply_deltas(deltas: np.ndarray) -> ToxicityModel:
        bias_delta, gain_delta, dilution, *weight_deltas = deltas.tolist()
        weights = {
            name: 1 / (1 + (1 / initial_model.weights[name] - 1) * exp(-delta))
            for name, delta in zip(weight_names, weight_deltas)
        }
        dilution = min(max(initial_model.dilution + dilution / 4, 0), 1)
        model = ToxicityModel(
            initial_model.insults,
            weights,
            initial_model.bias + bias_delta,
            initial_model.gain * exp(gain_delta / 2),
            dilution,
        )
        return _apply_grammar_constraints(model)

    def compute_loss(deltas: np.ndarray) -> float:
        model = apply_deltas(deltas)
        weights = strengths * np.where(
            weight_mask, list(model.weights.values()), 1
        ).prod(axis=1)
        log_odds = model.log_odds(token_counts, text_indices, weights, counts)
        return sample_weights @ np.logaddexp(0, -signs * log_odds) + deltas @ deltas / (
            2 * _PRIOR_STDDEV**2
        )

    deltas = np.zeros(3 + len(weight_names))
    for direction in np.tile(np.eye(len(deltas)), (_NUM_SWEEPS, 1)):
        deltas = min(
            (deltas + step * direction for step in _STEP_SIZES), key=compute_loss
        )
    return apply_deltas(deltas)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
    initial_model: ToxicityModel = ToxicityModel(),
) -> ToxicityModel:
    """Fit ``initial_model`` to at most ``max_rows`` texts from ``sample_labelled_texts``, using their full vocabulary.

    Insults are learned as words or stems, in any language. Weights unused by any labelled clause are unchanged, and
    ``initial_model`` is returned if there are no labels. The result is independent of row order and partitioning.
    """
    spark = docs.sparkSession
    with scratch_tables(spark) as materialize:
        texts = sample_labelled_texts(
            docs, labels, label_column, id_column, text_column, max_rows
        )
        texts_with_ids = texts.selectExpr("xxhash64(text, label) AS text_id", "*")
        sample = materialize(
            texts_with_ids.repartition(get_core_count(spark), "text_id")
        )
        text_count, toxic_count = sample.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if not text_count:
            return initial_model
        model = replace(
            initial_model,
            insults=_fit_insult_lexicon(
                sample, text_count, dict(initial_model.insults)
            ),
        )
        matches = (
            with_toxicity(sample, model)
            .selectExpr(
                "text_id", "label", "toxicity.n_tokens", "inline(toxicity.clauses)"
            )
            .groupBy("text_id", "label", "n_tokens", "pattern", "strength")
            .count()
            .collect()
        )
    matched_labels = list(
        {match["text_id"]: match["label"] for match in matches}.values()
    )
    unmatched_counts = text_count - toxic_count - matched_labels.count(
        0
    ), toxic_count - matched_labels.count(1)
    return _fit_weights(sorted(matches), unmatched_counts, model)
