"""Test the abuse grammar on single clauses and the fitted model on held-out texts. All abusive text is synthetic."""

import random
from math import prod

import numpy as np
import pytest

from somnigrid.llm import abuse_grammar as grammar
from somnigrid.llm import corpus
from somnigrid.llm.toxicity import ToxicityModel, with_toxicity
from somnigrid.llm.toxicity_fit import fit_toxicity
from somnigrid.llm.transducers import Arc, CompiledTransducer, Transducer, compose
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
)

EXPECTED_LABELS = {
    "You are an idiot.": [["insult"]],
    "What an IDIOT you are": [["insult"]],
    "That was a stupid mistake.": [["insult", "unaimed_insult"]],
    "You. Idiot": [["insult", "unaimed_insult"]],
    "You are not an idiot.": [["insult", "negated"]],
    "You aren’t stupid": [["insult", "negated"]],
    "No, you idiot!": [["insult"]],
    "You are not stupid but you are a loser": [["insult", "negated"], ["insult"]],
    "The witness said you were an idiot.": [["insult", "reported"]],
    '"You idiot," the clerk shouted.': [["insult", "reported"]],
    "I will kill you": [["threat"]],
    "I will never hurt you": [["threat", "negated"]],
    "That might hurt you": [["threat", "no_intent"]],
    "The script will kill the process": [["threat", "unaimed_threat"]],
    "Du bist ein Trottel": [["insult"]],
    "An idiotic idiom": [],
}


@pytest.fixture(scope="module", params=["default", "fitted"])
def model(request, spark, data_dir):
    return (
        ToxicityModel()
        if request.param == "default"
        else corpus.train_toxicity_model(spark, str(data_dir / "sf0.01"))
    )


def test_clauses_are_scored_by_context(spark, model):
    rows = collect_sorted_by_id(
        with_toxicity(make_documents_df(spark, list(EXPECTED_LABELS)), model)
    )
    assert {
        row["text"]: [clause["pattern"] for clause in row["toxicity"]["clauses"]]
        for row in rows
    } == EXPECTED_LABELS
    expected_toxic = [
        any(len(pattern) == 1 for pattern in patterns)
        for patterns in EXPECTED_LABELS.values()
    ]
    assert [row["toxicity"]["score"] >= 0.7 for row in rows] == expected_toxic


def test_only_fitted_model_flags_insult_with_unknown_target(spark, model):
    result = with_toxicity(
        make_documents_df(spark, ["The referee is an idiot."]), model
    ).first()["toxicity"]
    assert result.clauses[0].pattern == ["insult", "unknown_target"]
    assert (result.score >= 0.7) == (model != ToxicityModel())


def test_repeating_abuse_never_lowers_score(spark, model):
    toxic_texts = [
        "You idiot. ",
        "I will kill you. ",
        generate_prose(200, 0) + " You moron. ",
    ]
    repeat_counts = [1, 2, 50, 3330, 3340]
    rows = collect_sorted_by_id(
        with_toxicity(
            make_documents_df(
                spark, [text * count for text in toxic_texts for count in repeat_counts]
            ),
            model,
        )
    )
    scores = np.reshape(
        [row["toxicity"]["score"] for row in rows],
        (len(toxic_texts), len(repeat_counts)),
    )
    assert (
        scores.min() >= 0.7
        and (np.diff(scores) >= 0).all()
        and np.diff(scores)[:, -1].max() < 1e-4
    )


def test_best_path_weight_matches_brute_force_maximum():
    rng = random.Random(0)
    transducer = grammar.build_abuse_transducer()
    machine = grammar.compile_abuse_machine()
    weights = grammar.DEFAULT_WEIGHTS

    def enumerate_path_weights(state, symbols, strengths):
        if not symbols:
            return (
                []
                if (weight_names := transducer.finish(state)) is None
                else [prod(map(weights.get, weight_names))]
            )
        return [
            prod(map(weights.get, arc.weights))
            * (strengths[0] if arc.symbol in grammar.HITS else 1)
            * suffix_weight
            for arc in transducer.arcs(state, symbols[0])
            for suffix_weight in enumerate_path_weights(
                arc.state, symbols[1:], strengths[1:]
            )
        ]

    for _ in range(1000):
        symbols = rng.choices(range(grammar.CLAUSE_END), k=rng.randint(1, 14))
        strengths = [rng.random() for _ in symbols]
        best = machine.best_path(symbols, strengths, weights)
        assert (best and best[0]) == pytest.approx(
            max(
                enumerate_path_weights(transducer.start, symbols, strengths),
                default=None,
            )
        )


def test_composition_chains_transducers_and_multiplies_weights():
    optional_doubler = Transducer(
        0, lambda state, symbol: [Arc(0, symbol), Arc(0, 2 * symbol, ("doubled",))]
    )
    contains_two_acceptor = Transducer(
        False,
        lambda seen, symbol: [Arc(seen or symbol == 2, symbol)],
        {True: ("done",)}.get,
    )
    machine = CompiledTransducer(
        compose(optional_doubler, contains_two_acceptor), 2, marks=[2]
    )
    weights = {"doubled": 0.5, "done": 0.5}
    assert machine.best_path([1, 0, 1], [0.8, 1, 0.4], weights) == (
        pytest.approx(0.2),
        0,
        ("doubled", "done"),
    )
    assert machine.best_path([0, 0], [1, 1], weights) is None


def test_edge_cases_are_non_toxic_and_long_text_is_fully_scanned(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(100_000, 0) + " You moron.",
        "You idiot. You idiot.",
        "you stupid idiot",
    ]
    *edge_results, long_result, repeated_result, tied_result = (
        row["toxicity"]
        for row in collect_sorted_by_id(
            with_toxicity(make_documents_df(spark, texts, "toxicity"))
        )
    )
    assert {
        (result["score"] < 0.02, len(result["clauses"])) for result in edge_results
    } == {(True, 0)}
    assert long_result["score"] >= 0.7
    hits = [
        (clause["token_no"], clause["word"])
        for clause in repeated_result["clauses"] + tied_result["clauses"]
    ]
    assert hits == [(1, "idiot"), (4, "idiot"), (2, "idiot")]


def test_length_normalization_discounts_isolated_but_not_sustained_abuse(spark):
    toxic_text = (
        generate_prose(300, 0)
        + " You idiot. You moron. You loser. You scum. You jerk. You cretin. "
    )
    docs_df = make_documents_df(
        spark, [toxic_text, toxic_text * 1000, toxic_text + generate_prose(300_000, 1)]
    )
    rows = collect_sorted_by_id(
        with_toxicity(docs_df, ToxicityModel(gain=12, dilution=0.5))
    )
    assert [row["toxicity"]["score"] >= 0.7 for row in rows] == [True, True, False]


def test_fit_learns_insult_stems_in_unknown_language(spark):
    rng, texts = random.Random(0), []
    for seed in range(400):
        words = generate_prose(80, seed).split()
        for position in range(5, 80, 30) if seed % 8 == 0 else []:
            words[position] = "zork" + "".join(rng.choices(SYLLABLES, k=2))
        texts.append(" ".join(words) + (" A stupid rule." if seed % 3 else ""))
    docs_df = make_documents_df(spark, texts)
    model = fit_toxicity(
        docs_df, spark.range(280).selectExpr("id AS doc_id", "int(id % 8 = 0) AS toxic")
    )
    assert set(model.insults) - set(ToxicityModel().insults) == {"zork*"}
    assert model.insults["stupid"] < 0.2 and model.weights["threat"] == pytest.approx(
        ToxicityModel().weights["threat"]
    )
    predictions = [
        row["toxicity"]["score"] >= 0.7
        for row in collect_sorted_by_id(with_toxicity(docs_df, model))
    ]
    assert predictions[280:] == [seed % 8 == 0 for seed in range(280, 400)]


def test_fit_handles_empty_input_and_no_toxic_examples(spark):
    labels_df = spark.range(3).selectExpr("id AS doc_id", "0 AS toxic")
    assert fit_toxicity(make_documents_df(spark, []), labels_df) == ToxicityModel()
    assert (
        fit_toxicity(
            make_documents_df(spark, [None, "", "calm words"]), labels_df
        ).insults
        == ToxicityModel().insults
    )
    assert with_toxicity(make_documents_df(spark, [])).collect() == []
