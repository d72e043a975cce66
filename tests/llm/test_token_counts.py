"""Test prefix token counts against the SentencePiece encoding of each prefix."""

import random

import pytest
import sentencepiece

from somnigrid.llm import token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    tokenizer_file,
)


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.PieceVocabulary.load(tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def count():
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file("piece_bpe_32k.model"))
    )
    return lambda text: len(model.encode(text))


def test_prefix_token_counts_match_sentencepiece(spark, vocabulary, count):
    rng = random.Random(0)
    fragments = [
        " ",
        "    ",
        "▁",
        "\r",
        "\n",
        "the",
        "in",
        "ter",
        "nation",
        "al",
        "--",
        "=",
        "1",
        "é",
        "①",
        "中",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(80, 1),
        *("".join(rng.choices(fragments, k=25)) for _ in range(300)),
    ]
    counts_df = token_counts.with_token_counts(
        make_documents_df(spark, texts, "n_tokens", "prefix_tokens"), vocabulary
    )
    for row in collect_sorted_by_id(counts_df):
        text = row["text"] or ""
        assert row["prefix_tokens"] == [
            count(text[:size]) for size in range(len(text) + 1)
        ]
        assert row["n_tokens"] == count(text)
    assert counts_df.columns == [
        "doc_id",
        "text",
        "source",
        "n_tokens",
        "prefix_tokens",
    ]


def test_long_text_is_counted_without_truncation(spark, vocabulary, count):
    text = generate_prose(200_000, 2) + "ab" * 20_000
    assert token_counts.with_token_counts(
        make_documents_df(spark, [text]), vocabulary
    ).first()["n_tokens"] == count(text)


def test_token_budget_expressions_handle_non_monotonic_counts(spark, vocabulary, count):
    text = "the international organization"
    budgets = range(-1, 6)
    prefix_counts = [count(text[:size]) for size in range(len(text) + 1)]
    assert prefix_counts != sorted(prefix_counts)
    counts_df = token_counts.with_token_counts(
        make_documents_df(spark, [text]), vocabulary
    )
    exprs = [
        *map(token_counts.truncated, budgets),
        *map(token_counts.tokens_in_prefix, (-1, 12, 999)),
    ]
    max_lengths = [
        max((size for size, n in enumerate(prefix_counts) if n <= budget), default=0)
        for budget in budgets
    ]
    assert list(counts_df.select(*exprs).first()) == [
        *(text[:size] for size in max_lengths),
        0,
        prefix_counts[12],
        prefix_counts[-1],
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        token_counts.with_token_counts(
            make_documents_df(spark, []), vocabulary
        ).collect()
        == []
    )
