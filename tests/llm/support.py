"""Synthetic text generators, DataFrame builders and reference implementations for the LLM tests."""

import os
import random
from pathlib import Path

import tiktoken

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

# Synthetic texts covering the edge cases that the operators must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "same same",
    "same same",
    "It's  what they'll say:\n\n  'twas 1,234.5 €!  ",
    "naïve 中文没有空格 😀😀  　x\x00y ▁z",
    "<|endoftext|> <s> </s> <0x41>",
    "a" * 3001,
    " " * 100 + "x",
]


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def encode_with_tiktoken(vocabulary, texts):
    """Return the reference token IDs that tiktoken produces for each text."""
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def generate_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(word_count, seed):
    """Generate synthetic text in sentences of ten words."""
    words = generate_words(word_count, seed)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, word_count, 10)
    )


def make_documents_df(spark, texts, *conflicting_columns):
    """Build a documents DataFrame with IDs from 0, a ``source`` column and extra columns to test name collisions."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    return df.selectExpr(
        "*",
        "'web' AS source",
        *(f"'clash' AS `{name}`" for name in conflicting_columns),
    )


def collect_sorted_by_id(df, id_column="doc_id"):
    """Collect the rows as dictionaries, sorted by ID."""
    return sorted(df.toArrow().to_pylist(), key=lambda row: row[id_column])


def brute_force_components(ids, is_linked):
    """Return each row's link count and the minimum ID in its connected component by comparing all pairs."""
    adjacency = [
        [b for b in range(len(ids)) if a != b and is_linked(a, b)]
        for a in range(len(ids))
    ]
    result = []
    for start, neighbours in enumerate(adjacency):
        visited, stack = {start}, [start]
        while stack:
            unvisited = set(adjacency[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        result.append(
            (
                len(neighbours),
                min(
                    (ids[node] for node in visited if ids[node] is not None),
                    default=None,
                ),
            )
        )
    return result
