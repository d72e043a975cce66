"""Tests for the grouped prefix-filter Jaccard join against a brute-force comparison of all pairs."""

import random
import re
import string
from collections import Counter
from fractions import Fraction

import pytest

from somnigrid.llm import block_join
from somnigrid.llm.components import connected_components
from somnigrid.llm.jaccard_join import drop_near_duplicates, jaccard_components
from somnigrid.operators.lookup import BROADCAST_THRESHOLD_KEY
from somnigrid.session import scoped_settings
from somnigrid.storage import scratch_tables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_df,
    generate_words,
)
from tests.support import get_physical_plan, collect_sorted_tuples

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def apply_random_edits(words, edit_count, rng):
    words = list(words)
    for _ in range(edit_count):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            ["x", f"u{rng.random()}"], k=rng.randint(0, 1)
        )
    return words


def build_corpus():
    """Build ``(doc_id, text)`` rows for the deduplication tests.

    Includes large clusters of exact and near duplicates, a chain of successive edits,
    a shared passage, pairs exactly at the threshold and very long texts.
    """
    rng = random.Random(0)
    base_doc = generate_words(120, 1)
    shared_passage = generate_words(60, 2)
    long_doc = generate_words(30_000, 3)
    chain = [generate_words(150, 4)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    numbered_words = [f"w{number}" for number in range(24)]
    word_lists = [
        *[base_doc] * 30,
        *(apply_random_edits(base_doc, rng.randint(1, 5), rng) for _ in range(120)),
        *([*base_doc, f"serial{number}"] for number in range(10)),
        *chain,
        *(shared_passage + generate_words(size, size) for size in range(1, 25)),
        *(numbered_words[:size] for size in (19, 20, 23, 24)),
        long_doc,
        apply_random_edits(long_doc, 50, rng),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "same\x0bSAME ",
        *map(" ".join, word_lists),
    ]
    return [
        *enumerate(texts),
        (3, "one"),
        (None, "one"),
        (None, "alone"),
        (4, "another text under this id"),
    ]


def brute_force_jaccard_join(rows, width, threshold):
    """Return each row's ID, shingle count, component ID and link count by comparing all pairs."""
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], width) for row in rows]

    def is_linked(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and Fraction(
            overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ) >= Fraction(threshold)

    return [
        (doc_id, len(shingle_set), min_id, n_links)
        for doc_id, shingle_set, (n_links, min_id) in zip(
            ids, shingle_sets, brute_force_components(ids, is_linked)
        )
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_items"), [(4, "0.85", 512), (5, "0.8", 7)]
)
def test_links_and_components_match_brute_force(spark, width, threshold, block_items):
    rows = build_corpus()
    expected = brute_force_jaccard_join(rows, width, threshold)
    docs_df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").selectExpr(
        "*", "1 AS id", "2 AS component_id"
    )
    result_df = jaccard_components(
        docs_df,
        shingle_words=width,
        threshold=float(threshold),
        block_items=block_items,
    )
    assert Counter(collect_sorted_tuples(result_df)) == Counter(expected)


def test_linking_large_clusters_first_preserves_components(spark):
    rows = build_corpus()
    expected = {
        row
        for row, (doc_id, _, min_id, _) in zip(
            rows, brute_force_jaccard_join(rows, 5, "0.8")
        )
        if doc_id == min_id
    }
    deduped_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING"),
        block_items=3,
        flood_from=3,
    )
    assert Counter(collect_sorted_tuples(deduped_df)) == Counter(expected)


def test_large_cluster_avoids_pairwise_block_comparisons(spark, monkeypatch):
    original_verified_links = block_join.verified_links
    pairs_per_block = []

    def spy_verified_links(blocks_df, pairs_df, compare):
        pairs_per_block.append(pairs_df.count() / blocks_df.count())
        return original_verified_links(blocks_df, pairs_df, compare)

    monkeypatch.setattr(block_join, "verified_links", spy_verified_links)
    words = generate_words(400, 0)
    texts = [" ".join(words[:index] + words[index + 1 :]) for index in range(400)]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, texts), block_items=4, flood_from=8
    )
    assert collect_sorted_tuples(deduped_df.select("doc_id")) == [(0,)]
    assert sum(pairs_per_block) < 10 and pairs_per_block[-1] <= 1


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = " ".join(generate_words(100, 0))
    docs_df = make_documents_df(
        spark, [text + " more", text, "other", None, ""], "key", "row", "fingerprint"
    )
    deduped_df = drop_near_duplicates(docs_df.union(docs_df))
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df) == collect_sorted_tuples(
        docs_df.filter("doc_id != 1")
    )


def test_unique_ids_avoid_extra_shuffle_and_rehashing(spark):
    deduped_df = drop_near_duplicates(
        spark.range(4).selectExpr("id AS doc_id", "string(id % 3) AS text")
    )
    assert "hashpartitioning" not in get_physical_plan(
        deduped_df
    ) and "sha2" not in get_physical_plan(deduped_df)
    assert collect_sorted_tuples(deduped_df) == [(0, "0"), (1, "1"), (2, "2")]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_null_and_duplicate_ids_resolve_identically_with_and_without_broadcast(
    spark, broadcast_limit
):
    expected = [(1, "a", 0), (1, "b", 0), (2, "c", 0), (4, "d", 0), (None, "e", 0)]
    duplicates = [
        (1, "a", 1),
        (2, "a", 0),
        (3, "b", 0),
        (5, "d", 0),
        (5, "d", 0),
        (None, "d", 0),
        (None, "e", 1),
    ]
    docs_df = spark.createDataFrame(
        duplicates + expected, "doc_id BIGINT, text STRING, id INT"
    )
    with scoped_settings(spark, {BROADCAST_THRESHOLD_KEY: broadcast_limit}):
        assert collect_sorted_tuples(drop_near_duplicates(docs_df)) == expected


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []


def test_finds_components_spanning_multiple_partitions(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [
        *((max(pair), min(pair)) for pair in zip(path, path[1:])),
        *((node, 100) for node in range(101, 120)),
    ]
    with scratch_tables(spark) as materialize:
        edges_df = spark.createDataFrame(
            sorted(edges), "node BIGINT, root BIGINT"
        ).repartition(4)
        actual = collect_sorted_tuples(
            connected_components(edges_df, materialize, at_once=5)
        )
    assert actual == [
        *((node, 0) for node in range(1, 24)),
        *((node, 100) for node in range(101, 120)),
    ]
