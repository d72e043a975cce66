"""Tests for contamination detection against a reference edit distance, using synthetic benchmark items."""

import random
from collections import Counter
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from somnigrid.llm.cgk import EditHash, find_closest_passage
from somnigrid.llm.decontamination import with_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
    generate_prose,
)
from tests.support import get_physical_plan, collect_sorted_tuples

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def edit_distances(item, text, allow_any_start):
    """Return the edit distance from ``item`` to each prefix of ``text``.

    If ``allow_any_start`` is true, use the closest passage ending at each position instead.
    """
    row = [0 if allow_any_start else size for size in range(len(text) + 1)]
    for item_word in item:
        next_row = [row[0] + 1]
        for index, text_word in enumerate(text):
            next_row.append(
                min(
                    row[index] + (item_word != text_word),
                    row[index + 1] + 1,
                    next_row[-1] + 1,
                )
            )
        row = next_row
    return row


def apply_random_edits(words, edit_count, rng):
    words = list(words)
    for _ in range(edit_count):
        index, (removed, added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[index : index + removed] = ["other"] * added
    return words


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=6),
    st.lists(st.integers(0, 3), max_size=12),
)
def test_closest_passage_has_minimum_edit_distance(item, text):
    distance, start, end = find_closest_passage(np.array(item), np.array(text))
    assert (
        distance
        == min(edit_distances(item, text, True))
        == edit_distances(item, text[start:end], False)[-1]
    )


def test_shifted_sequences_embed_with_small_hamming_distance():
    words = np.random.default_rng(0).integers(1, 2**64, (200, 101), np.uint64)
    edit_hash = EditHash.draw(np.random.default_rng(1), 100)
    assert (
        np.median(
            (edit_hash.embed(words[:, 1:]) != edit_hash.embed(words[:, :-1])).mean(
                axis=1
            )
        )
        < 0.1
    )


def test_detects_edited_items_without_false_positives(spark):
    rng = random.Random(0)
    items = [generate_words(size, size) for size in range(10, 60, 7)]
    texts = [
        generate_words(n % 3 * 10, -n)
        + apply_random_edits(item, len(item) // 5 + n % 2, rng)
        + generate_words(n % 5, n)
        for item in items
        for n in range(100, 130)
    ]
    pairs = product(enumerate(texts), enumerate(items))
    distances = {
        (doc_id, item_id): min(edit_distances(item, text, True))
        for (doc_id, text), (item_id, item) in pairs
    }
    expected = {
        (doc_id, distance, item_id)
        for (doc_id, item_id), distance in distances.items()
        if distance <= len(items[item_id]) // 5
    }
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )
    flagged_df = with_contamination(
        make_documents_df(spark, list(map(" ".join, texts))), benchmark_df
    )
    actual = {
        row[:3]
        for row in collect_sorted_tuples(
            flagged_df.selectExpr("doc_id", "inline(benchmark_matches)")
        )
    }
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 120
    assert "Exchange" not in get_physical_plan(flagged_df)


def generate_edited_variants(item, rng):
    """Yield variants with a fifth of the words inserted, deleted or substituted, in the hardest layouts to detect."""
    edit_count = len(item) // 5
    start = rng.randint(0, len(item) - edit_count)
    layouts = {
        "stretch": range(start, start + edit_count),
        "opening": range(edit_count),
        "every fifth": range(rng.randrange(5), 5 * edit_count, 5),
    }
    for (layout, indices), (removed, added) in product(
        layouts.items(), [(0, 1), (1, 0), (1, 1)]
    ):
        words = list(item)
        for index in reversed(indices):
            words[index : index + removed] = [f"other{index}"] * added
        yield (layout, removed, added), words


def test_meets_recall_target_for_each_edit_pattern(spark):
    rng = random.Random(1)
    items = [
        generate_words(size, seed)
        for seed, size in enumerate([10, 14, 19, 25, 29, 30, 44, 60, 120, 300] * 12)
    ]
    cases = [
        (item_id, *case)
        for item_id, item in enumerate(items)
        for case in generate_edited_variants(item, rng)
    ]
    texts = [
        " ".join(["filler"] * rng.choice([0, 9]) + words + ["end"] * rng.choice([0, 9]))
        for *_, words in cases
    ]
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )
    rows = collect_sorted_by_id(
        with_contamination(make_documents_df(spark, texts), benchmark_df).select(
            "doc_id", "benchmark_matches.item_id"
        )
    )
    hits_by_pattern = Counter(
        pattern
        for (item_id, pattern, _), row in zip(cases, rows)
        if item_id in row["item_id"]
    )
    assert len(hits_by_pattern) == 9 and min(hits_by_pattern.values()) >= 0.97 * len(
        items
    )


def test_very_long_and_very_short_items(spark):
    long_item = generate_words(5000, 0)
    texts = [
        " ".join(["before", *long_item[:1200], *long_item[2200:]]),
        "a",
        "It is a word.",
    ]
    benchmark_df = spark.createDataFrame(
        [(0, " ".join(long_item)), (1, "A")], ITEM_SCHEMA
    )
    matches_df = with_contamination(
        make_documents_df(spark, texts), benchmark_df
    ).selectExpr("doc_id", "inline(benchmark_matches)")
    assert collect_sorted_tuples(matches_df) == [(0, 1000, 0, 1, 4000), (1, 0, 1, 0, 1)]


def test_falls_back_to_single_hash_key_when_recall_is_unreachable():
    windows = np.random.default_rng(0).integers(1, 2**64, (5, 12), np.uint64)
    assert len(np.unique(EditHash.with_recall(12, 11, 0.99).keys(windows))) == 1


def test_handles_edge_case_items_and_texts_across_multiple_passes(spark):
    item = " ".join(generate_words(20, 1))
    other_item = " ".join(generate_words(12, 2))
    midpoint = item.index(" ", len(item) // 2)
    texts = [
        item[:midpoint],
        item[midpoint:],
        item.upper().replace(" ", "!!\n"),
        f"{generate_prose(100_000, 3)} {item} {item} {other_item}",
        "他说中文没有空格的",
        *EDGE_CASE_TEXTS[:7],
    ]
    benchmark_df = spark.createDataFrame(
        [
            (1, item),
            (1, item),
            (None, other_item),
            (2, None),
            (3, "?!"),
            (4, "中文没有空格"),
        ],
        ITEM_SCHEMA,
    )
    docs_df = make_documents_df(
        spark, texts, "contaminated", "benchmark_matches"
    ).coalesce(1)
    rows = collect_sorted_by_id(
        with_contamination(docs_df, benchmark_df, bytes_per_pass=100)
    )
    assert [
        [tuple(match.values()) for match in row["benchmark_matches"]]
        for row in rows[2:5]
    ] == [
        [(0, 1, 0, 20)],
        [(0, None, 100_040, 12), (0, 1, 100_000, 20)],
        [(0, 4, 2, 6)],
    ]
    assert [row["doc_id"] for row in rows if row["contaminated"]] == [2, 3, 4]
    assert rows == collect_sorted_by_id(with_contamination(docs_df, benchmark_df))


def test_duplicate_rows_get_each_match_once_across_multiple_passes(spark):
    items = [" ".join(generate_words(12, seed)) for seed in range(4)]
    benchmark_df = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    docs_df = make_documents_df(
        spark, [" ".join(items)] * 3 + [None], "key", "row", "found"
    )
    flagged_df = with_contamination(
        docs_df.union(docs_df), benchmark_df, bytes_per_pass=200
    )
    assert flagged_df.columns == [*docs_df.columns, "benchmark_matches", "contaminated"]
    matched_ids = [
        [match["item_id"] for match in row["benchmark_matches"]]
        for row in collect_sorted_by_id(flagged_df)
    ]
    assert matched_ids == [[0, 1, 2, 3]] * 6 + [[]] * 2


def test_empty_tables(spark):
    assert (
        with_contamination(
            make_documents_df(spark, []),
            spark.createDataFrame([(1, "a b")], ITEM_SCHEMA),
        ).collect()
        == []
    )
    assert not with_contamination(
        make_documents_df(spark, ["a b"]), spark.createDataFrame([], ITEM_SCHEMA)
    ).first()["contaminated"]
