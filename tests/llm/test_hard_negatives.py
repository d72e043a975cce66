"""Tests for Strassen multiplication, top-k heaps and hard-negative mining against brute-force references."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from somnigrid.llm import strassen
from somnigrid.llm.hard_negatives import mine_hard_negatives
from somnigrid.llm.heaps import HEAP_TYPE, Heaps, merge_heaps
from tests.support import get_physical_plan, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def reference_triples(rows, anchor_modulus):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triples = []
    for anchor_id, anchor, anchor_label in (
        row for row in quantized if row[0] % anchor_modulus == 0
    ):
        scored = sorted(
            (-sum(map(int.__mul__, anchor, vector)), vec_id, label)
            for vec_id, vector, label in quantized
        )
        positives = [
            (vec_id, -sort_key)
            for sort_key, vec_id, label in scored
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -sort_key)
            for sort_key, vec_id, label in scored
            if label != anchor_label
        ]
        for positive_id, positive_score in positives[:5]:
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if 30 * positive_score <= 100 * score <= 90 * positive_score
            ]
            triples += [
                (anchor_id, positive_id, rank, negative[0], positive_score, negative[1])
                for rank, negative in enumerate(hard_negatives[:10], 1)
            ]
    return sorted(triples)


@settings(deadline=None)
@given(
    st.integers(0, 20),
    st.integers(0, 20),
    st.integers(0, 20),
    st.sampled_from([10, 2**62]),
)
def test_strassen_matches_numpy_for_any_shape_and_on_overflow(
    n_rows, inner_dim, n_columns, max_value
):
    left, right = (
        np.random.default_rng(n_rows).integers(
            -max_value, max_value, (inner_dim, outer_dim)
        )
        for outer_dim in (n_rows, n_columns)
    )
    assert np.array_equal(strassen.multiply(left.T, right, leaf_size=2), left.T @ right)


def test_strassen_uses_seven_products_per_recursion_step(monkeypatch):
    leaf_shapes = []
    monkeypatch.setattr(
        np,
        "einsum",
        lambda _, left, right: leaf_shapes.append(left.shape) or left @ right,
    )
    strassen.multiply(np.ones((101, 64), np.int64), np.ones((64, 99), np.int64))
    assert leaf_shapes == [(26, 16)] * 49


@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(-3, 3)), max_size=60),
    st.integers(1, 8),
    st.integers(1, 9),
)
def test_heaps_keep_top_k_entries_regardless_of_batching(candidates, k, n_batches):
    entries = np.array(
        [(heap, score, -index) for index, (heap, score) in enumerate(candidates)],
        np.int64,
    ).reshape(-1, 3)
    heaps = Heaps(3, k)
    for batch in np.array_split(entries, n_batches):
        heaps.offer(*batch.T)
    for heap_index, actual in enumerate(heaps.to_arrow().to_pylist()):
        expected = sorted(
            (-score, entry_id)
            for heap, score, entry_id in entries
            if heap == heap_index
        )[:k]
        assert sorted((-entry["score"], entry["id"]) for entry in actual) == expected


def test_merges_heaps_across_multiple_levels(spark):
    heap_expr = (
        f"CAST(array(struct(id % 5, id), struct(-1L, id)) AS {HEAP_TYPE}) AS heap"
    )
    partial_heaps_df = spark.range(20).selectExpr(
        "'only' AS key", "id AS part", heap_expr
    )
    assert collect_sorted_tuples(
        merge_heaps(partial_heaps_df, ["key"], 5, 20, fan_in=3).select("heap.id")
    ) == [([4, 9, 14, 19, 3],)]


@pytest.mark.parametrize(
    ("width", "steps", "block_values"), [(37, 1000, 1 << 21), (3, 2, 150)]
)
def test_triples_match_brute_force_with_ties_and_label_skew(
    spark, width, steps, block_values
):
    rng = random.Random(width)
    rows = [
        (
            vec_id,
            [rng.randint(-steps, steps) / steps for _ in range(width)],
            rng.choice([*range(11), *[0] * 11]),
        )
        for vec_id in range(-40, 1200 if width > 3 else 200)
    ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    triples_df = mine_hard_negatives(
        vectors_df, expr("vec_id % 4 = 0"), block_values=block_values
    )
    assert collect_sorted_tuples(triples_df) == reference_triples(rows, 4) != []
    assert "CartesianProduct" not in get_physical_plan(
        triples_df
    ) and "BroadcastNestedLoopJoin" not in get_physical_plan(triples_df)


def test_negative_score_bounds_are_inclusive(spark):
    rows = [
        (0, [1.0], "a"),
        (1, [100.0], "a"),
        *((score, [score + 0.9], "b") for score in (29, 30, 90, 91)),
    ]
    vectors_df = spark.createDataFrame(
        rows, "key INT, values ARRAY<FLOAT>, class STRING"
    )
    triples_df = mine_hard_negatives(
        vectors_df,
        expr("key = 0"),
        scale=1,
        id_column="key",
        vector_column="values",
        label_column="class",
    )
    assert collect_sorted_tuples(triples_df) == [
        (0, 1, 1, 90, 100, 90),
        (0, 1, 2, 30, 100, 30),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [
        (0, [1.0, 1.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [0.0, 0.0], 1),
        (3, [-1.0, 0.0], 1),
        (4, [0.5], 2),
        (5, [], 2),
        (6, [-0.5, 0.0], 2),
        (7, [1e6, 1e6], 1),
        (8, [1e6, 0.0], 2),
        (10, [1.0, 1.0], 3),
    ]
    excluded_rows = [
        (None, [0.5], 2),
        (20, None, 2),
        (21, [0.5], None),
        (4, [0.6], 2),
        valid_rows[0],
        valid_rows[1],
    ]
    excluded_rows += [
        (30 + index, [0.5, bad_value], 1)
        for index, bad_value in enumerate([None, math.nan, math.inf, 1e30])
    ]
    vectors_df = spark.createDataFrame(
        valid_rows + excluded_rows, VECTOR_SCHEMA
    ).selectExpr("*", "1 AS id", "2 AS heap", "3 AS rank")
    assert collect_sorted_tuples(
        mine_hard_negatives(vectors_df, expr("vec_id % 10 = 0"))
    ) == reference_triples(valid_rows, 10)
    assert len(reference_triples(valid_rows, 10)) == 3
    assert mine_hard_negatives(vectors_df, lit(False)).collect() == []
    assert mine_hard_negatives(vectors_df.limit(0), lit(True)).collect() == []
