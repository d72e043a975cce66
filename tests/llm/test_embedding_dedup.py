"""Tests for spherical-cap filters and the embedding similarity join against brute-force references."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from somnigrid.llm import block_join, cap_filters
from somnigrid.llm.cap_filters import CapFilters, CentredFilters, ProductCode
from somnigrid.llm.embedding_dedup import _compute_centres, embedding_components
from tests.llm.support import brute_force_components
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalize(orthogonal)


def test_list_decode_returns_all_directions_above_threshold():
    code = ProductCode.draw([0], 24, 3, 7)
    directions = np.array(
        [
            sum(codewords)
            for codewords in product(
                *(codebook.T for codebook in code.axes @ code.books)
            )
        ]
    )
    vectors = normalize(np.random.default_rng(1).standard_normal((50, 24)))
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1, abs=1e-5)
    assert (
        set(zip(*code.list_decode(vectors, 0.4)))
        == set(zip(*np.nonzero(vectors @ directions.T >= 0.4)))
        != set()
    )


@pytest.mark.parametrize(
    ("dimension", "vector_count"), [(3, 100), (64, 5000), (1024, 10**5)]
)
def test_collision_rate_is_high_at_threshold_and_low_for_unrelated_pairs(
    dimension, vector_count
):
    rng = np.random.default_rng(2)
    filters = CapFilters.with_recall(dimension, vector_count, 0.93, 0.999)
    vectors = normalize(rng.standard_normal((2000, dimension)))

    def compute_collision_rate(other_vectors):
        collisions = set(zip(*filters.passed(vectors))) & set(
            zip(*filters.passed(other_vectors))
        )
        return len({vector_index for vector_index, _ in collisions}) / len(vectors)

    assert compute_collision_rate(rotate_to_cosine(vectors, 0.93, rng)) >= 0.99
    assert dimension == 3 or compute_collision_rate(vectors[::-1]) <= 0.005


@pytest.mark.parametrize("closeness", [0.6, 0.7**0.5, 0.9, 1])
def test_similar_pairs_collide_at_any_distance_from_centre(closeness):
    rng = np.random.default_rng(4)
    axes = np.tile(np.eye(32)[0], (500, 1))
    filters = CentredFilters.with_recall(32, 300, 0.93, 0.999, centre=True)
    vectors = rotate_to_cosine(axes, closeness, rng)
    left_hits, right_hits = (
        set(zip(*filters.passed(side, 0.7**0.5 * axes)))
        for side in (vectors, rotate_to_cosine(vectors, 0.93, rng))
    )
    assert len(
        {vector_index for vector_index, _ in left_hits & right_hits}
    ) >= 0.99 * len(vectors)


def test_clustered_vectors_yield_few_candidate_pairs_and_high_recall(
    spark, monkeypatch
):
    def spy_verified_links(blocks_df, pairs_df, compare):
        size_dfs = [
            blocks_df.selectExpr(f"block AS {side}", f"size(nodes) AS {side}s")
            for side in ("host", "guest")
        ]
        candidate_counts.extend(
            pairs_df.join(size_dfs[0], "host")
            .join(size_dfs[1], "guest")
            .selectExpr("sum(hosts * guests)")
            .first()
        )
        return original_verified_links(blocks_df, pairs_df, compare)

    rng = np.random.default_rng(5)
    original_verified_links = block_join.verified_links
    candidate_counts = []
    monkeypatch.setattr(block_join, "verified_links", spy_verified_links)
    cluster = normalize(
        0.7**0.5 * np.eye(64)[0] + (0.3 / 64) ** 0.5 * rng.standard_normal((2700, 64))
    )
    vectors = np.concatenate([cluster, rotate_to_cosine(cluster[:300], 0.9301, rng)])
    vectors_df = spark.createDataFrame(
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)], SCHEMA
    )
    actual_links = np.array(collect_sorted_tuples(embedding_components(vectors_df)))[
        :, 1
    ]
    expected_links = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.99 * expected_links.sum() > 590
    assert candidate_counts[0] < 0.01 * len(vectors) ** 2 / 2


def test_computes_centre_for_shared_direction_but_not_for_near_duplicate_cluster(spark):
    rng = np.random.default_rng(6)
    axes = np.tile(np.eye(32)[0], (300, 1))
    duplicate_heavy_vectors = [
        *rotate_to_cosine(axes, 0.999, rng),
        *normalize(rng.standard_normal((200, 32))),
    ]
    vectors_by_scope = {
        "shared": 1e200 * rotate_to_cosine(axes, 0.8, rng),
        "flooded": duplicate_heavy_vectors,
    }
    rows = [
        (name, vector.tolist())
        for name, vectors in vectors_by_scope.items()
        for vector in vectors
    ]
    ((scope, centre),) = _compute_centres(
        spark.createDataFrame(rows, ["scope", "vector"]), 0.93
    ).table.collect()
    assert scope == "shared" and centre == pytest.approx(0.8 * axes[0], abs=0.03)


def test_falls_back_to_single_filter_when_recall_is_unreachable(monkeypatch):
    monkeypatch.setattr(cap_filters, "_MOST_CODES", 3)
    vector_indices, filter_ids = CapFilters.with_recall(16, 100, 0.2, 0.999).passed(
        np.concatenate([np.eye(16), -np.eye(16)])
    )
    assert (list(vector_indices), set(filter_ids)) == (list(range(32)), {0})


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(3)
    random_vectors = normalize(rng.standard_normal((60, 32)))
    centre = random_vectors[0]
    chain = [random_vectors[1]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.95, rng))
    vectors = [
        *random_vectors,
        *rotate_to_cosine(random_vectors[10:30], 0.9299, rng),
        *rotate_to_cosine(random_vectors[30:50], 0.97, rng),
        *rotate_to_cosine(np.tile(centre, (80, 1)), 0.995, rng),
        *[centre] * 20,
        *chain,
        centre * 1e200,
        centre[:31],
        centre[:31] * 2,
    ]
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    rows += [rows[5], (None, rows[6][1], 0), (900, rows[0][1], 1)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        *([bad_value, *rows[0][1][1:]] for bad_value in (None, np.nan, np.inf)),
    ]
    isolated_rows = [
        (1000 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)
    ] + [(-1, rows[0][1], None)] * 2

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(np.array(row[1]) / max(row[1])) for row in rows]

    def is_linked(a, b):
        return (
            rows[a][2] == rows[b][2]
            and len(unit_vectors[a]) == len(unit_vectors[b])
            and unit_vectors[a] @ unit_vectors[b] >= 0.93
        )

    expected = [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, (n_links, min_id) in zip(
            ids, brute_force_components(ids, is_linked)
        )
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows]
    vectors_df = spark.createDataFrame(rows + isolated_rows, SCHEMA).selectExpr(
        "*", "1 AS vector", "2 AS kept", "3 AS scope"
    )
    assert Counter(
        collect_sorted_tuples(embedding_components(vectors_df, block_items=9))
    ) == Counter(expected)


def test_threshold_is_inclusive_and_label_column_is_optional(spark):
    vectors_df = spark.createDataFrame(
        [(1, [1.0, 0.0], 1), (2, [4.0, 3.0], None), (3, [0.0, 1.0], 1)], SCHEMA
    )
    result_df = embedding_components(vectors_df, label_column=None, threshold=0.8)
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(spark.createDataFrame([], SCHEMA)).collect() == []
