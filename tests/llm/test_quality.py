"""Test text statistics against known values, trees against a reference traversal, and the classifier on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from somnigrid.llm.boosted_trees import BoostingParams, fit_forest
from somnigrid.llm.labelled import sample_labelled_texts
from somnigrid.llm.quality import (
    STATISTICS,
    fit_quality,
    compute_text_statistics,
    with_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
    generate_prose,
)
from tests.support import collect_sorted_tuples


def generate_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    words = generate_words(40 + seed % 90, seed)
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:9] * 9)),
    ][seed % 3]


def test_text_statistics_are_independent_of_other_rows_in_batch():
    text = "A b b b b.\nNO!! 12 #\nNO!! 12 #"
    single_stats, batch_stats = compute_text_statistics(
        pa.array([text])
    ), compute_text_statistics(pa.array(["x A", text, "", "# b"]))
    assert (single_stats[0] == batch_stats[1]).all() and not batch_stats[2].any()
    actual = dict(zip(STATISTICS, single_stats[0]))
    expected_counts = dict(
        distinct_words=6,
        commonest_word=3,
        stuttered_words=2,
        shouted_words=2,
        letterless_words=4,
    )
    assert {name: actual[name] * 11 for name in expected_counts} == pytest.approx(
        expected_counts
    )
    assert (actual["repeated_lines"], actual["repeated_triples"]) == pytest.approx(
        (1 / 3, 1 / 9)
    )


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    points = np.random.default_rng(0).uniform(-1, 1, (3000, 3))
    labels = (points[:, 0] ** 2 + points[:, 1] ** 2 < 0.5).astype(int)
    forest = fit_forest(points[:2000], labels[:2000], BoostingParams(feature_share=1))
    scores = forest.probabilities(points[2000:])
    assert ((scores > 0.5) == labels[2000:]).mean() > 0.96

    def get_leaf_value(point, tree, node=0):
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        goes_right = point[forest.features[tree, node]] > forest.thresholds[tree, node]
        return get_leaf_value(point, tree, 2 * node + 1 + goes_right)

    trees = range(len(forest.leaves))
    margins = [
        forest.base + sum(get_leaf_value(point, tree) for tree in trees)
        for point in points[2000:2020]
    ]
    assert scores[:20] == pytest.approx(1 / (1 + np.exp(-np.array(margins))))


def test_classifies_held_out_texts_and_scores_edge_cases(spark):
    texts = [
        generate_prose(30 + seed, seed) if seed % 4 else generate_corrupted_text(seed)
        for seed in range(300)
    ]
    docs_df = make_documents_df(
        spark,
        [*texts, *EDGE_CASE_TEXTS, generate_prose(100_000, 0)],
        "quality_score",
        "label",
    )
    labels_df = spark.range(200).selectExpr(
        "id AS doc_id", "int(id % 4 > 0) AS quality"
    )
    scores = [
        row["quality_score"]
        for row in collect_sorted_by_id(
            with_quality(docs_df, fit_quality(docs_df, labels_df))
        )
    ]
    assert [score >= 0.3 for score in scores[200:300]] == [
        seed % 4 > 0 for seed in range(200, 300)
    ]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[300] == scores[301]
        and scores[304] == scores[305]
    )


def test_null_and_empty_texts_are_scored_with_all_statistics_at_zero(spark):
    points = np.repeat([[0.0], [1.0]], 100, axis=0) * np.ones(len(STATISTICS))
    for is_good in (0, 1):
        forest = fit_forest(
            points, np.repeat([is_good, 1 - is_good], 100), BoostingParams()
        )
        scores = [
            row["quality_score"]
            for row in collect_sorted_by_id(
                with_quality(make_documents_df(spark, [None, ""]), forest)
            )
        ]
        assert (
            scores
            == list(forest.probabilities(points[:2]))
            == pytest.approx([is_good] * 2, abs=0.1)
        )


def test_sample_respects_size_limit_and_excludes_invalid_labels(spark):
    docs_df = make_documents_df(spark, ["a", "a", None, "c", "d", "e"])
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 0),
        (3, None),
        (4, 0),
        (4, 1),
        (5, 7),
        (None, 1),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id BIGINT, quality INT")
    assert collect_sorted_tuples(
        sample_labelled_texts(
            docs_df.union(docs_df), labels_df, "quality", "doc_id", "text", 3
        )
    ) == [("", 0), ("a", 1)]
    assert (
        sample_labelled_texts(
            docs_df, labels_df, "quality", "doc_id", "text", 1
        ).count()
        == 1
    )


def test_score_defaults_to_one_half_without_labels(spark):
    forest = fit_quality(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id BIGINT, quality INT"),
    )
    assert (
        with_quality(make_documents_df(spark, ["a"]), forest).first()["quality_score"]
        == 0.5
    )
    assert with_quality(make_documents_df(spark, []), forest).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_decision_stump_selects_highest_gain_split(seed):
    rng = np.random.default_rng(seed)
    params = BoostingParams(trees=1, depth=1, feature_share=1)
    points = rng.integers(0, 8, (200, 4)).astype(float)
    labels = rng.integers(0, 2, 200)
    forest = fit_forest(points, labels, params)
    base_prob = 1 / (1 + np.exp(-forest.base))

    def compute_split_gain(feature, threshold):
        masks = [
            (points[:, feature] > threshold) == is_right for is_right in (False, True)
        ]
        hessians = [
            mask.sum() * base_prob * (1 - base_prob) + params.leaf_penalty
            for mask in masks
        ]
        return sum(
            (labels[mask] - base_prob).sum() ** 2 / hessian
            for mask, hessian in zip(masks, hessians)
        )

    best_gain = max(
        compute_split_gain(feature, threshold)
        for feature in range(4)
        for threshold in range(8)
    )
    assert compute_split_gain(
        forest.features[0, 0], forest.thresholds[0, 0]
    ) == pytest.approx(best_gain)
