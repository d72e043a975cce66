"""Evaluate the trained models on held-out subjects. Hand-built inputs are synthetic."""

import numpy as np
import pandas as pd
import pytest

from somnigrid.models import (
    body_states,
    classifiers,
    correction,
    held_out,
    sleep_stages,
)
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    to_pandas,
    make_df,
    collect_sorted_tuples,
)

EXAMPLE_SCHEMA = "subject_id STRING, x DOUBLE, y DOUBLE"


@pytest.fixture(scope="module")
def cohort(data_dir):
    return str(data_dir / "sf0.01")


def mean_recall(y_true, y_pred):
    return (y_true == y_pred).groupby(y_true).mean().mean()


def test_activity_classifier_meets_recall_threshold(spark, cohort):
    actual = to_pandas(classifiers.learn_activity_level(spark, cohort))
    fitbit = run_sql_definition(cohort, "fitbit_table").assign(
        minute_ts=lambda df: df["ts"].dt.floor("min")
    )
    levels = fitbit.groupby(["subject_id", "minute_ts"], as_index=False).agg(
        level_code=("pa_lvl_fitbit_encoded", "max")
    )
    minutes = run_sql_definition(cohort, "minute_movement").drop(columns="movement")
    assert_same_rows(
        actual.drop(columns="predicted_code"), minutes.merge(levels, how="left")
    )
    assert set(actual["predicted_code"]) == {1, 2, 3, 4}
    assert mean_recall(actual["level_code"], actual["predicted_code"]) > 0.65


def test_phase_classifier_meets_recall_threshold(spark, cohort):
    actual = to_pandas(classifiers.learn_phase_classifier(spark, cohort))
    phase_minutes = run_sql_definition(cohort, "minute_movement").merge(
        run_sql_definition(cohort, "phase_bounds")
    )
    phase_minutes = phase_minutes.query(
        "lo < minute_ts < hi and inner_seconds < 12 * 3600"
    )[["subject_id", "minute_ts", "phase"]]
    assert_same_rows(
        actual.drop(columns="predicted_phase"),
        phase_minutes.drop_duplicates(["subject_id", "minute_ts"], keep=False),
    )
    assert mean_recall(actual["phase"], actual["predicted_phase"]) > 0.75


def test_heart_rate_correction_reduces_watch_error_against_ecg(spark, cohort):
    actual = to_pandas(correction.learn_heart_rate_correction(spark, cohort))
    pairs = run_sql_definition(cohort, "reference_pairs").query(
        "source in ('ticwatch', 'fitbit', 'applewatch')"
    )
    assert_same_rows(actual.drop(columns="corrected_bpm"), pairs.drop(columns="error"))
    assert actual["corrected_bpm"].between(40, 200).all()
    assert (
        actual["corrected_bpm"] - actual["reference_bpm"]
    ).abs().mean() < 0.6 * pairs["error"].abs().mean()


def test_subject_labels_do_not_leak_into_own_predictions(spark):
    def sum_predictions_by_subject(held_out_label):
        rows = [
            (f"S{n}", float(x), held_out_label if n == 0 else 2.0 * x + n)
            for n in range(5)
            for x in range(6)
        ]
        predictions_df = held_out.predict_held_out(
            make_df(spark, rows, EXAMPLE_SCHEMA), ["x"], "y", held_out.ridge_regression
        )
        return to_pandas(predictions_df).groupby("subject_id")["prediction"].sum()

    abs_diff = (
        sum_predictions_by_subject(0.0) - sum_predictions_by_subject(500.0)
    ).abs()
    assert abs_diff["S0"] < 1e-9 < abs_diff.max()


def test_single_labelled_subject_yields_predictions_only_for_other_subjects(spark):
    rows = [
        ("taught", 0.0, 2.0),
        ("taught", 0.1, 2.0),
        ("taught", 9.0, 4.0),
        ("taught", 9.1, 4.0),
        ("new", 8.9, None),
    ]
    predictions_df = held_out.predict_held_out(
        make_df(spark, rows, EXAMPLE_SCHEMA),
        ["x"],
        "y",
        held_out.balanced_gaussian_classifier,
    )
    assert collect_sorted_tuples(
        predictions_df.select("subject_id", "prediction").distinct()
    ) == [("new", 4), ("taught", None)]


@pytest.mark.parametrize(
    "learner", [held_out.balanced_gaussian_classifier, held_out.ridge_regression]
)
def test_predicts_with_one_example_per_subject(spark, learner):
    predictions_df = held_out.predict_held_out(
        make_df(spark, [("A", 1.0, 3.0), ("B", 1.0, 2.0)], EXAMPLE_SCHEMA),
        ["x"],
        "y",
        learner,
    )
    assert collect_sorted_tuples(predictions_df.select("subject_id", "prediction")) == [
        ("A", 2),
        ("B", 3),
    ]


def test_body_state_clustering_converges_with_cost_near_kmeans_baseline(spark, cohort):
    actual = to_pandas(body_states.cluster_body_states(spark, cohort))
    fitbit = run_sql_definition(cohort, "fitbit_table").query("40 <= hr_fitbit <= 200")
    rates = fitbit.groupby(
        ["subject_id", fitbit["ts"].dt.floor("min").rename("minute_ts")]
    ).agg(bpm=("hr_fitbit", "median"))
    assert_same_rows(
        actual.drop(columns="state_no"),
        run_sql_definition(cohort, "minute_movement").merge(rates.reset_index()),
    )
    assert actual.groupby("state_no")["bpm"].mean().rank().to_dict() == {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
    }

    features = actual[["movement", "bpm"]]
    points = (features - features.mean()) / features.std(ddof=0)

    def compute_squared_distances(labels):
        return (
            (points.to_numpy()[:, None] - points.groupby(labels).mean().to_numpy()) ** 2
        ).sum(axis=2)

    def compute_baseline_kmeans_cost(seed):
        labels = np.random.default_rng(seed).integers(4, size=len(points))
        for _ in range(40):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    distances = compute_squared_distances(actual["state_no"])
    assert (distances.argmin(axis=1) + 1 == actual["state_no"]).mean() >= 0.995
    assert distances.min(axis=1).sum() <= 1.02 * min(
        map(compute_baseline_kmeans_cost, range(20))
    )


@pytest.mark.parametrize(
    ("rates", "states"),
    [
        ([70.0, 70.0], [1, 1]),
        ([60.0, 70.0, 70.0], [1, 2, 2]),
        ([60.0, 60.001, 60.002, 200.0], [1, 2, 3, 4]),
    ],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_points(
    spark, rates, states
):
    minutes_df = make_df(
        spark, [(rate, 0.1) for rate in rates], "bpm DOUBLE, movement DOUBLE"
    )
    assert [
        row[-1] for row in collect_sorted_tuples(body_states.with_states(minutes_df))
    ] == states


def test_cluster_assignments_are_unchanged_by_replicating_input(spark):
    rng = np.random.default_rng(0)
    points = [(bpm + rng.normal(), 0.1) for bpm in (60, 90, 120) for _ in range(30)] + [
        (150.0, 1e6)
    ]
    for copies in (1, 100):
        states_df = body_states.with_states(
            make_df(spark, points * copies, "bpm DOUBLE, movement DOUBLE")
        )
        assert [row[-1] for row in collect_sorted_tuples(states_df.distinct())] == [
            1
        ] * 30 + [2] * 30 + [3] * 30 + [4]


def test_warns_when_clustering_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(body_states, "_MOST_PASSES", 1)
    with pytest.warns(UserWarning, match="have not settled"):
        body_states.with_states(
            make_df(spark, [(60.0, 0.1), (90.0, 0.2)], "bpm DOUBLE, movement DOUBLE")
        )


def test_recovers_simulated_sleep_stages(spark):
    rng = np.random.default_rng(4)
    true_stages = np.repeat(
        ["wake", "light", "deep", "light", "rem"], [20, 40, 50, 30, 30]
    )
    stage_means = {
        "wake": (0.05, 72, 16),
        "rem": (0.003, 67, 16),
        "light": (0.004, 60, 14),
        "deep": (0.003, 53, 12),
    }
    rows = [
        (
            f"S{subject}",
            epoch,
            *(
                (
                    None
                    if rng.random() < 0.2
                    else mean * rng.normal(1 + subject / 20, 0.03)
                )
                for mean in stage_means[stage]
            ),
        )
        for subject in range(4)
        for epoch, stage in enumerate(true_stages)
    ]
    rows.append(("silent", 0, None, None, None))
    epochs_df = make_df(
        spark,
        rows,
        "subject_id STRING, t BIGINT, movement DOUBLE, bpm DOUBLE, breaths_per_minute DOUBLE",
    )
    actual = to_pandas(sleep_stages.with_stages(epochs_df))
    assert len(actual) == len(rows) and actual["stage"].notna().all()
    assert mean_recall(pd.Series(true_stages[actual["t"]]), actual["stage"]) > 0.9


def test_hypnogram_is_contiguous_and_within_sleeping_phase(spark, cohort):
    actual = to_pandas(sleep_stages.learn_sleep_stages(spark, cohort)).sort_values(
        "epoch_ts"
    )
    assert (
        actual.merge(
            run_sql_definition(cohort, "phase_bounds").query("phase == 'sleeping'")
        )
        .eval("lo < epoch_ts < hi")
        .all()
    )
    assert set(actual.groupby("subject_id")["epoch_ts"].diff().dropna()) == {
        pd.Timedelta(seconds=30)
    }
    stage_means = actual.groupby("stage")[["movement", "bpm"]].mean()
    assert (stage_means["movement"].idxmax(), stage_means["bpm"].idxmin()) == (
        "wake",
        "deep",
    )
