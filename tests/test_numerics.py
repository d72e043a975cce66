"""Compare numerical jobs that SQL cannot express with brute-force implementations. All recordings are synthetic."""

import itertools
import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from somnigrid.audits import profiles
from somnigrid.heart_rate import curves
from somnigrid.models import (
    accelerometer_calibration,
    bootstrap,
    device_calibration,
    reliability,
)
from somnigrid.models.sphere_fit import fit_spheres
from somnigrid.physiology import exercise, pulse, variability
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    epoch_seconds,
    to_pandas,
    micros,
    make_df,
    collect_sorted_tuples,
    write_study,
)

E = epoch_seconds(datetime(2024, 5, 1, 9, 59, 50))


def iter_channel_runs(
    study_dir, channel, max_gap_s, min_reading=-math.inf, max_reading=math.inf
):
    samples = run_sql_definition(study_dir, "channel_samples").dropna(
        subset=["ts", "reading"]
    )
    samples = samples[
        (samples["channel"] == channel)
        & samples["reading"].between(min_reading, max_reading)
    ]
    for subject, rows in (
        samples.groupby(["subject_id", "ts"], as_index=False)["reading"]
        .min()
        .groupby("subject_id")
    ):
        for _, run in rows.groupby(
            (rows["ts"].diff().dt.total_seconds() > max_gap_s).cumsum()
        ):
            yield subject, run.assign(
                s=(run["ts"] - run["ts"].iloc[0]).dt.total_seconds()
            )


def test_variability_spectrum_matches_lomb_scargle_periodogram(spark, awkward_study):
    expected = []
    for subject, run in iter_channel_runs(awkward_study, "Ibi", 5, 0.3, 1.5):
        t, y, power = (
            run["s"].to_numpy(),
            (run["reading"] - run["reading"].mean()).to_numpy(),
            {},
        )
        for k in range(8, 81):
            w = 2 * np.pi * k / 200
            angle = (
                w * t - np.arctan2(np.sin(2 * w * t).sum(), np.cos(2 * w * t).sum()) / 2
            )
            power[k] = (
                sum(
                    (y @ basis) ** 2 / (basis @ basis)
                    for basis in (np.cos(angle), np.sin(angle))
                )
                / 2
            )
        lf_hf_ratio = sum(power[k] for k in range(8, 30)) / sum(
            power[k] for k in range(30, 81)
        )
        if t[-1] >= 120:
            expected.append(
                (
                    subject,
                    *run["ts"].iloc[[0, -1]],
                    len(t),
                    lf_hf_ratio,
                    0.3 * max(range(30, 81), key=power.get),
                )
            )
    actual = to_pandas(variability.variability_spectrum(spark, awkward_study))
    assert_same_rows(
        actual, pd.DataFrame(expected, columns=actual.columns), tolerance=1e-8
    )
    assert set(actual["breaths_per_minute"]) == {15}


def test_pulse_rate_is_integer_bpm_with_peak_magnitude(spark, awkward_study):
    expected = []
    for subject, run in iter_channel_runs(awkward_study, "Bvp", 0.3):
        for window_no, window in run.groupby(run["s"] // 8):
            t, y = (
                window["s"] - 8 * window_no,
                window["reading"] - window["reading"].mean(),
            )
            magnitudes = {
                rate: abs((y * np.exp(-2j * np.pi * t * rate / 60)).sum())
                for rate in range(40, 201)
            }
            peak_bpm = max(magnitudes, key=magnitudes.get)
            start = run["ts"].iloc[0] + pd.Timedelta(seconds=8 * window_no)
            expected += (
                [(subject, start, len(y), peak_bpm, 2 * magnitudes[peak_bpm] / len(y))]
                if len(y) >= 480
                else []
            )
    actual = to_pandas(pulse.pulse_rate_from_waveform(spark, awkward_study))
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))
    assert set(actual["pulse_bpm"]) == {72}


def test_beats_are_detected_once_and_rejected_during_wrist_motion(spark, tmp_path):
    rng = np.random.default_rng(1)
    beats = np.cumsum(rng.uniform(0.8, 1.2, 20))
    seconds = np.array(
        [
            n / 64
            for n in range(int(64 * (beats[-1] + 0.7)))
            if not beats[4] + 0.6 < n / 64 < beats[7] - 0.3
        ]
    )
    peaks = [(beats, 100), (beats + 0.35, 35)]
    waveform = sum(
        height * np.exp(-(((seconds[:, None] - peak_times) / 0.1) ** 2)).sum(axis=1)
        for peak_times, height in peaks
    )
    samples = [
        ("S", "f", "Bvp", E + s, None, y + rng.normal(0, 2))
        for s, y in zip(seconds, waveform)
    ]
    motion_rows = [
        (
            "S",
            "f",
            E + n / 32,
            None,
            0.0,
            0.0,
            128.0 + (60 * (n % 2) if n >= 15 * 32 else 0),
        )
        for n in range(800)
    ]
    dirty_rows = [
        ("S", "f", "Bvp", None, None, 500.0),
        ("S", "f", "Bvp", E + 1.01, None, math.nan),
        *samples[:100],
    ]

    study_dir = write_study(
        tmp_path, empatica_channels=samples + dirty_rows, empatica_acc=motion_rows
    )
    actual = to_pandas(pulse.pulse_beat_detection(spark, study_dir)).sort_values(
        "beat_ts"
    )
    times = micros(actual["beat_ts"]) / 1e6 - E
    expected_times = np.delete(beats, [5, 6])
    assert times == pytest.approx(expected_times, abs=0.03)
    assert actual["interval_s"].isna().to_numpy().nonzero()[0].tolist() == [0, 5]
    assert actual["is_accepted"].tolist() == (times < 15).tolist()


def test_smoothed_heart_rate_has_zero_loss_gradient(spark, awkward_study):
    observed = (
        run_sql_definition(awkward_study, "watch_seconds")
        .groupby(["subject_id", "ts"], as_index=False)["bpm"]
        .agg(["sum", "size"])
    )
    actual = (
        to_pandas(curves.smooth_heart_rate(spark, awkward_study))
        .merge(observed, how="outer")
        .sort_values("ts")
    )
    assert actual["source_count"].equals(actual["size"])
    for _, series in actual.groupby("subject_id"):
        x = series["smooth_bpm"].to_numpy()
        slopes = np.concatenate(
            [[0], np.diff(x) / (np.diff(micros(series["ts"])) / 1e6), [0]]
        )
        assert (
            np.abs((series["sum"] - series["size"] * x) / 25 + np.diff(slopes)).max()
            < 1e-9
        )


def max_interpolation_error(times, values, vertex_indices):
    return np.abs(
        np.interp(times, times[vertex_indices], values[vertex_indices]) - values
    ).max()


def assert_minimal_simplification(times, values, vertex_indices):
    assert (vertex_indices[0], vertex_indices[-1]) == (0, len(times) - 1)
    assert max_interpolation_error(times, values, vertex_indices) <= 2 + 1e-6
    assert all(
        max_interpolation_error(times, values, np.delete(vertex_indices, n)) > 2
        for n in range(1, len(vertex_indices) - 1)
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 4), st.integers(-3, 3)), min_size=1, max_size=30)
)
def test_simplified_curve_is_within_tolerance_without_redundant_vertices(steps):
    times, values = np.cumsum(steps, axis=0).T
    assert_minimal_simplification(
        times,
        values,
        np.array(curves.simplify_curve(times.tolist(), values.tolist(), 2)),
    )


def test_each_polar_trace_is_simplified_within_tolerance(spark, awkward_study):
    points = (
        run_sql_definition(awkward_study, "polar_samples")
        .query("40 <= hr_polarh10 <= 200")
        .sort_values("ts")
    )
    actual = to_pandas(curves.simplify_heart_rate_trace(spark, awkward_study))
    joined = points.merge(actual, how="left")
    assert (
        joined["bpm"].count() == len(actual)
        and joined.dropna().eval("bpm == hr_polarh10").all()
    )
    for _, trace in joined.groupby("source_file"):
        assert_minimal_simplification(
            trace["sample_no"].to_numpy(),
            trace["hr_polarh10"].to_numpy(),
            np.flatnonzero(trace["bpm"].notna()),
        )


def min_segmentation_cost(values):
    min_costs = [0.0]
    for end in range(1, len(values) + 1):
        min_costs.append(
            min(
                min_costs[start] + 1000 + values[start:end].var() * (end - start)
                for start in range(end)
            )
        )
    return min_costs[-1]


def test_change_points_minimize_segmentation_cost(spark, awkward_study):
    points = run_sql_definition(awkward_study, "polar_samples").query(
        "40 <= hr_polarh10 <= 200"
    )
    means = points.groupby(["source_file", points["ts"].dt.floor("10s")])[
        "hr_polarh10"
    ].mean()
    actual = to_pandas(
        exercise.exercise_change_points(spark, awkward_study)
    ).sort_values("stage_no")
    assert actual["bucket_count"].sum() == len(means) and actual["stage_no"].max() > 1
    for path, stages in actual.groupby("source_file"):
        segments = [
            means[path][stage.first_bucket : stage.last_bucket]
            for stage in stages.itertuples()
        ]
        assert pd.concat(segments).equals(means[path])
        assert stages["mean_bpm"].tolist() == pytest.approx(
            [segment.mean() for segment in segments]
        )
        cost = sum(1000 + segment.var(ddof=0) * len(segment) for segment in segments)
        assert cost == pytest.approx(
            min_segmentation_cost(means[path].to_numpy()), abs=1e-6
        )


def test_approximate_percentiles_are_observed_values_within_rank_tolerance(
    spark, awkward_study
):
    readings = run_sql_definition(awkward_study, "channel_samples").dropna(
        subset="reading"
    )
    groups = dict(
        list(
            pd.concat([readings, readings.assign(subject_id="")]).groupby(
                ["subject_id", "channel"]
            )["reading"]
        )
    )
    actual = collect_sorted_tuples(
        profiles.approx_channel_quantiles(spark, awkward_study)
    )
    assert len(actual) == len(groups)
    for scope, subject, channel, count, *values in actual:
        group = groups[subject, channel]
        assert (scope, count) == ("subject" if subject else "cohort", len(group))
        for percent, value in zip(profiles.PERCENTILES, values):
            assert (group == value).any()
            assert (
                (group < value).mean() - 0.005
                <= percent / 100
                <= (group <= value).mean() + 0.005
            )


def test_covered_seconds_are_estimated_within_five_percent(spark, awkward_study):
    timestamps = run_sql_definition(awkward_study, "wristband_stamps")
    timestamps = timestamps.assign(
        month=timestamps["ts"].dt.strftime("%Y-%m"),
        second=timestamps["subject_id"] + timestamps["ts"].dt.strftime(" %F %T"),
    )
    scopes = {
        "channel_month": {},
        "channel": {"month": ""},
        "month": {"channel": ""},
        "all": {"channel": "", "month": ""},
    }
    cube_rows = pd.concat(
        timestamps.assign(scope=scope, **overrides)
        for scope, overrides in scopes.items()
    )
    expected = cube_rows.groupby(["scope", "channel", "month"])["second"].agg(
        ["size", "nunique"]
    )
    actual = collect_sorted_tuples(
        profiles.approx_covered_seconds(spark, awkward_study)
    )
    assert [row[:4] for row in actual] == [
        (*key, size) for key, size in expected["size"].items()
    ]
    assert [row[4] for row in actual] == pytest.approx(
        expected["nunique"].tolist(), rel=0.05, abs=2
    )


def test_source_weights_match_iterative_reweighting_over_all_minutes(
    spark, awkward_study
):
    values = run_sql_definition(awkward_study, "minute_medians").pivot(
        index=["subject_id", "minute_ts"], columns="source", values="bpm"
    )
    values = values[values.count(axis=1) >= 3]
    weights = pd.Series(1.0, values.columns)
    for _ in range(10):
        consensus = (values * weights).sum(axis=1) / (values.notna() * weights).sum(
            axis=1
        )
        mse = (values.sub(consensus, axis=0) ** 2).mean()
        weights = 1 / (1 + mse)
    expected = pd.DataFrame(
        {
            "minute_count": values.count(),
            "rms_error": mse**0.5,
            "weight_share": weights / weights.sum(),
        }
    )
    assert_same_rows(
        reliability.source_reliability(spark, awkward_study), expected.reset_index()
    )


def assert_minimal_huber_loss(x, y, intercept, slope, loss):
    residuals = y - intercept - slope * x
    clipped_residuals = np.clip(residuals, -5, 5)
    assert (clipped_residuals.mean(), (clipped_residuals * x).mean()) == pytest.approx(
        (0, 0), abs=1e-7
    )
    assert loss == pytest.approx(
        np.where(
            abs(residuals) <= 5, residuals**2 / 2, 5 * (abs(residuals) - 2.5)
        ).mean()
    )


def test_device_calibration_minimizes_huber_loss(spark, awkward_study):
    pairs = dict(
        list(run_sql_definition(awkward_study, "reference_pairs").groupby("source"))
    )
    actual = collect_sorted_tuples(
        device_calibration.robust_device_calibration(spark, awkward_study)
    )
    assert [row[:2] for row in actual] == [
        (source, len(rows)) for source, rows in pairs.items()
    ]
    for source, _, *fit in actual:
        assert_minimal_huber_loss(
            pairs[source]["bpm"] - 80, pairs[source]["reference_bpm"], *fit
        )


@pytest.mark.filterwarnings("error:the calibration lines")
def test_huber_fit_converges_without_initial_inliers(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-40, 120, 40).astype(float)
    cases = {
        "reversed": (x, 170 - x + rng.normal(0, 2, 40)),
        "noise": (x[:9], rng.uniform(40, 200, 9)),
        "narrow": (100 + x % 2 / 2, rng.normal(170, 9, 40)),
        "two": (x[:2], x[2:4] + 80),
    }
    rows = [
        (source, *point) for source, points in cases.items() for point in zip(*points)
    ] + [("constant", 1.0, 70.0)] * 2
    actual = device_calibration.fit_huber_lines(
        make_df(spark, rows, "source STRING, x DOUBLE, y DOUBLE")
    )
    assert sorted(row[0] for row in actual) == sorted(cases)
    for source, _, *fit in actual:
        assert_minimal_huber_loss(*cases[source], *fit)


def test_shard_draw_counts_sum_to_resample_size():
    draws = np.array(
        [
            bootstrap.sample_shard_draw_counts(start, 23, 4, 5000, seed=1)
            for start in range(0, 23, 4)
        ]
    )
    assert (draws.sum(axis=0) == 23).all()
    assert draws.mean(axis=1) == pytest.approx([4, 4, 4, 4, 4, 3], rel=0.03)


def assert_matches_exact_bootstrap_interval(totals, counts, ci_low, ci_high):
    draws = np.array(list(itertools.product(range(len(totals)), repeat=len(totals))))
    bounds = np.quantile(
        totals[draws].sum(axis=1) / counts[draws].sum(axis=1),
        [0.01, 0.045, 0.955, 0.99],
        method="inverted_cdf",
    )
    assert (
        bounds[0] - 1e-9 <= ci_low <= bounds[1] + 1e-9
        and bounds[2] - 1e-9 <= ci_high <= bounds[3] + 1e-9
    )


def test_sharded_bootstrap_matches_exact_interval_and_is_deterministic(spark):
    totals = np.array([3.0, 50, 8, 21, 400, 13])
    counts = np.array([2, 11, 5, 3, 40, 7])
    rows = [
        ("watch", f"S{n}", *subject_stats)
        for n, subject_stats in enumerate(zip(totals, counts))
    ]
    df = make_df(
        spark, rows, "source STRING, subject_id STRING, total DOUBLE, n BIGINT"
    )
    first, second = (
        collect_sorted_tuples(
            bootstrap.bootstrap_means(input_df, 4000, 0.95, 1, shard_size=2)
        )
        for input_df in (df, df.repartition(3))
    )
    assert first == second
    assert_matches_exact_bootstrap_interval(totals, counts, *first[0][1:])


def test_device_error_reports_mae_with_confidence_interval(spark, awkward_study):
    pairs = run_sql_definition(awkward_study, "reference_pairs")
    per_subject = (
        pairs["error"]
        .abs()
        .groupby([pairs["source"], pairs["subject_id"]])
        .agg(["sum", "size"])
    )
    actual = collect_sorted_tuples(
        bootstrap.bootstrap_device_error(spark, awkward_study)
    )
    assert len(actual) == pairs["source"].nunique()
    for source, subject_count, pair_count, mae, ci_low, ci_high in actual:
        totals, counts = per_subject.loc[source].to_numpy().T
        assert (subject_count, pair_count, mae) == (
            len(totals),
            counts.sum(),
            pytest.approx(totals.sum() / counts.sum()),
        )
        assert_matches_exact_bootstrap_interval(totals, counts, ci_low, ci_high)


def points_on_sphere(count, centre, radius, noise):
    rng = np.random.default_rng(3)
    directions = rng.normal(size=(count, 3))
    return (
        centre
        + radius * directions / np.linalg.norm(directions, axis=1, keepdims=True)
        + rng.normal(0, noise, (count, 3))
    )


@pytest.mark.parametrize(
    ("chunk_points", "noise"), [(1000, 0.02), (25, 0.02), (1000, 2.5)]
)
def test_single_task_and_distributed_sphere_fits_reach_stationary_point(
    spark, chunk_points, noise
):
    points = points_on_sphere(60, [0.05, -0.02, 0.1], 4, noise)
    df = make_df(
        spark,
        [("S", n, *p) for n, p in enumerate(points)],
        "subject_id STRING, t BIGINT, x DOUBLE, y DOUBLE, z DOUBLE",
    )
    ((_, count, centre, radius, rms_error),) = collect_sorted_tuples(
        fit_spheres(df, chunk_points=chunk_points)
    )
    distances = np.linalg.norm(points - centre, axis=1)
    assert (count, radius, rms_error) == pytest.approx(
        (60, distances.mean(), distances.std()), abs=1e-10
    )
    assert ((distances - radius) / distances) @ (points - centre) == pytest.approx(
        [0, 0, 0], abs=1e-8
    )


def test_sphere_fit_warns_when_not_converged(spark):
    points = [
        ("S", n, *point)
        for n, point in enumerate(points_on_sphere(60, [0.1, 0, 0], 1, 0.05))
    ]
    df = make_df(
        spark, points, "subject_id STRING, t BIGINT, x DOUBLE, y DOUBLE, z DOUBLE"
    )
    with pytest.warns(UserWarning, match="such as S, have not settled"):
        fit_spheres(df, most_steps=2)


def test_offsets_and_scale_are_recovered_from_stationary_seconds_only(spark, tmp_path):
    def make_samples(subject, second, point, jitter=0):
        return [
            (subject, "f", E + second + n / 32, None, *(128 * point + jitter * (n % 2)))
            for n in range(8)
        ]

    points = points_on_sphere(30, [0.05, -0.02, 0.1], 4, 0)
    rows = []
    for second, point in enumerate(points):
        rows += make_samples("turned", second, point) + make_samples(
            "turned", 100 + second, 2 * point, jitter=5
        )
        rows += make_samples("turned", 200 + second, 3 * point)[:7] + make_samples(
            "never turned", second, abs(point)
        )
    rows += [
        ("turned", "f", None, None, 1.0, 1.0, 1.0),
        ("turned", "f", E, None, math.nan, 1.0, 1.0),
    ]
    ((subject, *fit),) = collect_sorted_tuples(
        accelerometer_calibration.calibrate_accelerometer(
            spark, write_study(tmp_path, empatica_acc=rows)
        )
    )
    assert (subject, fit) == (
        "turned",
        pytest.approx([30, 0.05, -0.02, 0.1, 4, 0], abs=1e-8),
    )
