"""Compare block-wise operators with naive implementations that process each series in full."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from somnigrid.functions.clocks import DAY, HOUR, MINUTE, SECOND
from somnigrid.functions.expressions import exprs
from somnigrid.operators import align, blocks, percentiles, runs, time_joins
from somnigrid.operators.lookup import BROADCAST_THRESHOLD_KEY, LookupTable
from somnigrid.operators.smoothing import smooth_series
from somnigrid.session import scoped_settings
from tests.support import (
    assert_same_rows,
    to_pandas,
    get_physical_plan,
    make_df,
    collect_sorted_tuples,
)

KEY = ["key"]
GAP = 10 * MINUTE


def random_series(seed, length=400):
    """Generate three series, skewed to one key. Time steps are mostly near ``GAP`` and often cross block boundaries."""
    rng, rows = random.Random(seed), []
    for key, count in [("hot", length), ("cool", length // 10), ("lone", 1)]:
        steps = rng.choices(
            [SECOND, 5 * MINUTE, GAP, GAP + SECOND, 3 * HOUR, 9 * DAY],
            [20, 40, 40, 2, 1, 1],
            k=count,
        )
        rows += [
            (key, t, float(rng.choices([1, 2, 3], [12, 1, 1])[0]))
            for t in itertools.accumulate(steps)
        ]
    return pd.DataFrame(rows, columns=["key", "t", "x"])


def series_to_df(spark, series):
    return make_df(
        spark,
        series.sample(frac=1, random_state=0).to_numpy().tolist(),
        "key STRING, t BIGINT, x DOUBLE",
    )


def assign_run_ids(series, extra_breaks=False):
    return (~(series.groupby("key")["t"].diff() <= GAP) | extra_breaks).cumsum()


given_seed = given(seed=st.integers(0, 10**6))
few_examples = settings(max_examples=3, deadline=None, derandomize=True)


def test_row_numbers_are_consecutive_across_blocks(spark):
    series = random_series(1)
    by_key = series.groupby("key")
    expected = series.assign(
        key_rows=by_key["t"].transform("size"), row_no=by_key.cumcount()
    )
    assert_same_rows(
        blocks.with_row_number(series_to_df(spark, series), KEY, "t").select(*expected),
        expected,
    )


def test_lag_returns_previous_row_across_any_gap(spark):
    series = random_series(2)
    expected = series.assign(before=series.groupby("key")["t"].shift())
    assert_same_rows(
        blocks.with_lag(series_to_df(spark, series), KEY, "t", "before"),
        expected,
        tolerance=0,
    )


def test_bounded_window_includes_rows_from_adjacent_blocks(spark):
    series = random_series(3)
    totals = [
        series.x[(series.key == key) & series.t.between(t - GAP, t + 2 * GAP)].sum()
        for key, t, _ in series.values
    ]
    window_expr = f"sum(x) {blocks.between(KEY, -GAP, 2 * GAP)} AS total"
    actual = blocks.with_bounded_window_columns(
        series_to_df(spark, series), [window_expr], GAP, 2 * GAP
    )
    assert_same_rows(actual, series.assign(total=totals))


@few_examples
@given_seed
def test_runs_are_merged_across_blocks(spark, seed):
    series = random_series(seed)
    expected = series.groupby(assign_run_ids(series, series["x"].diff() != 0)).agg(
        key=("key", "first"),
        first_t=("t", "min"),
        last_t=("t", "max"),
        n=("x", "size"),
        x=("x", "max"),
    )
    actual = runs.summarize_runs(
        series_to_df(spark, series),
        KEY,
        GAP,
        {
            "n": ("sum", "1"),
            "x": ("max", "x"),
        },
        f"x = {blocks.lag_expr('x', KEY)}",
        "n > 1",
    )
    assert_same_rows(actual, expected[expected["n"] > 1], tolerance=0)


@few_examples
@given_seed
def test_run_start_propagates_to_every_row_of_multi_hour_run(spark, seed):
    series = random_series(seed)
    expected = series.assign(
        run_start=series.groupby(assign_run_ids(series))["t"].transform("min")
    )
    assert (expected["t"] - expected["run_start"]).max() > 2 * HOUR
    assert_same_rows(
        runs.with_run_start(series_to_df(spark, series), KEY, GAP).select(*expected),
        expected,
        tolerance=0,
    )


@pytest.mark.parametrize("after", [0, 5 * MINUTE])
def test_nearest_match_selects_closest_row_and_prefers_earlier_on_ties(spark, after):
    left, right = random_series(4), random_series(5)
    left["t"], right["t"] = (
        left["t"] % DAY // MINUTE * MINUTE,
        right["t"] % DAY // MINUTE * MINUTE,
    )
    right = right.drop_duplicates(["key", "t"])

    def find_nearest_time(key, t):
        candidates = right.t[
            (right.key == key) & right.t.between(t - 5 * MINUTE, t + after)
        ]
        return min(
            candidates, key=lambda right_t: (abs(right_t - t), right_t), default=None
        )

    actual = time_joins.with_nearest_match(
        series_to_df(spark, left),
        series_to_df(spark, right),
        KEY,
        "x",
        5 * MINUTE,
        after,
    )
    expected = left.assign(
        match=[find_nearest_time(key, t) for key, t, _ in left.values]
    )
    assert_same_rows(
        actual.selectExpr("key", "t", "x", "match.t AS match"), expected, tolerance=0
    )


def test_band_join_returns_each_pair_in_range_once(spark):
    left = random_series(6)[["key", "t"]]
    right = random_series(6)[["key", "t"]]
    pairs = left.merge(right.rename(columns={"t": "other_t"}), on="key")
    left_df, right_df = (
        series_to_df(spark, side.assign(x=0.0)).drop("x") for side in (left, right)
    )
    assert_same_rows(
        time_joins.band_join(left_df, right_df, KEY, GAP),
        pairs[(pairs.t - pairs.other_t).abs() <= GAP],
        tolerance=0,
    )


@pytest.mark.parametrize("reach", [GAP, 30 * SECOND])
def test_per_second_band_join_returns_same_pairs_and_colocates_each_time_block(
    spark, reach
):
    block_size = 120 * reach
    times = [block_size + step * reach // 3 for step in range(-30, 200)]
    left = pd.DataFrame(
        [(key, t) for key in "ab" for t in [0, *times]], columns=["key", "t"]
    )
    right = left[left.index % 4 != 1].assign(value=lambda pdf: pdf.index)
    pairs = left.merge(right.rename(columns={"t": "other_t"}), on="key")
    left_df = spark.createDataFrame(left)
    right_df = spark.createDataFrame(right)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = time_joins.band_join(
            left_df, right_df, KEY, reach, others_per_second=True
        )
        actual = to_pandas(joined_df.selectExpr("*", "spark_partition_id() AS task"))
    assert_same_rows(
        actual.drop(columns="task"),
        pairs[(pairs.t - pairs.other_t).abs() <= reach],
        tolerance=0,
    )
    assert actual.groupby(["key", actual.t // block_size]).task.nunique().max() == 1


def test_finds_all_overlaps_for_spans_of_any_length(spark):
    rng = random.Random(7)
    starts = [
        rng.choice([0, 40 * 365 * DAY]) + rng.randrange(50) * rng.choice([SECOND, HOUR])
        for _ in range(80)
    ]
    lengths = rng.choices(
        [0, SECOND, 15 * SECOND, 16 * SECOND, HOUR, 80 * 365 * DAY], k=80
    )
    spans = [
        (rng.choice("ab"), f"f{n}", lo, lo + length)
        for n, (lo, length) in enumerate(zip(starts, lengths))
    ]
    expected = [
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in itertools.permutations(spans, 2)
        if a[0] == b[0] and a[1] < b[1] and max(a[2], b[2]) <= min(a[3], b[3])
    ]
    df = make_df(spark, spans, "key STRING, name STRING, first_t BIGINT, last_t BIGINT")
    assert collect_sorted_tuples(
        time_joins.find_overlapping_spans(df, KEY, "name")
    ) == sorted(expected)


def test_distributed_percentiles_are_exact(spark):
    series = random_series(8).assign(
        x=lambda pdf: np.random.default_rng(8).integers(0, 300, len(pdf)) / 7
    )
    fractions = {"p0": 0, "p10": 0.1, "p50": 0.5, "p100": 1}
    ranked_by_key = percentiles.rank_distinct_values(
        series_to_df(spark, series), KEY, "x", 2.5
    ).groupBy("key")
    columns = [
        f"{percentiles.ranked_percentile_expr('x', fraction)} AS {name}"
        for name, fraction in fractions.items()
    ]
    expected = pd.DataFrame(
        {
            name: series.groupby("key")["x"].quantile(fraction)
            for name, fraction in fractions.items()
        }
    )
    assert_same_rows(ranked_by_key.agg(*exprs(*columns)), expected.reset_index())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_above_broadcast_threshold_matches_plain_join(spark, how):
    df = series_to_df(spark, random_series(9))
    lookup_df = make_df(
        spark, [("hot", 1), ("lone", 2), ("absent", 3)], "key STRING, rank INT"
    )
    with scoped_settings(spark, {BROADCAST_THRESHOLD_KEY: "100b"}):
        salted_df, shuffled_df = (
            LookupTable(lookup_df, KEY, rows_per_salt).join(df, how)
            for rows_per_salt in (50, 5000)
        )
        assert "salt" in get_physical_plan(
            salted_df
        ) and "Broadcast" not in get_physical_plan(shuffled_df)
    expected = collect_sorted_tuples(df.join(lookup_df, KEY, how))
    assert (
        collect_sorted_tuples(salted_df)
        == collect_sorted_tuples(shuffled_df)
        == collect_sorted_tuples(LookupTable(lookup_df, KEY).join(df, how))
        == expected
    )


@pytest.mark.parametrize(
    "operator", [align.align_channels, align.align_crowded_channels]
)
def test_alignment_matches_chained_full_outer_joins(spark, operator):
    rng = random.Random(10)
    rows = [
        (rng.randrange(12), rng.choice("AABC"), rng.choice([None, 1.0, 2.0, 3.0]))
        for _ in range(50)
    ]
    expected = pd.DataFrame({"stamp": []})
    for channel in "ABC":
        channel_pdf = pd.DataFrame(
            [(timestamp, x) for timestamp, name, x in rows if name == channel],
            columns=["stamp", channel.lower()],
        )
        expected = expected.merge(channel_pdf, on="stamp", how="outer")
    df = make_df(spark, rows, "stamp BIGINT, channel STRING, x DOUBLE")
    assert_same_rows(
        operator(df, ["stamp"], {name: (name.lower(), "x") for name in "ABC"}), expected
    )


def test_alignment_needs_one_shuffle(spark):
    df = make_df(spark, [(1, "A", 1.0)], "stamp BIGINT, channel STRING, x DOUBLE")
    assert (
        get_physical_plan(
            align.align_channels(df, ["stamp"], {name: (name, "x") for name in "ABCD"})
        ).count("Exchange")
        == 1
    )


def test_smoothing_in_daily_blocks_matches_global_solution(spark):
    series = random_series(11, length=600).assign(weight=lambda pdf: pdf["x"] / 2500)
    series["pull"] = series["weight"] * np.random.default_rng(11).uniform(
        40, 200, len(series)
    )
    levels = []
    for _, nodes in series.groupby("key", sort=False):
        diff_matrix = np.diff(np.eye(len(nodes)), axis=0)
        laplacian = diff_matrix.T @ (
            diff_matrix * (SECOND / np.diff(nodes["t"]))[:, None]
        )
        levels += np.linalg.solve(
            np.diag(nodes["weight"]) + laplacian, nodes["pull"]
        ).tolist()
    nodes = series.rename(columns={"key": "series"})
    df = make_df(
        spark,
        nodes.to_numpy().tolist(),
        "series STRING, t BIGINT, x DOUBLE, weight DOUBLE, pull DOUBLE",
    )
    assert_same_rows(smooth_series(df), nodes.assign(level=levels))
