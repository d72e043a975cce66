"""Test data preparation rules against hand-computed results. All recordings are synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from somnigrid.devices import accelerometer, empatica, polar
from somnigrid.sources.schemas import InvalidStudyError
from somnigrid.sources.study import open_study
from tests.support import (
    add_seconds,
    assert_same_rows,
    run_sql_definition,
    epoch_seconds,
    get_physical_plan,
    collect_sorted_tuples,
    write_study,
)

START = datetime(2019, 1, 16, 2)
E = epoch_seconds(START)


def test_axes_are_scaled_and_only_first_sample_per_epoch_is_labelled(spark, tmp_path):
    rows = [("S", "f", E + n / 32, None, 32.0, -64.0, 64.0) for n in range(1921)]
    features_df = accelerometer.accelerometer_features(
        spark, write_study(tmp_path, empatica_acc=rows)
    )
    scaled_df = features_df.select(
        "ax_empatica", "ay_empatica", "ay_empatica_abs", "vectora_empatica"
    ).distinct()
    assert collect_sorted_tuples(scaled_df) == [(0.25, -0.5, 0.5, 0.75)]
    labelled_df = features_df.filter("pa_lvl_ax_empatica IS NOT NULL").select(
        "ts", "pa_lvl_ax_empatica"
    )
    assert collect_sorted_tuples(labelled_df) == [
        (START, "Light"),
        (add_seconds(START, 60), "Sedentary"),
    ]


def test_earliest_epoch_is_used_when_epochs_share_start_timestamp(spark, tmp_path):
    rows = [
        ("S", "f", E, None, ax, None, 0.0) for ax in (1.0, 2.0, 90000.0, 90000.0, None)
    ]
    study_dir = write_study(tmp_path, empatica_acc=rows)
    features_df = accelerometer.accelerometer_features(
        spark, study_dir, accelerometer.EpochRule(hz=1, seconds=2)
    )
    assert (
        collect_sorted_tuples(
            features_df.select("pa_lvl_ax_empatica_encoded", "pa_lvl_ay_empatica")
        )
        == [(1, None)] * 5
    )


def test_preaggregated_duplicates_can_span_multiple_epochs(spark, tmp_path):
    regular_rows = [
        ("S", "f", E - 30 + n / 32, None, float(n % 7), 1.0, None) for n in range(2500)
    ]
    duplicate_ts_rows = [
        ("S", "f", E, None, float(n % 2), 3.0, 4.0) for n in range(9000)
    ]
    study_dir = write_study(tmp_path, empatica_acc=regular_rows + duplicate_ts_rows)
    samples_df = accelerometer.samples(open_study(spark, study_dir)["empatica_acc"])
    actual = accelerometer.aggregate_epochs(
        samples_df,
        hours=accelerometer.FileHourCounts.of(samples_df, crowded_above=5000),
    )
    expected = run_sql_definition(study_dir, "activity_epochs").query(
        "signal_name == 'ax'"
    )
    columns = ["epoch_no", "sample_count", "activity_count"]
    assert_same_rows(
        actual.withColumnRenamed("count_ax", "activity_count").select(columns),
        expected[columns],
    )


def test_alignment_of_skewed_minutes_matches_sql_definition(spark, awkward_study):
    df = empatica.normalize(open_study(spark, awkward_study), crowded_above=500)
    assert_same_rows(df, run_sql_definition(awkward_study, "empatica_table"))


def test_first_polar_sample_is_one_second_after_start_time(spark, tmp_path):
    text = 'Name,Date,Start time\n"Doe, J",16-01-2019,02:00:00\n'
    text += "Rate,Time,HR (bpm)\n1,00:00:00,70\n,00:00:01,\n\n,9:99,72\n"
    df = polar.normalize(
        open_study(spark, write_study(tmp_path, polar_files=[("S", "f", text)]))
    )
    assert collect_sorted_tuples(df) == [
        ("S", add_seconds(START, 1), 70.0),
        ("S", add_seconds(START, 2), None),
        ("S", add_seconds(START, 3), 72.0),
    ]


@pytest.mark.parametrize("crowded_above", [100, 1])
def test_extra_columns_in_raw_empatica_tables_are_preserved(
    spark, tmp_path, crowded_above
):
    hr_rows = [("S", "f", "Hr", E, None, rate) for rate in (60.0, 70.0)]
    study_dir = write_study(
        tmp_path,
        empatica_acc=[("S", "f", E, None, 128.0, 0.0, 0.0)],
        empatica_channels=hr_rows,
    )
    path = tmp_path / "empatica_channels.parquet"
    pq.write_table(
        pq.read_table(path).append_column("signal quality", pa.array([1, None])), path
    )
    df = empatica.normalize(open_study(spark, study_dir), crowded_above=crowded_above)
    actual = collect_sorted_tuples(df.select("ax_empatica", "hr_empatica", "further"))
    assert actual == [
        (1, 60, [("signal quality", "1")]),
        (1, 70, [("signal quality", None)]),
    ]


def test_open_study_rejects_invalid_directory(spark, tmp_path):
    with pytest.raises(InvalidStudyError):
        open_study(spark, str(tmp_path / "mistyped"))


def test_channel_and_timestamp_filters_are_pushed_down(spark, awkward_study):
    plan = get_physical_plan(
        empatica.get_channel_series(
            open_study(spark, awkward_study)["empatica_channels"], "Gsr"
        ),
        "formatted",
    )
    assert "EqualTo(channel,Gsr)" in plan and "LessThan(ts_machine" in plan
    assert "ts_empt" not in plan and "source_file" not in plan
