"""Test the scalar SQL expression builders against hand-computed results."""

import csv
import io
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from somnigrid.functions import activity, clocks, csv_text, measures, paths
from somnigrid.functions.expressions import string_literal
from tests.support import make_df

# 2019-01-16 02:00:00 UTC.
E = 1547604000


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression, data_type, values):
        df = make_df(
            spark, list(enumerate(values)), f"place INT, x {data_type}"
        ).selectExpr("place", expression)
        return [value for _, value in sorted(df.collect(), key=lambda row: row.place)]

    return evaluate_expression


def test_epoch_seconds_are_rounded_half_even_to_microseconds(evaluate):
    timestamps = [E + 0.015625, E + 0.9999998, E + 1 / 128, E + 3 / 128, 0.0]
    expected = [E * 10**6 + offset for offset in (15625, 10**6, 7812, 23438)] + [0]
    assert evaluate(clocks.EpochSeconds("x").micros, "DOUBLE", timestamps) == expected


def test_invalid_epochs_return_null_with_error_reason(evaluate):
    clock = clocks.EpochSeconds("x")
    timestamps = [None, math.nan, -math.inf, -1.0, 4102444800.0, 1e300]
    assert evaluate(clock.micros, "DOUBLE", timestamps) == [None] * 6
    assert (
        evaluate(clock.fault, "DOUBLE", timestamps)
        == ["missing"] * 3 + ["out_of_range"] * 3
    )


def test_epoch_milliseconds_keep_subsecond_precision_until_truncated(evaluate):
    micros = clocks.EpochMillis("x").micros
    expression = f"array({clocks.timestamp(micros)}, {clocks.timestamp(clocks.floor_to_bucket(clocks.SECOND, micros))})"
    assert evaluate(expression, "BIGINT", [E * 1000 + 999]) == [
        [datetime(2019, 1, 16, 2, 0, 0, 999000), datetime(2019, 1, 16, 2)]
    ]


def test_epochs_are_converted_to_site_time_zone(evaluate):
    assert evaluate(clocks.timestamp("x", "Asia/Bangkok"), "BIGINT", [E * 10**6]) == [
        datetime(2019, 1, 16, 9)
    ]


def test_truncation_floors_pre_epoch_local_time_after_clock_reset(evaluate):
    truncated = clocks.truncate_to_second(clocks.timestamp("x", "America/New_York"))
    assert evaluate(clocks.time_of_day(truncated), "BIGINT", [1_500_000]) == [
        19 * 3600 + 1
    ]


def test_text_clock_parses_padded_and_unpadded_fields_and_rejects_invalid_input(
    evaluate,
):
    clock = clocks.TextClock("x", "_")
    texts = [
        "2019-1-6_9:5:0",
        "2024-03-10_02:30:00",
        "2019-02-29_00:00:00",
        "2019-01-06 09:05:00",
        "1969-1-1_0:0:0",
        "",
    ]
    expression = f"coalesce(string({clocks.timestamp(clock.micros)}), {clock.fault})"
    expected = [
        "2019-01-06 09:05:00",
        "2024-03-10 02:30:00",
        "no_such_time",
        "malformed",
        "out_of_range",
        "missing",
    ]
    assert evaluate(expression, "STRING", texts) == expected


def test_valid_heart_rate_bounds_are_inclusive(evaluate):
    rates = [39.99, 40.0, 200.0, 200.01, math.nan, None]
    assert evaluate(measures.valid_bpm("x"), "DOUBLE", rates) == [
        None,
        40.0,
        200.0,
        None,
        None,
        None,
    ]


def test_heart_rate_from_beat_interval(evaluate):
    assert evaluate(measures.bpm_from_interval("x"), "DOUBLE", [0.75, 0.0, None]) == [
        80.0,
        None,
        None,
    ]


def test_activity_levels_change_exactly_at_the_cut_points(evaluate):
    counts = [99, 100, 1951, 1952, 5724, 5725, 9498, 9499, None]
    assert evaluate(activity.level_code("x"), "DOUBLE", counts) == [
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
        None,
    ]
    assert evaluate(activity.code_to_label("x"), "INT", [1, 5, 0, 6, None]) == [
        "Sedentary",
        "Very Vigorous",
        None,
        None,
        None,
    ]


def test_one_hot_ties_resolve_to_first_flag(spark):
    flags = [(0, 0, 1, 0), (0, 1, 1, 0), (0, 0, 0, 0), (None, 0, None, 0), (None,) * 4]
    df = make_df(spark, flags, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE").selectExpr(
        activity.one_hot_to_code("abcd")
    )
    assert [code for (code,) in df.collect()] == [3, 2, 1, 2, None]


def test_number_parses_only_decimal_strings(evaluate):
    texts = [
        "72",
        "-1.5e1",
        ".5",
        "7.",
        "NaN",
        "Infinity",
        "1f",
        "0x1p3",
        "1e",
        "",
        None,
    ]
    assert (
        evaluate(csv_text.number("x"), "STRING", texts)
        == [72.0, -15.0, 0.5, 7.0] + [None] * 7
    )


def test_line_splitting_drops_blank_lines_and_line_terminators(evaluate):
    texts = ["a\r\n\r\n \t\n b,c \nd\r", "", " \n"]
    assert evaluate(csv_text.lines("x"), "STRING", texts) == [
        ["a", " b,c ", "d"],
        [],
        [],
    ]


def test_long_and_unterminated_quoted_fields_are_parsed_in_full(evaluate):
    note = 'a "long", note ' * 20_000
    lines = ['1,"' + note.replace('"', '""') + '",2', '1,"cut, of']
    assert evaluate(csv_text.names("x"), "STRING", lines) == [
        ["1", note, "2"],
        ["1", "cut, of"],
    ]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('ab ,"é\\', max_size=5), min_size=2, max_size=5),
        min_size=40,
        max_size=40,
    )
)
def test_csv_round_trip_preserves_fields(evaluate, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(csv_text.names("x"), "STRING", buffer.getvalue().splitlines())
        == records
    )


def test_string_literal_escapes_special_characters(evaluate):
    text = "it's a \\n ${spark.app.name} `x`"
    assert evaluate(string_literal(text), "INT", [0]) == [text]


def test_extracts_subject_and_device_from_path(evaluate):
    expected_by_path = {
        "Subject100_2024-1-1/Apple Watch/subject.csv": ["Subject100", "applewatch"],
        "Subject10/EmfitQS/subject": ["Subject10", "emfitqs"],
        "Subject10_x/Empatica/subject_acc.csv": ["Subject10", None],
        "Subject10_x/Fitbit/old/subject.csv": ["Subject10", None],
        "Subject10_x/PolarH10/subjectXcsv": ["Subject10", None],
        "backup/Subject10_x/Fitbit/subject.csv": [None, None],
    }
    assert evaluate(
        f"array({paths.extract_subject_id('x')}, {paths.extract_raw_device('x')})",
        "STRING",
        expected_by_path,
    ) == list(expected_by_path.values())
    assert evaluate(
        paths.extract_device_name("x"), "STRING", ["fitbit_vs_applewatch", "remarks"]
    ) == ["applewatch", None]
