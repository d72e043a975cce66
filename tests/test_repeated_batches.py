"""Tests that streaming jobs are idempotent when a reading is stored more than once."""

from somnigrid.sources.schemas import RAW_SCHEMAS, column_names
from somnigrid.streaming.heart_rates import HighHeartRateAlerts
from somnigrid.streaming.late_rows import UploadRouter
from somnigrid.streaming.wristband import ActivityMinutes
from tests.support import get_physical_plan, make_df, collect_sorted_tuples


def make_batch_df(job, rows):
    (table,) = job.tables
    rows = [
        tuple({"subject_id": "S", **row}.get(name) for name in column_names(table))
        for row in rows
    ]
    return make_df(job.spark, rows, RAW_SCHEMAS[table])


def condense_batch(job, rows):
    return job.condense(job.readings(make_batch_df(job, rows)))


def reaggregates_earlier_rows(job, batch_df):
    plan = get_physical_plan(job.history.completing(batch_df, 1))
    return any("Aggregate" in line and "batch#" in line for line in plan.splitlines())


def test_activity_minutes_deduplicate_in_one_step_when_batch_is_stored_twice(
    spark, tmp_path
):
    job = ActivityMinutes(spark, str(tmp_path))
    first_df, second_df = (
        condense_batch(
            job,
            [
                {"ts_machine": ts, "ax": 128.0, "ay": 0.0, "az": 0.0}
                for ts in timestamps
            ],
        )
        for timestamps in ((60.0, 60.0, 61.5, 120.0), (61.5, 119.0))
    )
    job.history.append(first_df, 0)
    job.store_batch(first_df, 0)
    assert not reaggregates_earlier_rows(job, second_df)
    job.store_batch(second_df, 1)
    assert collect_sorted_tuples(
        job.result().selectExpr("minute(minute_ts)", "sample_count", "activity_count")
    ) == [
        (1, 3, 1920.0),
        (2, 1, 1920.0),
    ]


def test_alerts_count_each_second_once_when_batch_is_stored_twice(spark, tmp_path):
    job = HighHeartRateAlerts(spark, str(tmp_path))
    schema = "subject_id STRING, t BIGINT, bpm DOUBLE"
    first_df, second_df = (
        job.condense(
            make_df(spark, [("S", ts * 1_000_000, 150.0) for ts in timestamps], schema)
        )
        for timestamps in ((100, 130), (130, 160))
    )
    job.history.append(first_df, 0)
    job.store_batch(first_df, 0)
    assert not reaggregates_earlier_rows(job, second_df)
    job.store_batch(second_df, 1)
    assert collect_sorted_tuples(job.result().select("second_count", "peak_bpm")) == [
        (3, 150.0)
    ]


def test_late_row_is_diverted_once_when_window_is_closed_twice(spark, tmp_path):
    job = UploadRouter(spark, str(tmp_path))
    closed_df = make_df(
        spark, [(1, "S", 1 << 5)], "cell BIGINT, subject_id STRING, seconds BIGINT"
    )
    for _ in range(2):
        job.history.append(closed_df, 0)
    assert not reaggregates_earlier_rows(job, closed_df)
    job.route(
        make_batch_df(
            job,
            [
                {"channel": "Hr", "ts_machine": ts, "reading": 70.0}
                for ts in (65.5, 66.0)
            ],
        ),
        2,
    )
    assert collect_sorted_tuples(
        job.diverted_rows().selectExpr("second(ts)", "copies", "reason")
    ) == [(5, 1, "late")]
