"""Tests for streaming jobs with late data, restarts and replayed batches. All recordings are synthetic."""

import time
import uuid
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from somnigrid.sinks.revised_table import MergeOnReadTable
from somnigrid.sources.schemas import RAW_SCHEMAS
from somnigrid.streaming.heart_rates import HighHeartRateAlerts, PhaseHeartRate
from somnigrid.streaming.late_rows import FeedRouter, UploadRouter
from somnigrid.streaming.replay import NUM_DELIVERIES, replay
from somnigrid.streaming.strap_ingest import StrapIngest
from somnigrid.streaming.wristband import ChannelStatus, SecondMedians, WearSessions
from tests.support import (
    add_seconds,
    make_arrow_table,
    epoch_seconds,
    make_df,
    collect_sorted_tuples,
)

START = datetime(2024, 5, 1, 10)
E = epoch_seconds(START)


def deliver_and_run(job, **tables):
    """Write rows to the job's inbox, process all available data from its checkpoint, and return the sorted result."""
    inbox = Path(job.folder) / "inbox"
    for table in job.tables:
        (inbox / table).mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, RAW_SCHEMAS[table]),
            inbox / table / f"{uuid.uuid4().hex}.parquet",
        )
    job.start(str(inbox), state_partitions=2).awaitTermination()
    return collect_sorted_tuples(job.result())


def make_wristband_rows(*seconds):
    return [("S", "f", E + second, None, 1.0, 2.0, 3.0) for second in seconds]


def channel(name, *readings, subject="S"):
    return [
        (subject, "f", name, E + second, None, reading) for second, reading in readings
    ]


def test_late_sample_merges_two_sessions(spark, tmp_path):
    job = WearSessions(spark, str(tmp_path))
    initial_sessions = deliver_and_run(
        job, empatica_acc=make_wristband_rows(0, 150, 400)
    )
    assert initial_sessions == [
        ("S", START, add_seconds(START, 150), 2),
        ("S", add_seconds(START, 400), add_seconds(START, 400), 1),
    ]
    assert deliver_and_run(job, empatica_acc=make_wristband_rows(300)) == [
        ("S", START, add_seconds(START, 400), 4)
    ]


def test_late_heart_rates_retract_and_restore_alert(spark, tmp_path):
    def make_watch_rows(bpm, *seconds):
        return [
            ("S", "f", "2024-5-1", f"{add_seconds(START, second):%H:%M:%S}", bpm)
            for second in seconds
        ]

    job = HighHeartRateAlerts(spark, str(tmp_path))
    assert deliver_and_run(job, applewatch_rows=make_watch_rows(150.0, 0, 30, 60)) == [
        ("S", START, add_seconds(START, 60), 3, 150)
    ]
    assert deliver_and_run(job, applewatch_rows=make_watch_rows(90.0, 45)) == []
    assert deliver_and_run(job, applewatch_rows=make_watch_rows(160.0, 45)) == [
        ("S", START, add_seconds(START, 60), 4, 160)
    ]


def test_phases_are_recomputed_when_late_row_shifts_start(spark, tmp_path):
    job = PhaseHeartRate(spark, str(tmp_path))
    tracker_rows = [("S", "f", "2024-5-1_10:10:00", None, None, None, None, 70.0)]
    initial_phases = deliver_and_run(
        job, empatica_acc=make_wristband_rows(0), fitbit_rows=tracker_rows
    )
    assert [(row[1], *row[4:]) for row in initial_phases] == [
        ("resting", 1, 70),
        ("sleeping", 0, None),
    ]
    updated_phases = deliver_and_run(job, empatica_acc=make_wristband_rows(-3000))
    assert [(row[1], *row[4:]) for row in updated_phases] == [
        ("resting", 0, None),
        ("sleeping", 1, 70),
    ]


def test_batch_that_fails_after_write_is_not_double_counted(spark, tmp_path):
    class FailingChannelStatus(ChannelStatus):
        def store_batch(self, batch_df, batch_id):
            super().store_batch(batch_df, batch_id)
            raise ConnectionError("lost before the batch was committed")

    with pytest.raises(StreamingQueryException):
        deliver_and_run(
            FailingChannelStatus(spark, str(tmp_path)),
            empatica_channels=channel("Batt", (60, 0.8)),
        )
    status = deliver_and_run(
        ChannelStatus(spark, str(tmp_path)),
        empatica_channels=channel("Batt", (0, 0.9), (90, None)),
    )
    assert status == [("S", "Batt", 3, 1, add_seconds(START, 60), 0.8)]


def make_feed_rows(*rows, subject="S"):
    """Build temperature rows from (event time, arrival time, reading) tuples, with times in seconds after ``START``."""
    return [
        (subject, "Tmp", E + event_s, reading, add_seconds(START, arrival_s))
        for event_s, arrival_s, reading in rows
    ]


def test_closed_windows_are_immutable_and_late_rows_go_to_side_table(spark, tmp_path):
    job = FeedRouter(spark, str(tmp_path))
    deliver_and_run(
        job,
        empatica_feed=make_feed_rows(
            (0, 5, 30.0),
            (0.5, 30, 31.0),
            (0.6, 31, 98.0),
            (20, 25, 32.0),
            (40, 45, 33.0),
        ),
    )
    assert collect_sorted_tuples(job.closed_seconds()) == [("S", "Tmp", START, 2, 30.5)]

    # The first row's server timestamp is on time, but its file arrives after its one-second window has closed.
    assert deliver_and_run(
        job,
        empatica_feed=make_feed_rows((0.7, 9, 99.0), (20.5, 50, 34.0), (60, 61, 35.0)),
    ) == [
        ("S", "Tmp", START, 2, 30.5, 2, 0),
        ("S", "Tmp", add_seconds(START, 20), 2, 33, 0, 0),
    ]
    assert collect_sorted_tuples(job.diverted_rows().select("reading", "reason")) == [
        (98, "late"),
        (99, "late"),
    ]


def test_idle_subject_windows_close_and_future_timestamp_does_not_make_rows_late(
    spark, tmp_path
):
    job = FeedRouter(spark, str(tmp_path))
    seconds_per_year = 365 * 86_400
    deliver_and_run(
        job,
        empatica_feed=make_feed_rows((0, 1, 30.0), subject="idle")
        + make_feed_rows((seconds_per_year, 1, 99.0)),
    )
    deliver_and_run(job, empatica_feed=make_feed_rows((40, 41, 31.0)))
    assert collect_sorted_tuples(job.closed_seconds()) == [
        ("idle", "Tmp", START, 1, 30)
    ]
    job.flush()
    assert deliver_and_run(job, empatica_feed=make_feed_rows((40.5, 42, 98.0))) == [
        ("S", "Tmp", add_seconds(START, 40), 1, 31, 1, 0),
        ("S", "Tmp", add_seconds(START, seconds_per_year), 0, None, 0, 1),
        ("idle", "Tmp", START, 1, 30, 0, 0),
    ]


def test_upload_window_stays_open_for_one_batch_then_is_immutable(spark, tmp_path):
    job = UploadRouter(spark, str(tmp_path))
    seconds_per_year = 365 * 86_400
    idle_rows = channel("Tmp", (59, 20.0), subject="idle")
    assert (
        deliver_and_run(
            job,
            empatica_channels=idle_rows
            + channel("Tmp", (0, 30.0), (0, 30.0), (seconds_per_year, 99.0)),
        )
        == []
    )
    assert deliver_and_run(
        job, empatica_channels=channel("Tmp", (0.5, 32.0), (0.75, 40.0), (1, 33.0))
    ) == [
        ("S", "Tmp", START, 4, 31, 0),
        ("S", "Tmp", add_seconds(START, seconds_per_year), 1, 99, 0),
        ("idle", "Tmp", add_seconds(START, 59), 1, 20, 0),
    ]

    late_rows = channel("Tmp", (0.25, 98.0), (0.25, 98.0)) + channel("Gsr", (0, 0.5))
    deliver_and_run(
        job,
        empatica_channels=late_rows
        + channel("Tmp", (1.5, 34.0), (59, 35.0), (60, 36.0)),
    )
    job.flush()
    assert collect_sorted_tuples(job.result())[:5] == [
        ("S", "Gsr", START, 0, None, 1),
        ("S", "Tmp", START, 4, 31, 2),
        ("S", "Tmp", add_seconds(START, 1), 2, 33.5, 0),
        ("S", "Tmp", add_seconds(START, 59), 1, 35, 0),
        ("S", "Tmp", add_seconds(START, 60), 1, 36, 0),
    ]
    assert collect_sorted_tuples(
        job.diverted_rows().select("reading", "copies", "arrival")
    ) == [(0.5, 1, 2), (98, 2, 2)]


@pytest.mark.parametrize(
    ("router", "first", "late"),
    [
        (UploadRouter, channel("Tmp", (0, 30.0)), channel("Tmp", (0.5, 98.0))),
        (FeedRouter, make_feed_rows((0, 1, 30.0)), make_feed_rows((0.5, 2, 98.0))),
    ],
)
def test_running_job_closes_open_windows_on_idle_timeout_then_stops_writing(
    spark, tmp_path, request, router, first, late
):
    job, (table,) = router(spark, str(tmp_path)), router.tables
    job.longest_silence = 3
    assert deliver_and_run(job, **{table: first}) == []
    query = job.start(str(tmp_path / "inbox"), every="200 milliseconds")
    deadline = time.monotonic() + 120
    request.addfinalizer(query.stop)
    while job.closed_seconds().isEmpty():
        assert not query.awaitTermination(1) and time.monotonic() < deadline
    query.processAllAvailable()
    routed_paths = set((tmp_path / "routed").iterdir())
    assert (
        not query.awaitTermination(1)
        and set((tmp_path / "routed").iterdir()) == routed_paths
    )
    query.stop()
    assert [row[:6] for row in deliver_and_run(job, **{table: late})] == [
        ("S", "Tmp", START, 1, 30, 1)
    ]


def test_rows_arriving_with_timeout_tick_keep_windows_open(spark, tmp_path):
    job = FeedRouter(spark, str(tmp_path))
    deliver_and_run(job, empatica_feed=make_feed_rows((0, 1, 30.0)))
    (tmp_path / "ticks/overdue.json").write_text(
        '{"silent_since": 1.0, "is_overdue": true}'
    )
    assert deliver_and_run(job, empatica_feed=make_feed_rows((0.5, 2, 31.0))) == []


def test_interrupted_flush_does_not_lose_rows_or_close_windows_twice(spark, tmp_path):
    class FailingUploadRouter(UploadRouter):
        def _store(self, routed_df, step):
            raise ConnectionError("lost before the step was stored")

    job = UploadRouter(spark, str(tmp_path))
    deliver_and_run(job, empatica_channels=channel("Tmp", (0, 30.0)))
    with pytest.raises(ConnectionError):
        FailingUploadRouter(spark, str(tmp_path)).flush()
    assert deliver_and_run(job, empatica_channels=channel("Tmp", (0.5, 98.0))) == [
        ("S", "Tmp", START, 1, 30, 1)
    ]
    assert job.closed_seconds().count() == 1


def test_sessions_and_alerts_are_not_split_at_midnight(spark, tmp_path):
    midnight = 14 * 3600
    sessions_job = WearSessions(spark, str(tmp_path / "sessions"))
    deliver_and_run(
        sessions_job, empatica_acc=make_wristband_rows(midnight + 100, midnight + 251)
    )
    assert deliver_and_run(
        sessions_job,
        empatica_acc=make_wristband_rows(midnight - 200, midnight - 50, midnight - 50),
    ) == [
        (
            "S",
            add_seconds(START, midnight - 200),
            add_seconds(START, midnight + 100),
            4,
        ),
        (
            "S",
            add_seconds(START, midnight + 251),
            add_seconds(START, midnight + 251),
            1,
        ),
    ]
    timestamps = [
        ("2024-5-1", "23:59:20"),
        ("2024-5-1", "23:59:50"),
        ("2024-5-2", "0:0:20"),
    ]
    watch_rows = [("S", "f", *ts, 140.0) for ts in timestamps]
    alerts = deliver_and_run(
        HighHeartRateAlerts(spark, str(tmp_path / "alerts")), applewatch_rows=watch_rows
    )
    assert alerts == [
        (
            "S",
            add_seconds(START, midnight - 40),
            add_seconds(START, midnight + 20),
            3,
            140,
        )
    ]


def test_batch_reads_only_affected_history_and_uses_no_state_store(spark, tmp_path):
    class InstrumentedSecondMedians(SecondMedians):
        def derive(self, readings_df):
            history_files = [
                path for path in readings_df.inputFiles() if "/history/" in path
            ]
            self.rows_on_storage = sum(
                pq.read_metadata(path).num_rows for path in history_files
            )
            return super().derive(readings_df)

    job = InstrumentedSecondMedians(spark, str(tmp_path / "job"))
    deliver_and_run(job, empatica_channels=channel("Tmp", (0, 30.0)))
    other_day_rows = channel(
        "Tmp",
        *((day * 86_400 + second, 1.0) for day in range(1, 4) for second in range(300)),
    )
    deliver_and_run(
        job,
        empatica_channels=other_day_rows
        + channel("Tmp", *((second, 1.0) for second in range(300)), subject="T"),
    )
    assert deliver_and_run(job, empatica_channels=channel("Tmp", (0.5, 31.0)))[0] == (
        "S",
        "Tmp",
        START,
        2,
        30.5,
    )
    assert job.rows_on_storage == 1
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_batch_appended_to_history_twice_is_counted_once(spark, tmp_path):
    class FailingSecondMedians(SecondMedians):
        def store_batch(self, batch_df, batch_id):
            super().store_batch(batch_df, batch_id)
            raise ConnectionError("lost before the batch was committed")

    with pytest.raises(StreamingQueryException):
        deliver_and_run(
            FailingSecondMedians(spark, str(tmp_path)),
            empatica_channels=channel("Tmp", (0, 30.0), (0, 30.0)),
        )
    medians = deliver_and_run(
        SecondMedians(spark, str(tmp_path)),
        empatica_channels=channel("Tmp", (0, 32.0), (0.5, 34.0)),
    )
    assert medians == [("S", "Tmp", START, 4, 31)]


def test_replay_runs_multiple_batches_and_quarantines_invalid_files(
    spark, awkward_study, tmp_path
):
    job = StrapIngest(spark, str(tmp_path))
    first_result = collect_sorted_tuples(replay(job, awkward_study))
    assert collect_sorted_tuples(replay(job, awkward_study)) == first_result
    assert (
        len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*")))
        >= NUM_DELIVERIES
    )
    reasons_df = (
        job.set_aside()
        .selectExpr("substring_index(source_file, '_', -1)", "reason")
        .distinct()
    )
    assert collect_sorted_tuples(reasons_df) == [
        ("first.csv", "malformed"),
        ("nothing.csv", "missing"),
        ("undated.csv", "out_of_range"),
    ]


def test_merge_on_read_table_is_consistent_across_snapshots(spark, tmp_path):
    schema = "subject_id STRING, value INT"
    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(schema),
        ["subject_id"],
        snapshot_every=2,
    )
    table.upsert(make_df(spark, [("a", 1), ("b", 1), ("c", 1)], schema), 0)
    for _ in ("first time", "replayed"):
        table.exchange(
            table.read(before=1).filter("subject_id != 'c'"),
            make_df(spark, [("a", 2)], schema),
            1,
        )
    table.upsert(make_df(spark, [("d", 3)], schema), 2)
    assert collect_sorted_tuples(table.read()) == [("a", 2), ("c", 1), ("d", 3)]
    assert collect_sorted_tuples(table.read(before=1)) == [("a", 1), ("b", 1), ("c", 1)]
    assert not any("changes/0" in path for path in table.read().inputFiles())
