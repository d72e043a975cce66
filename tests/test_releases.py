"""Test releases under failures, reruns and concurrent writes, plus dropped-row metrics. All rows are synthetic."""

from contextlib import nullcontext
from datetime import datetime
from unittest.mock import Mock

import pytest

from somnigrid import storage
from somnigrid.cli import main
from somnigrid.devices.fitbit import normalize_fitbit
from somnigrid.plans.release_changes import compare_releases
from somnigrid.releases import Release, ReleaseLog
from somnigrid.session import map_concurrently
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sinks.subject_table import SubjectTable, as_partitioned
from somnigrid.sources.dropped_rows import (
    STRICT_SETTING,
    DroppedRowMetrics,
    MalformedTimeError,
)
from tests.support import (
    add_seconds,
    count_spark_jobs,
    get_physical_plan,
    make_df,
    collect_sorted_tuples,
    write_study,
)

START = datetime(2024, 5, 1)


def readings(spark, **values):
    rows = [(subject, START, value) for subject, value in values.items()]
    return make_df(spark, rows, "subject_id STRING, ts TIMESTAMP_NTZ, value BIGINT")


def values(df):
    return dict(collect_sorted_tuples(df.select("subject_id", "value")))


def make_tracker_rows(*timestamps):
    return [("A", "f", timestamp, 1.0, 0.0, 0.0, 0.0, 60.0) for timestamp in timestamps]


@pytest.mark.parametrize(
    "write",
    [SubjectTable.rebuild, lambda table, df: table.replace(df, None, as_partitioned)],
)
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = SubjectTable(spark, str(tmp_path))
    table.rebuild(readings(spark, A=1, B=1))
    failing_df = readings(spark, B=2).selectExpr(
        "subject_id", "ts", "IF(rand() < 2, raise_error('disk full'), 0L) value"
    )
    with pytest.raises(Exception, match="disk full"):
        write(table, readings(spark, A=2).union(failing_df))
    assert (table.releases.count(), values(table.read())) == (1, {"A": 1, "B": 1})
    write(table, readings(spark, A=2, B=2))
    assert (table.releases.count(), values(table.read())) == (2, {"A": 2, "B": 2})


def test_reads_support_snapshot_isolation_and_time_travel(spark, tmp_path):
    table = SubjectTable(spark, str(tmp_path))
    table.replace(readings(spark, A=1, B=1, C=1))
    snapshot_df = table.read()
    table.replace(
        readings(spark, A=2).selectExpr("*", "'new' AS note"),
        lambda: readings(spark, A=0, B=0),
    )
    assert collect_sorted_tuples(table.read().drop("ts")) == [
        ("A", 2, "new"),
        ("C", 1, None),
    ]
    assert "PartitionFilters: [NOT" in get_physical_plan(table.read())
    table.replace(readings(spark, B=3, C=3))
    assert (
        values(snapshot_df) == values(table.read(number=1)) == {"A": 1, "B": 1, "C": 1}
    )
    assert [values(table.read(number=number)) for number in (2, 3)] == [
        {"A": 2, "C": 1},
        {"A": 2, "B": 3, "C": 3},
    ]
    (unused_folder,) = table.releases.unused_folders(releases_to_keep=1)[1:]
    assert (
        unused_folder.endswith(*table.releases.get(1).runs["rows"])
        and table.releases.unused_folders(2) == []
    )
    with pytest.raises(LookupError):
        table.read(number=4)


def test_job_count_does_not_scale_with_deleted_subjects(spark, tmp_path):
    def count_delete_jobs(subject_count):
        table = SubjectTable(spark, str(tmp_path / str(subject_count)))
        deleted_df = readings(
            spark, **{f"S{number}": number for number in range(subject_count)}
        )
        table.replace(deleted_df.union(readings(spark, Kept=1)))
        job_count = count_spark_jobs(
            spark, lambda: table.replace(deleted_df.limit(0), lambda: deleted_df)
        )
        assert (
            values(table.read()) == {"Kept": 1}
            and table.releases.get().details["marker_count"] == subject_count
        )
        return job_count

    assert count_delete_jobs(1001) <= count_delete_jobs(1) + 3


def test_write_commits_on_top_of_concurrent_release(spark, tmp_path):
    table = SubjectTable(spark, str(tmp_path))
    table.replace(readings(spark, A=1, B=1))

    def get_subjects_after_concurrent_write():
        if table.releases.count() == 1:
            table.replace(readings(spark, B=2))
        return readings(spark, A=0)

    table.replace(readings(spark, A=3), get_subjects_after_concurrent_write)
    assert (table.releases.count(), values(table.read())) == (3, {"A": 3, "B": 2})


def test_two_releases_are_compared_second_by_second(spark, tmp_path):
    def make_resting_df(subject, rates):
        rows = [
            ("Resting", subject, add_seconds(START, second), rate)
            for second, rate in rates.items()
        ]
        return make_df(
            spark,
            rows,
            "folder STRING, subject_id STRING, ts TIMESTAMP_NTZ, hr_fitbit DOUBLE",
        )

    outputs = OutputStore(spark, str(tmp_path))
    initial_df = make_resting_df("A", {0: 60.0, 1: 60.0, 2: 60.0, 3: None, 4: None})
    outputs.training_set.rebuild(
        initial_df.union(make_resting_df("B", {0: 70.0})).union(
            make_resting_df("C", {0: 80.0})
        )
    )
    updated_df = make_resting_df(
        "A", {1: 60 + 5e-10, 2: 60 + 2e-9, 3: 60.0, 4: None, 5: None}
    )
    outputs.training_set.replace(updated_df, lambda: readings(spark, A=0, C=0))
    assert collect_sorted_tuples(compare_releases(outputs, 1, 2).drop("folder")) == [
        ("A", 1, 1, 2, 2),
        ("B", 0, 0, 0, 1),
        ("C", 0, 1, 0, 0),
    ]


def test_dropped_rows_are_counted_without_a_second_scan(spark):
    metrics, reports = DroppedRowMetrics(spark), []
    metrics.watch("ecg_rows")(spark.range(10), "IF(id < 3, 'missing', NULL)").collect()
    assert count_spark_jobs(spark, lambda: reports.append(metrics.report())) == 0
    assert reports == [{"ecg_rows": {"records": 10, "missing": 3}}]


def test_strict_mode_does_not_publish_on_malformed_timestamp(spark, tmp_path, request):
    request.addfinalizer(lambda: spark.conf.unset(STRICT_SETTING))
    spark.conf.set(STRICT_SETTING, "true")
    normalize_fitbit(
        spark,
        write_study(
            tmp_path / "first", fitbit_rows=make_tracker_rows("2024-5-1_0:0:0", None)
        ),
        str(tmp_path),
    )
    malformed_study_dir = write_study(
        tmp_path / "second", fitbit_rows=make_tracker_rows("2024-5-2_0:0:0", "soon")
    )
    with pytest.raises(MalformedTimeError, match="1 of 2 records of fitbit_rows"):
        normalize_fitbit(spark, malformed_study_dir, str(tmp_path))
    assert collect_sorted_tuples(
        OutputStore(spark, str(tmp_path)).device("fitbit").read().select("ts")
    ) == [(START,)]


def test_earlier_release_can_be_restored_and_updated(spark, tmp_path):
    table = SubjectTable(spark, str(tmp_path))
    table.replace(readings(spark, A=1, B=1, C=1))
    table.replace(readings(spark, A=2), lambda: readings(spark, A=0, C=0))
    table.replace(readings(spark, B=3))
    main(["restore", str(tmp_path), "2"])
    assert (values(table.read()), table.releases.get().details["restored_from"]) == (
        {"A": 2, "B": 1},
        2,
    )
    table.replace(readings(spark, A=5))
    assert [values(table.read(number=number)) for number in (3, 5)] == [
        {"A": 2, "B": 3},
        {"A": 5, "B": 1},
    ]


def test_restore_fails_when_release_folders_are_missing(spark, tmp_path):
    releases = ReleaseLog(spark, str(tmp_path))
    releases.publish(lambda _: Release(1, {"rows": ["cleared"]}, {}))
    with pytest.raises(FileNotFoundError, match="stored_run=cleared"):
        releases.restore(1)
    assert releases.count() == 1


def test_concurrent_writers_get_unique_release_numbers_without_shared_lock(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "_MOVE_LOCK", nullcontext())
    releases = ReleaseLog(spark, str(tmp_path))
    writer_ids = list(range(12))
    map_concurrently(
        spark,
        lambda writer_id: releases.publish(
            lambda latest: Release(latest.number + 1, {}, {"by": writer_id})
        ),
        writer_ids,
    )
    assert (
        sorted(
            releases.get(number + 1).details["by"] for number in range(releases.count())
        )
        == writer_ids
    )
    assert len(list((tmp_path / "releases").iterdir())) == len(writer_ids)


def test_publish_succeeds_without_hard_link_support(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage.os, "link", Mock(side_effect=PermissionError))
    releases = ReleaseLog(spark, str(tmp_path))
    assert releases.publish(lambda _: Release(1, {}, {})) == releases.get()
