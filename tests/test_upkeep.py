"""Tests for subject withdrawal and compaction, including failures and concurrent writers. All rows are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from somnigrid.plans.upkeep import release_per_protocol_set
from somnigrid.sinks.outputs import OutputStore
from somnigrid.sinks.subject_table import SubjectTable
from tests.support import (
    add_seconds,
    epoch_seconds,
    get_file_mtimes,
    make_df,
    collect_sorted_tuples,
    write_study,
)

START = datetime(2024, 5, 1, 9)


def readings(spark, seconds=(0,), **bpm_by_subject):
    rows = [
        (subject, add_seconds(START, second), float(bpm))
        for subject, bpm in bpm_by_subject.items()
        for second in seconds
    ]
    return make_df(
        spark, rows, "subject_id STRING, ts TIMESTAMP_NTZ, hr_ticwatch DOUBLE"
    )


def read_heart_rates(table, release_number=None):
    return collect_sorted_tuples(
        table.read(number=release_number).select("subject_id", "hr_ticwatch")
    )


def test_withdraw_is_metadata_only_and_idempotent(spark, tmp_path):
    table = SubjectTable(spark, str(tmp_path))
    table.withdraw(readings(spark, A=0))
    assert not table.exists() and table.compact() == 0
    table.replace(readings(spark, A=1, B=1))
    original_mtimes = get_file_mtimes(tmp_path / "rows")
    for _ in ("first time", "repeated"):
        table.withdraw(readings(spark, (0, 1), A=0, Unknown=0))
    assert (
        table.releases.count(),
        read_heart_rates(table),
        read_heart_rates(table, 1),
    ) == (2, [("B", 1)], [("A", 1), ("B", 1)])
    table.withdraw(readings(spark, B=0))
    assert (
        read_heart_rates(table) == []
        and get_file_mtimes(tmp_path / "rows") == original_mtimes
    )
    table.replace(readings(spark, A=2))
    assert read_heart_rates(table) == [("A", 2)]


def test_compaction_merges_small_runs_and_skips_large_run(spark, tmp_path):
    table = SubjectTable(spark, str(tmp_path))
    table.replace(readings(spark, A=1, B=1, C=1, D=1))
    table.replace(readings(spark, A=2).selectExpr("*", "map('steps', '3') AS further"))
    table.replace(readings(spark, E=3))
    original_rows, (large_run,) = (
        collect_sorted_tuples(table.read()),
        table.releases.get(1).runs["rows"],
    )
    assert [table.compact(max_runs) for max_runs in (3, 2, 2)] == [0, 2, 0]
    runs = table.releases.get().runs["rows"]
    assert (
        collect_sorted_tuples(table.read()) == original_rows
        and len(runs) == 2
        and large_run in runs
    )
    assert (
        table.compact(most_superseded_share=0) == 1
        and collect_sorted_tuples(table.read()) == original_rows
    )
    assert any(folder.endswith(large_run) for folder in table.releases.unused_folders())


@pytest.mark.parametrize(
    ("rival", "expected"),
    [
        (
            lambda spark, table: table.replace(readings(spark, B=2)),
            [("B", 2), ("C", 1)],
        ),
        (lambda spark, table: table.withdraw(readings(spark, B=0)), [("C", 1)]),
        (lambda spark, table: table.rebuild(readings(spark, D=2)), [("D", 2)]),
        (
            lambda spark, table: table.releases.restore(1),
            [("A", 1), ("B", 1), ("C", 1)],
        ),
    ],
    ids=["replace", "withdraw", "rebuild", "restore"],
)
def test_compaction_preserves_concurrent_commits(
    spark, tmp_path, monkeypatch, rival, expected
):
    table = SubjectTable(spark, str(tmp_path))
    table.replace(readings(spark, A=1, B=1, C=1))
    table.withdraw(readings(spark, A=0))
    publish_release = table.releases.publish

    def publish_after_concurrent_commit(build_next_release):
        rival(spark, SubjectTable(spark, str(tmp_path)))
        return publish_release(build_next_release)

    monkeypatch.setattr(table.releases, "publish", publish_after_concurrent_commit)
    assert table.compact() == 1 and read_heart_rates(table) == expected


def test_per_protocol_set_keeps_subjects_at_minimum_coverage(spark, tmp_path):
    start_epoch = epoch_seconds(START)
    seconds_by_subject = {"Enough": 60, "Short": 59}
    study_dir = write_study(
        tmp_path / "study",
        empatica_acc=[
            (subject, "f", start_epoch, start_epoch, 128.0, 0.0, 0.0)
            for subject in seconds_by_subject
        ],
        ticwatch_rows=[
            (subject, "f", int(start_epoch + second) * 1000, 70.0)
            for subject, count in seconds_by_subject.items()
            for second in range(1, count + 1)
        ],
    )
    report_df = release_per_protocol_set(
        spark, study_dir, str(tmp_path / "out"), required=["Resting"]
    )
    assert collect_sorted_tuples(report_df) == [
        ("Enough", "", 121, 121, 120 * 70),
        ("Short", "Resting", 119, 0, 0),
    ]
    assert (
        OutputStore(spark, str(tmp_path / "out")).training_set.read(number=1).count()
        == 240
    )
