"""Tests that the partition count for sorting long series scales with row count. All recordings are synthetic."""

import re

import pytest

from somnigrid.audits.heart_rate_faults import stuck_sensor_runs
from somnigrid.audits.wristband import sampling_rate_audit
from somnigrid.devices.accelerometer import accelerometer_features, activity_epochs
from somnigrid.operators import blocks
from tests.support import assert_same_rows, to_pandas, get_physical_plan


@pytest.fixture
def spread_plan(spark, awkward_study, monkeypatch):
    """Run a job with a low rows-per-task limit, assert its result is unchanged, and return its physical plan."""

    def run_job(job):
        expected_pdf = to_pandas(job(spark, awkward_study))
        monkeypatch.setattr(blocks, "SORTED_ROWS_PER_TASK", 1)
        row_count = max(
            get_shuffle_partition_counts(get_physical_plan(job(spark, awkward_study)))
        )
        monkeypatch.setattr(blocks, "SORTED_ROWS_PER_TASK", -(-row_count // 7))
        result_df = job(spark, awkward_study)
        assert_same_rows(to_pandas(result_df), expected_pdf)
        return get_physical_plan(result_df)

    return run_job


def get_shuffle_partition_counts(plan):
    """Return the partition count of each shuffle keyed by block and by source or source file."""
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(block#[^)]*source[^)]*, (\d+)\)", plan
        )
    ]


def test_sampling_rate_audit_partitions_scale_with_row_count(spread_plan):
    assert 7 in get_shuffle_partition_counts(spread_plan(sampling_rate_audit))


def test_stuck_sensor_runs_partitions_scale_with_row_count(spread_plan):
    assert set(get_shuffle_partition_counts(spread_plan(stuck_sensor_runs))) == {7}


def test_activity_epochs_partitions_scale_with_row_count(spread_plan):
    assert set(get_shuffle_partition_counts(spread_plan(activity_epochs))) == {7}


def test_sample_label_join_is_copartitioned_and_reuses_shuffle(spread_plan):
    plan = spread_plan(accelerometer_features)
    assert set(get_shuffle_partition_counts(plan)) == {7} and "ReusedExchange" in plan
