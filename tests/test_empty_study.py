"""Verify that every job runs and returns no rows before any study data is uploaded."""

import pytest

from somnigrid.jobs import BATCH_JOBS, LIVE_JOBS
from somnigrid.sources.schemas import RAW_SCHEMAS
from somnigrid.streaming.replay import replay
from tests.support import collect_sorted_tuples, write_study


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory, run_ahead):
    study_dir = write_study(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(RAW_SCHEMAS, [])
    )

    def collect_job_rows(job):
        return collect_sorted_tuples(
            BATCH_JOBS[job](spark, study_dir)
            if job in BATCH_JOBS
            else replay(LIVE_JOBS[job](spark), study_dir)
        )

    return run_ahead(test_job_gives_no_rows, collect_job_rows)


@pytest.mark.parametrize("job", [*BATCH_JOBS, *LIVE_JOBS])
def test_job_gives_no_rows(outcomes, job):
    assert outcomes[job].result() == []
