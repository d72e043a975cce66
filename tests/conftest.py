"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from somnigrid.session import build_session
from tests.awkward_study import build_edge_case_tables
from tests.support import write_study


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with DST, so every test also checks that results are time zone independent."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # The inputs are tiny, so the optimizing JIT compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
            ),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the generated studies sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a function that submits ``run_job(job)`` for each selected case of a test and returns the futures by job.

    On tiny inputs, query planning dominates a job's runtime, so running a few concurrently saves most of the time.
    """
    pool = ThreadPoolExecutor(max_workers=4)

    def submit_jobs(test_func, run_job):
        jobs = [
            item.callspec.params["job"]
            for item in request.session.items
            if item.function is test_func
        ]
        return {job: pool.submit(run_job, job) for job in jobs}

    yield submit_jobs
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def awkward_study(tmp_path_factory):
    """A small study with every kind of data quality issue, whose visits cross hour, midnight and DST boundaries."""
    return write_study(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())
