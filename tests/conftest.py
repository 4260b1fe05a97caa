import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.jobs import run_job
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use a time zone with DST to expose unintended time zone conversions of local timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables large enough to train models on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    """Directory of realistic tables with a few hundred cars."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with ties, duplicates, nulls, boundary values and one hot key."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def started_jobs(request, spark, sample_dir, awkward_dir, tmp_path_factory):
    """Start the jobs for the module's selected tests in the background and yield their futures."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "run" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, dataset): pool.submit(
            run_job, spark, job, data_dirs[dataset], str(tmp_path_factory.mktemp(job))
        )
        for job, dataset in (test.callspec.params["run"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_jobs):
    """Wait for the job requested through `parametrize_job_runs` and return its result."""
    return started_jobs[request.param].result()
