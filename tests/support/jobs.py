"""Helpers for running jobs under test. Jobs run concurrently because each leaves most cores idle on small tables."""

import inspect
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from forecourt.cli import JOBS

ALL_DATASETS = ("sample", "awkward")


@dataclass(frozen=True)
class Run:
    job: str
    data_dir: str
    out_dir: str
    result: DataFrame
    table: pa.Table


def run_job(spark, job, data_dir, out_dir):
    writes_output = "out_dir" in inspect.signature(JOBS[job]).parameters
    result_df = (
        JOBS[job](spark, data_dir, out_dir)
        if writes_output
        else JOBS[job](spark, data_dir)
    )
    return Run(job, data_dir, out_dir, result_df, result_df.toArrow())


def parametrize_job_runs(*jobs, on=("sample",)):
    """Parametrize a test with a completed `run` for each combination of job and dataset.

    Jobs run in the background, so no test in the same module may patch the library or change settings.
    """
    return pytest.mark.parametrize(
        "run",
        [(job, dataset) for job in jobs for dataset in on],
        indirect=True,
        ids="-".join,
    )
