"""Test that every job with a reference SQL definition returns the same result as that definition."""

from forecourt.cli import JOBS
from forecourt.definitions import has_definition
from tests.support.jobs import ALL_DATASETS, parametrize_job_runs
from tests.support.tables import assert_matches_sql_definition

DEFINITIONS = {name: name for name in JOBS if has_definition(name)}


@parametrize_job_runs(*DEFINITIONS, on=ALL_DATASETS)
def test_job_matches_sql_definition(run):
    assert_matches_sql_definition(run.table, run.data_dir, DEFINITIONS[run.job])
