"""Check that each job with a reference SQL query matches the result of running that query in DuckDB."""

import importlib
import importlib.util

import pytest

from tallyworks.plans import all_jobs
from tallyworks.sources.tables import SCHEMAS
from tests.support import assert_matches_sql, sample_dir, write_tables


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS = [
    pytest.param(job, id=name)
    for name, job in all_jobs().items()
    if get_reference_sql(job)
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_on_sample_tables(spark, job, sample):
    data_dir = sample_dir(sample)
    assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_on_empty_tables(spark, job, empty_dir):
    assert_matches_sql(job(spark, empty_dir), get_reference_sql(job), empty_dir)
