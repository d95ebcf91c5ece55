"""Every job with an equivalent SQL statement returns the same result on dirty sample data."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from tests.support.feeds import write_dirty_inputs
from tests.support.results import assert_same_table, run_sql
from tillhouse.cli import discover_jobs
from tillhouse.plans import sql

JOBS_WITH_SQL = [
    name for name in discover_jobs() if files(sql).joinpath(f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def rough_dir(data_root, tmp_path_factory):
    return write_dirty_inputs(data_root / "sf0.01", tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="module")
def running(spark, rough_dir, request):
    """Yield a future per selected job. Jobs run concurrently because each leaves cores idle."""

    def run_job(name):
        return discover_jobs()[name](spark, rough_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_statement(running, rough_dir, name):
    expected = run_sql(rough_dir, sql.load_statement(name))
    assert len(expected) > 0
    assert_same_table(running[name].result(), expected)
