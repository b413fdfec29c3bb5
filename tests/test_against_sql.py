"""Check that every job with a reference SQL file returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerclose.jobs import discover_jobs
from tests.support.results import assert_matches_sql, sql_file_path

JOBS = {
    name: job for name, job in discover_jobs().items() if sql_file_path(job).exists()
}

pytestmark = pytest.mark.filterwarnings("ignore:No balances")


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected cases up front to run concurrently, as one job leaves most cores idle."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_books", "awkward_books", "empty_books"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(request, results, name, tables):
    result = results[name, tables].result()
    assert_matches_sql(result, JOBS[name], request.getfixturevalue(tables))
    assert result.num_rows > 0 or tables == "empty_books"
