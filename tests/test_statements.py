"""Check that each job with a reference SQL statement returns exactly the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.plans.catalog import JOBS
from ledgerloom.plans.statements import has_statement, load_statement
from tests.support.compare import assert_matches_sql

CASES = [
    (name, dataset)
    for dataset in ("sample", "hostile", "empty")
    for name in JOBS
    if has_statement(name)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Run the selected comparisons concurrently, because a single small job leaves most cores idle."""

    def compare(name: str, data: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, data_dirs[data]), load_statement(name), data_dirs[data]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
