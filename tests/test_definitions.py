"""Tests that each job with a SQL definition returns the same rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartload.jobs import discover_batch_jobs
from tests.support import DEFINITIONS, assert_matches_sql, collect_sorted_rows

JOBS = discover_batch_jobs()

# Jobs that return one row per table, even for empty tables, mapped to their row count column.
TABLE_REPORTS = {
    "warehouse_status": "rows_total",
    "warehouse_publish": "rows_total",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, stores):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""

    def compare(job_name: str, store: str) -> None:
        folder = stores[store]
        assert_matches_sql(
            JOBS[job_name](spark, folder), folder, DEFINITIONS.statement(job_name)
        )

    cases = [
        (test.callspec.params["name"], test.callspec.params["store"])
        for test in request.session.items
        if test.function is test_job_matches_its_definition
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("store", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if name in DEFINITIONS])
def test_job_matches_its_definition(comparisons, name, store):
    comparisons[name, store].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in DEFINITIONS])
def test_job_without_definition_handles_empty_store(spark, stores, name):
    result_df = JOBS[name](spark, stores["empty"])
    if name in TABLE_REPORTS:
        assert set(collect_sorted_rows(result_df, TABLE_REPORTS[name])) == {(0,)}
    else:
        assert result_df.collect() == []
