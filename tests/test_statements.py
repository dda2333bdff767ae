"""Tests that each query exactly matches its reference SQL on typical, edge-case and empty tables.

Queries without reference SQL must return no rows on empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import write_tables
from tests.comparing import assert_matches_reference_sql
from tickertone.plans import sql
from tickertone.plans.catalog import all_queries

QUERIES = all_queries()
CASES = [
    (query_name, dataset)
    for query_name in QUERIES
    for dataset in (
        ("ordinary", "odd", "empty") if sql.has_statement(query_name) else ("empty",)
    )
]


@pytest.fixture(scope="module")
def checks(request, spark, data_dir, odd_dir, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently because one small query leaves most cores idle."""
    dataset_dirs = {
        "ordinary": data_dir,
        "odd": odd_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }

    def check_query(query_name, dataset):
        result_df = QUERIES[query_name](spark, dataset_dirs[dataset])
        if sql.has_statement(query_name):
            assert_matches_reference_sql(result_df, query_name, dataset_dirs[dataset])
        else:
            assert result_df.collect() == []

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_result(checks, case):
    checks[case].result()
