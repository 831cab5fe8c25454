"""Tests that queries match their reference SQL across datasets and plan configurations."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.stated_results import REFERENCE_QUERIES
from tests.support import CASES, PLAN_CONFS, settings


@pytest.fixture(scope="module", params=CASES, ids="-".join)
def comparisons(request, spark):
    """Check all selected queries concurrently, since one query on small tables leaves cores idle."""
    dataset_name, plan_name = request.param
    tables = request.getfixturevalue(dataset_name)
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )

    def assert_matches_reference(query):
        tables.assert_matches(tables.run(query), REFERENCE_QUERIES[query])

    with settings(spark, PLAN_CONFS[plan_name]), ThreadPoolExecutor(6) as pool:
        queries = dict.fromkeys(
            item.callspec.params["query"] for item in selected_tests
        )
        return {
            query: pool.submit(assert_matches_reference, query)
            for query in reversed(queries)
        }


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_result_matches_reference_sql(comparisons, query):
    comparisons[query].result()
