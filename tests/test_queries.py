"""Test queries against their reference SQL on typical, edge-case and empty extracts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from tillhouse.queries.index import all_queries, get_reference_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since small Spark jobs spend most of their time waiting."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, data, name):
    expected = run_sql(request.getfixturevalue(data), get_reference_sql(QUERIES[name]))
    assert_same_rows(results[name, data].result(), expected)
