"""Test that every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from importlib.resources import files

import pytest

from flowlake.queries.registry import all_queries
from tests.support.tables import assert_same_rows, collect_rows, run_statement

STATEMENTS = {
    file.name.removesuffix(".sql")
    for file in (files("flowlake.queries") / "sql").iterdir()
}
QUERIES = {name: query for name, query in all_queries().items() if name in STATEMENTS}


@pytest.fixture(scope="module")
def results(request, spark, dataset):
    """Run the selected queries concurrently, since each is mostly idle on small tables."""

    def run_query(name, data_dir):
        return collect_rows(QUERIES[name](spark, data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    keys = []
    for case in cases:
        with suppress(pytest.skip.Exception):
            keys.append((case["name"], dataset(case["data_dir"])))
    with ThreadPoolExecutor(4) as pool:
        yield {key: pool.submit(run_query, *key) for key in keys}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(
        results.pop((name, data_dir)).result(), run_statement(data_dir, name)
    )
