"""Test that every query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymeans.queries.catalog import all_queries
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = {name: query for name, query in all_queries().items() if query.sql}


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently, since a small Spark job leaves most cores idle."""

    def run_query_and_sql(name, data_dir):
        return QUERIES_WITH_SQL[name].run(spark, data_dir).toArrow(), run_sql(
            QUERIES_WITH_SQL[name].sql, data_dir
        )

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module:
            name, tables = item.callspec.params["name"], item.callspec.params["tables"]
            futures[name, tables] = pool.submit(
                run_query_and_sql, name, request.getfixturevalue(tables)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name, tables):
    assert_same_rows(*outcomes[name, tables].result())
