"""Verify that every query with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playledger.definitions import get_definition_names, render_definition
from playledger.named_queries import get_named_queries
from playledger.reports import queries as reports
from playledger.session import materialize
from tests.comparing import assert_tables_equal, run_sql
from tests.plans import assert_scalable, only_scalable_writes

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if name in get_definition_names()
}


def names_in(*modules):
    module_names = [module.__name__ for module in modules]
    return [name for name, query in QUERIES.items() if query.__module__ in module_names]


CASES = [
    *[("awkward_tables", name) for name in QUERIES],
]


def assert_as_defined(spark, name, folder):
    result_df = QUERIES[name](spark, folder)
    assert_scalable(result_df)
    assert_tables_equal(result_df, run_sql(render_definition(name), folder))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected test cases concurrently, since one small query leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_is_as_defined
    ]
    with only_scalable_writes(), ThreadPoolExecutor(4) as pool:
        futures = {}
        for test in selected_tests:
            tables, name = (test.callspec.params[param] for param in ("tables", "name"))
            folder = request.getfixturevalue(tables)
            futures[tables, name] = pool.submit(assert_as_defined, spark, name, folder)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_is_as_defined(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_sql_definition_returns_rows_for_edge_case_tables(awkward_tables, name):
    assert len(run_sql(render_definition(name), awkward_tables)) > 0


def test_plan_check_rejects_materialized_cross_join(spark):
    with only_scalable_writes(), pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
