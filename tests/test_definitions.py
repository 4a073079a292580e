"""Tests that queries match their SQL definitions, where one exists, and that all queries handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cellfade import definitions
from cellfade.catalog import get_all_queries
from tests.helpers import LOW_LIMITS, Warehouse, assert_same_rows

QUERIES = get_all_queries()
DEFINED = [name for name in QUERIES if name in definitions.names()]


@pytest.fixture(scope="module")
def warehouses(spark, sample_tables, awkward_tables, empty_tables):
    """Return the test warehouses by name. The edge-case tables use a separate session with ``LOW_LIMITS``."""
    low_limit_session = spark.newSession()
    for key, value in LOW_LIMITS.items():
        low_limit_session.conf.set(key, value)
    return {
        "sample": sample_tables,
        "awkward": Warehouse(low_limit_session, awkward_tables.folder),
        "empty": empty_tables,
    }


@pytest.fixture(scope="module")
def result_of(request, warehouses):
    """Run the selected tests' queries concurrently, since a single query on such small tables leaves most cores idle."""

    def run_query(tables: str, name: str):
        return warehouses[tables].run(QUERIES[name]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {
            (case["tables"], case["name"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        yield lambda tables, name: futures.pop((tables, name)).result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_sql_definition(warehouses, result_of, tables, name):
    actual = result_of(tables, name)
    expected = warehouses[tables].defined(name)
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_tables(warehouses, result_of, tables, name):
    expected = warehouses[tables].defined(name) if name in DEFINED else []
    assert_same_rows(result_of(tables, name), expected)
