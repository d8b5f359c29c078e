"""Run every query on sample, edge-case and empty tables, and compare it with its reference SQL where available."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from brickbeta.queries import all_queries
from tests.support import assert_rows_equal, large_data_paths, collect_rows, run_sql

QUERIES = all_queries()


def get_reference_sql(query):
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward as if large", "empty"]
)
def scenario(request):
    return request.param


@pytest.fixture(scope="module")
def folder(request, scenario):
    return request.getfixturevalue(f"{scenario.split()[0]}_tables")


@pytest.fixture(scope="module")
def results(request, spark, folder, scenario):
    """Run the selected queries concurrently, since query planning dominates their runtime on small tables."""

    def run_query(query):
        result = query(spark, folder)
        return result.columns, collect_rows(result)

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with (
        large_data_paths(spark) if scenario.endswith("large") else nullcontext()
    ), ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(run_query, query)
            for name, query in QUERIES.items()
            if name in selected
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(folder, results, name):
    columns, rows = results[name].result()
    if statement := get_reference_sql(QUERIES[name]):
        expected = run_sql(folder, statement)
        assert columns == expected.column_names
        assert_rows_equal(rows, expected)
