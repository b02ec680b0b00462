"""Check that every query with a SQL spec returns the same rows as that spec."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from shelfwatch.reports import discover_queries
from shelfwatch.specs import list_spec_names, load_spec_sql
from tests.compare import assert_matches_sql
from tests.scale import treated_as_large

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in list_spec_names()
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark):
    """Yield a future per selected comparison. They run concurrently because small jobs mostly wait."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare_to_spec(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, load_spec_sql(name)
        )

    with (
        treated_as_large(spark) if request.param == "awkward" else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(compare_to_spec, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_spec(comparisons, name):
    comparisons[name].result()
