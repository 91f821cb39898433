"""Compare each query with its reference SQL, if any, on sample data, edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import QUERIES, assert_matches_sql, get_reference_sql


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each mostly waits for small Spark jobs."""
    source_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, source_dir), get_reference_sql(name), source_dir
        )

    with ThreadPoolExecutor(5) as pool:
        query_names = [
            case["name"] for case in cases if case["comparisons"] == request.param
        ]
        yield {name: pool.submit(compare, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
