"""Tests that queries match their reference SQL, where one is defined."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from plumeline.queries import catalog
from tests.compare import assert_same_rows, run_sql

QUERIES = catalog()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
# One query for each sample table, and for each of the main rules.
SAMPLE_DATA_QUERIES = [
    "append_station_average",
    "feed_health",
    "monitor_sensor_files",
    "peer_faulty_sensors",
    "sliding_average",
    "status_events",
    "upsert_station_status",
]


@pytest.fixture(scope="module")
def rough_results(request, spark, rough_dir):
    """Yield futures for the selected queries, run concurrently because they mostly wait on tables this small."""

    def run_query(name):
        return QUERIES[name](spark, rough_dir).toArrow()

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if "rough_results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_sql_on_messy_data(rough_results, rough_dir, name):
    expected = run_sql(SQL_BY_QUERY[name], rough_dir)
    assert expected.num_rows > 0
    assert_same_rows(rough_results[name].result(), expected)


@pytest.mark.parametrize("name", SAMPLE_DATA_QUERIES)
def test_query_matches_sql_on_sample_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(SQL_BY_QUERY[name], data_dir)
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
