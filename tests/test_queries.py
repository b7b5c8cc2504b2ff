"""Tests that every query with a reference SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from linkloom.queries import (
    crawl,
    crawl_sql,
    files,
    files_sql,
    insights,
    insights_sql,
    ranking,
    ranking_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    structure,
    structure_sql,
)
from linkloom.session import session_settings
from tests.comparison import assert_same_table, run_sql
from tests.helpers import LARGE_DATA_SETTINGS

SQL_MODULES = {
    files: files_sql,
    steps: steps_sql,
    ranking: ranking_sql,
    insights: insights_sql,
    crawl: crawl_sql,
    structure: structure_sql,
    streams: streams_sql,
}
CASES = {
    name: (query, getattr(sql_module, name.upper()))
    for module, sql_module in SQL_MODULES.items()
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
}

# Queries with special handling for empty input.
EMPTY_TABLE_QUERIES = [
    "report_saved_state",
    "rank_agreement",
    "rank_by_month",
    "rank_percentiles",
    "graph_profile",
    "link_depth",
    "related_pages",
    "schedule_recrawl",
    "encode_link_graph",
    "stream_ingest_adjacency",
    "stream_in_degree",
]
RUNS = [
    *((name, "small_dir") for name in CASES),
    *((name, "odd_dir") for name in CASES),
    *((name, "empty_dir") for name in EMPTY_TABLE_QUERIES),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since one query on tiny tables leaves most cores idle."""

    def run_query(name, data_dir, settings):
        session = spark.newSession()
        with session_settings(session, settings):
            return CASES[name][0](session, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    futures = {}
    for item in selected_tests:
        name, data_fixture = (
            item.callspec.params["name"],
            item.callspec.params["tables"],
        )
        settings = LARGE_DATA_SETTINGS if data_fixture == "odd_dir" else {}
        with suppress(pytest.skip.Exception):
            data_dir = request.getfixturevalue(data_fixture)
            futures[name, data_fixture] = pool.submit(
                run_query, name, data_dir, settings
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), RUNS)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(CASES[name][1], request.getfixturevalue(tables))
    assert_same_table(results[name, tables].result(), expected)
