"""Test that every query with an exact result matches its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartledger.operators.skew import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from cartledger.queries import (
    cleaning,
    cleaning_sql,
    dashboards,
    dashboards_sql,
    insights,
    insights_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    ranges,
    ranges_sql,
    reporting,
    reporting_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

QUERY_SQL_MODULE_PAIRS = [
    (cleaning, cleaning_sql),
    (loading, loading_sql),
    (reporting, reporting_sql),
    (ranges, ranges_sql),
    (dashboards, dashboards_sql),
    (quality, quality_sql),
    (insights, insights_sql),
    (streams, streams_sql),
]

# Case name -> (input tables fixture, minimum row count for a hot key).
CASES = {
    "sample": ("small_tables", DEFAULT_HOT_KEY_ROWS),
    "awkward": ("awkward_tables", DEFAULT_HOT_KEY_ROWS),
    "every_key_hot": ("awkward_tables", 2),
    "empty": ("empty_tables", DEFAULT_HOT_KEY_ROWS),
}

QUERIES = {
    name: (query, getattr(sql_module, name.upper()))
    for query_module, sql_module in QUERY_SQL_MODULE_PAIRS
    for name, query in vars(query_module).items()
    if callable(query)
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="module", params=QUERIES)
def results(request, spark):
    """Run a query and its reference SQL for each case, concurrently since the runs mostly wait."""
    query, sql = QUERIES[request.param]

    def run_case(data_dir, hot_key_rows):
        session = spark.newSession()
        session.conf.set(HOT_KEY_ROWS_SETTING, hot_key_rows)
        return query(session, data_dir).toArrow(), run_sql(data_dir, sql)

    with ThreadPoolExecutor(len(CASES)) as pool:
        return {
            case: pool.submit(
                run_case, request.getfixturevalue(fixture_name), hot_key_rows
            )
            for case, (fixture_name, hot_key_rows) in CASES.items()
        }


@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_sql(results, case):
    actual, expected = results[case].result()
    assert case == "empty" or expected.num_rows > 0
    assert_same_rows(actual, expected)
