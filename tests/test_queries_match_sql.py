"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import DataFrame

from panelwatch.cli import get_named_queries
from panelwatch.operators.segments import SEGMENT_ROWS_SETTING
from tests.support import assert_matches_sql, collect_rows

QUERIES = get_named_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
WITH_SQL = [name for name in QUERIES if SQL_BY_QUERY[name]]
WITHOUT_SQL = [name for name in QUERIES if not SQL_BY_QUERY[name]]

# One representative query for each combination of time series window operations.
TIME_SERIES_QUERIES = [
    "configured_exceptions",
    "threshold_sweep",
    "duplicate_key",
    "stale_price",
    "unit_error",
    "yoy_growth",
    "forward_fill",
    "growth_stats",
    "calendar_growth",
    "point_in_time_outlier",
    "robust_growth_outlier",
    "peer_growth_outlier",
    "iterative_outlier_clipping",
    "growth_outlier_triage",
    "stale_price_crosscheck",
    "flagged_trends",
    "exception_rates",
    "restatements",
    "panel_versions",
]


@pytest.fixture(scope="module")
def started(request):
    """Run a test's selected queries in a thread pool, since each is mostly idle on tables this small."""
    futures = {}

    def get_result(test_name: str, name: str, spark, input_dir: str) -> DataFrame:
        if test_name not in futures:
            query_names = (
                item.callspec.params["name"]
                for item in request.session.items
                if item.originalname == test_name
            )
            futures[test_name] = {
                query_name: pool.submit(evaluate, query_name, spark, input_dir)
                for query_name in query_names
            }
        return futures[test_name][name].result()

    with ThreadPoolExecutor(4) as pool:
        yield get_result


@pytest.fixture
def result_on(request, started, name):
    return partial(started, request.node.originalname, name)


@pytest.fixture(scope="module")
def tiny_segments(spark):
    """Return a session that splits all but the shortest series into three-row segments, shorter than the growth lag."""
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, "3")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    return session


def evaluate(name: str, spark, input_dir: str) -> DataFrame:
    return QUERIES[name](spark, input_dir).checkpoint()


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(result_on, spark, sample_dir, name):
    assert_matches_sql(result_on(spark, sample_dir), SQL_BY_QUERY[name], sample_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_tables(result_on, spark, awkward_dir, name):
    assert assert_matches_sql(
        result_on(spark, awkward_dir), SQL_BY_QUERY[name], awkward_dir
    ), "nothing was compared"


@pytest.mark.parametrize("name", TIME_SERIES_QUERIES)
def test_matches_sql_with_segmented_series(result_on, tiny_segments, awkward_dir, name):
    assert_matches_sql(
        result_on(tiny_segments, awkward_dir), SQL_BY_QUERY[name], awkward_dir
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_empty_tables(result_on, spark, empty_dir, name):
    assert_matches_sql(result_on(spark, empty_dir), SQL_BY_QUERY[name], empty_dir)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_on_empty_tables(
    result_on, spark, empty_dir, name
):
    assert collect_rows(result_on(spark, empty_dir)) == []
