"""Tests for every registered query, compared with its reference SQL where available."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from fleetzones.plans.registry import QUERIES, get_query_sql
from fleetzones.session import MIN_SLICE_ROWS
from fleetzones.sources.inputs import INPUT_SCHEMAS
from tests import builders
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]


def run_selected(
    request, spark, data_dir: str, spark_conf: dict[str, str]
) -> Iterator[dict[str, Future]]:
    """Run the selected tests' queries in a thread pool, since each leaves most cores idle on small tables."""

    def run_query(name: str):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).toArrow()

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(inheritable_thread_target(spark)(run_query), name)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_results(request, spark, data_dir):
    yield from run_selected(request, spark, data_dir, {})


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    spark_conf = {
        MIN_SLICE_ROWS.key: "10",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    yield from run_selected(request, spark, odd_dir, spark_conf)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, schema in INPUT_SCHEMAS.items():
        builders.write(empty_dir / f"{name}.parquet" / "part-0.parquet", [], schema)
    yield from run_selected(request, spark, str(empty_dir), {})


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, sample_results, data_dir):
    result = sample_results[name].result()
    assert result.num_rows
    assert_matches_sql(result, get_query_sql(name), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases_with_slicing_and_non_utc_time_zone(
    name, odd_results, odd_dir
):
    result = odd_results[name].result()
    assert result.num_rows
    assert_matches_sql(result, get_query_sql(name), odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(name, empty_results):
    assert empty_results[name].result().num_rows == 0
