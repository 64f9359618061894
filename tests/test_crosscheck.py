"""Cross-check every query that has a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import odd_tables
from tests.support import assert_same_rows, query_duckdb, write_data_folder
from tripflow.catalog import discover_queries
from tripflow.crosscheck import load_duckdb_statements

QUERIES = discover_queries()
STATEMENTS = load_duckdb_statements()


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    if request.param == "odd":
        return write_data_folder(
            tmp_path_factory.mktemp("odd"), files_per_table=3, **odd_tables()
        )
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently because each is too small to saturate the cores."""
    selected = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if item.path == request.path
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in selected
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_duckdb(results, data_dir, name):
    assert_same_rows(results[name].result(), query_duckdb(data_dir, STATEMENTS[name]))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_sql_returns_finite_values(results, name):
    result = results[name].result()
    double_cols = [field.name for field in result.schema if field.type == "double"]
    for row in result.select(double_cols).to_pylist():
        assert all(
            value is None or abs(value) < float("inf")
            for column, value in row.items()
            if column != "trip_distance"
        )
