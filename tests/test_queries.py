"""Test named queries against their SQL or Python reference implementations on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokehouse.catalogue import QUERIES
from spokehouse.statements import has_statement, load_statement
from tests.support import plain_queries
from tests.support.compare import assert_same_rows, get_column_types
from tests.support.tables import run_sql

# Maps each test scenario to its Spark session fixture and data directory fixture.
SETTINGS = {
    "sample": ("spark", "sample_dir"),
    "odd": ("spark", "odd_dir"),
    "odd_without_broadcasts": ("cramped_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}

SQL_REFERENCE_QUERIES = [name for name in QUERIES if has_statement(name)]
PYTHON_REFERENCE_QUERIES = [name for name in QUERIES if hasattr(plain_queries, name)]
QUERIES_WITHOUT_REFERENCE = [
    name
    for name in QUERIES
    if name not in SQL_REFERENCE_QUERIES + PYTHON_REFERENCE_QUERIES
]


@pytest.fixture(scope="module")
def results(request):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""

    def run_query(name, session, data_dir):
        return QUERIES[name](session, data_dir).toArrow(), data_dir

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["setting"]) for params in selected_params]
    inputs = {
        setting: list(map(request.getfixturevalue, SETTINGS[setting]))
        for _, setting in cases
    }
    pool = ThreadPoolExecutor(6)
    yield {
        (name, setting): pool.submit(run_query, name, *inputs[setting])
        for name, setting in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", SETTINGS)
@pytest.mark.parametrize("name", SQL_REFERENCE_QUERIES)
def test_query_matches_sql_reference(results, name, setting):
    actual, data_dir = results[name, setting].result()
    expected = run_sql(data_dir, load_statement(name))
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
    assert actual.num_rows or setting == "empty"


@pytest.mark.parametrize("setting", SETTINGS)
@pytest.mark.parametrize("name", PYTHON_REFERENCE_QUERIES)
def test_query_matches_python_reference(results, name, setting):
    actual, data_dir = results[name, setting].result()
    if name == "weekly_warehouse_analytics":
        assert len(actual["load_id"].drop_null().unique()) == actual.num_rows
        actual = actual.drop_columns("load_id")
    assert_same_rows(actual, getattr(plain_queries, name)(data_dir))
    assert actual.num_rows or setting == "empty"


@pytest.mark.parametrize("setting", ["odd_without_broadcasts", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_REFERENCE)
def test_query_without_reference_handles_edge_case_and_empty_tables(
    results, name, setting
):
    actual, _ = results[name, setting].result()
    has_total_row = name == "approx_monthly_distincts"
    assert (actual.num_rows > has_total_row) == (setting != "empty")
