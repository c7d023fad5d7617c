"""Tests that each query matches its reference SQL, where one exists."""

import pytest

from pitmetry.plans import sql
from pitmetry.plans.index import discover_queries
from tests.comparison import assert_same_rows, run_sql
from tests.concurrency import submit_selected_cases

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]


@pytest.fixture(scope="module")
def answers(request, spark, sample_dir, awkward_dir, empty_dir):
    data_dirs = {
        "sample_dir": sample_dir,
        "awkward_dir": awkward_dir,
        "empty_dir": empty_dir,
    }

    def run_query(name, tables):
        return QUERIES[name](spark, data_dirs[tables]).toArrow()

    yield from submit_selected_cases(request, run_query, "name", "tables")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, answers, name, tables):
    expected = run_sql(request.getfixturevalue(tables), sql.get_statement(name))
    assert expected.num_rows > 0
    assert_same_rows(answers[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(answers, empty_dir, name, tables):
    result = answers[name, tables].result()
    if name in QUERIES_WITH_SQL:
        assert_same_rows(result, run_sql(empty_dir, sql.get_statement(name)))
    else:
        expected_row_count = 4 if name == "live_dashboard_refresh" else 0
        assert result.num_rows == expected_row_count
