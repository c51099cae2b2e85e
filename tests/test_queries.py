"""Compare each built-in query with its reference SQL, run in DuckDB."""

import pytest

from tests.support import assert_same_rows, data_dir, expected_rows
from tillroll.catalog import QUERIES
from tillroll.plans import sql
from tillroll.session import run_concurrently


@pytest.mark.parametrize("name", [name for name in QUERIES if sql.exists(name)])
def test_matches_reference_sql_on_shop_edge_case_and_empty_data(
    spark, awkward_dir, empty_dir, name
):
    def assert_matches_sql(input_dir: str) -> None:
        expected = expected_rows(name, input_dir)
        assert (expected.num_rows == 0) == (input_dir == empty_dir)
        assert_same_rows(QUERIES[name](spark, input_dir), expected)

    run_concurrently(
        spark, assert_matches_sql, [data_dir("sf0.01"), awkward_dir, empty_dir]
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if not sql.exists(name)])
def test_queries_without_reference_sql_return_no_rows_on_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
