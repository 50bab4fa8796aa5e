"""Test that every query with a SQL definition returns exactly the same rows as that definition."""

import pytest

from adloom.queries import definitions
from tests.support import assert_same_rows, query_duckdb


@pytest.mark.parametrize("name", definitions.list_defined_queries())
def test_query_matches_sql_definition(results, data_dir, name):
    expected = query_duckdb(data_dir, definitions.render_sql(name))

    assert expected
    assert_same_rows(results[name].result(), expected)
