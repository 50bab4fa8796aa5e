"""Test queries against their SQL definition or the mail model on input with nulls, duplicates and malformed values."""

import pytest

from adloom.queries import definitions
from tests import odd_rows
from tests.mail_model import MODELLED_QUERIES, MailModel
from tests.support import assert_same_rows, query_duckdb


@pytest.fixture(scope="module")
def data_dir(land) -> str:
    return land(**odd_rows.tables()).root


@pytest.mark.parametrize("name", MODELLED_QUERIES)
def test_query_matches_mail_model(results, data_dir, name):
    MailModel(data_dir).check(name, results[name].result())


@pytest.mark.parametrize("name", definitions.list_defined_queries())
def test_query_matches_sql_definition(results, data_dir, name):
    expected = query_duckdb(data_dir, definitions.render_sql(name))

    assert expected
    assert_same_rows(results[name].result(), expected)
