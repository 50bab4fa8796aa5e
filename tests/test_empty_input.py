"""Check that every query succeeds on empty input tables."""

import pytest

from adloom.queries.catalogue import discover_queries


@pytest.fixture(scope="module")
def data_dir(land) -> str:
    return land().root


@pytest.mark.parametrize("name", discover_queries())
def test_query_runs_on_empty_tables(results, name):
    rows = results[name].result()

    if name == "ads_field_coverage":
        assert {(row["records"], row["missing"], row["malformed"]) for row in rows} == {
            (0, 0, 0)
        }
    else:
        assert rows == []
