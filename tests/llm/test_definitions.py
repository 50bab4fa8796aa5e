import duckdb
import pytest

from adloom.llm import definitions, queries
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_overlap, definitions.BENCHMARK_OVERLAP_SQL),
        (queries.near_copy_groups, definitions.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.archived_pages, definitions.ARCHIVED_PAGES_SQL),
    ],
    ids=["benchmark_overlap", "near_copy_groups", "archived_pages"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]

    assert_same_rows(collect_rows(query(spark, data_dir)), expected)
