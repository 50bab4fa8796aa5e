"""Helpers for building input, running SQL definitions and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adloom.sources.schemas import SCHEMAS


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows. Columns omitted from dict rows default to null."""
    column_names = _arrow_schema(schema).names
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    assert all(
        set(row) <= set(column_names) for row in records
    ), f"rows have columns besides {column_names}"
    return pa.Table.from_pylist(records, _arrow_schema(schema))


@cache
def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_parquet(path: Path, schema: str, rows: Iterable[Mapping | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the landing tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_rows(result: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in result.collect()]


def values_of(result: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = [tuple(row) for row in result.select(*(columns or result.columns)).collect()]
    return [row[0] if len(row) == 1 else row for row in sorted(rows, key=_sort_key)]


def evaluate(
    spark: SparkSession, build_expr: Callable[[str], str], inputs: Iterable[str | None]
) -> list:
    """Evaluate a SQL expression on each input string and return the results in input order."""
    result_df = make_df(spark, "place INT, text STRING", enumerate(inputs)).selectExpr(
        "place", build_expr("text")
    )
    return [
        value for _, value in sorted(result_df.collect(), key=lambda row: row.place)
    ]


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance. Column order must match."""
    actual = sorted(actual, key=_row_key)
    expected = sorted(expected, key=_row_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _same(
            actual_row, expected_row
        ), f"{len(actual)} against {len(expected)} rows; first difference:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} are expected"


def _row_key(row: Mapping) -> tuple:
    non_float_values = [
        None if isinstance(value, float) else value for value in row.values()
    ]
    return _sort_key([*non_float_values, *row.values()])


def _sort_key(value: object) -> tuple:
    if value is None:
        return ()
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (tuple(map(_sort_key, value)),)
    return (float(f"{value:.8g}") if isinstance(value, float) else value,)


def _same(left: object, right: object) -> bool:
    if isinstance(left, Mapping) and isinstance(right, Mapping):
        return list(left) == list(right) and _same(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_same, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
