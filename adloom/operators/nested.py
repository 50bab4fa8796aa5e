"""Flatten nested records. Columns are derived from the schema, so no data scan is needed."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr
from pyspark.sql.types import StructType

from adloom.functions.sql import quoted

SEPARATOR = "__"


def flat_name(field: str) -> str:
    """Return the flattened column name for a requested field, e.g. 'adGroup__name' for 'ad_group.name'."""
    return re.sub(r"_([a-z])", lambda match: match[1].upper(), field).replace(
        ".", SEPARATOR
    )


def leaf_paths(schema: StructType) -> list[tuple[str, ...]]:
    """Return the path to every non-struct field, in schema order. An array counts as a single leaf."""
    paths = []
    for field in schema:
        child_paths = (
            leaf_paths(field.dataType)
            if isinstance(field.dataType, StructType)
            else [()]
        )
        paths += [(field.name, *path) for path in child_paths]
    return paths


def flatten_struct(df: DataFrame, column: str, nested_only: bool = False) -> DataFrame:
    """Replace a struct column with one column per leaf field, named by its path inside the struct.

    With `nested_only`, scalars at the struct's top level are dropped.
    """
    paths = [
        path
        for path in leaf_paths(df.schema[column].dataType)
        if len(path) > 1 or not nested_only
    ]
    other_columns = [quoted(name) for name in df.columns if name != column]
    return df.selectExpr(
        *other_columns, *[_leaf_select_expr(column, path) for path in paths]
    )


def flatten_elements(
    df: DataFrame, column: str, leaf_names: Collection[str]
) -> DataFrame:
    """Flatten each struct in an array column, keeping only the fields in `leaf_names`.

    Selecting leaf fields before exploding lets the Parquet reader prune all the others.
    """
    paths = [
        path
        for path in leaf_paths(df.schema[column].dataType.elementType)
        if SEPARATOR.join(path) in leaf_names
    ]
    return df.withColumn(
        column, arrays_zip(*[expr(_leaf_select_expr(column, path)) for path in paths])
    )


def _leaf_select_expr(column: str, path: tuple[str, ...]) -> str:
    return f"{quoted(column, *path)} AS {quoted(SEPARATOR.join(path))}"
