"""Type inference for string columns. A column is numeric only if all of its non-null values are."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from adloom.functions.formats import is_decimal, is_integer, read_as
from adloom.functions.sql import case_when, quoted
from adloom.operators.frames import aggregate, with_columns

TYPE_WIDENING_ORDER = ("bigint", "double", "string")
ORIGINAL_TEXT_COLUMN = "spellings"


def profile_values(df: DataFrame, keys: Sequence[str], type_if_empty: str) -> DataFrame:
    """For each group, count the integers and decimals in the string column `value` and infer its type."""
    counts = aggregate(
        df,
        keys,
        present="count(value)",
        whole_values=f"count_if({is_integer('value')})",
        decimal_values=f"count_if({is_decimal('value')})",
    )
    type_expr = case_when(
        {"bigint": "whole_values = present", "double": "decimal_values = present"},
        "string",
    )
    return with_columns(
        counts, inferred_type=f"if(present = 0, '{type_if_empty}', {type_expr})"
    )


def widest_type(*types: str) -> str:
    """Return the widest of the given inferred types."""
    return max(types, key=TYPE_WIDENING_ORDER.index)


def apply_types(text_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their inferred types."""
    return with_columns(
        text_df,
        **{name: _cast_expr(name, data_type) for name, data_type in types.items()},
    )


def apply_types_reversibly(text_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast like `apply_types`, preserving any text that does not round-trip in the `spellings` struct.

    Tables that keep history need this: if a column is later widened to string, an earlier '007'
    must be restored as '007', not '7'. Most of the struct's values are null and take no space.
    """
    original_text_fields = ", ".join(
        f"nullif({quoted(name)}, string({_cast_expr(name, data_type)})) AS {quoted(name)}"
        for name, data_type in types.items()
    )
    return apply_types(
        text_df.selectExpr(
            "*", f"struct({original_text_fields}) AS {ORIGINAL_TEXT_COLUMN}"
        ),
        types,
    )


def get_applied_types(typed_df: DataFrame) -> dict[str, str]:
    """Return the column types that were passed to `apply_types_reversibly`."""
    types = dict(typed_df.dtypes)
    return {
        name: types[name]
        for name in typed_df.schema[ORIGINAL_TEXT_COLUMN].dataType.names
    }


def restore_text(typed_df: DataFrame) -> DataFrame:
    """Undo `apply_types_reversibly`."""
    text_exprs = {
        name: f"coalesce({quoted(ORIGINAL_TEXT_COLUMN, name)}, string({quoted(name)}))"
        for name in get_applied_types(typed_df)
    }
    return with_columns(typed_df, **text_exprs).drop(ORIGINAL_TEXT_COLUMN)


def _cast_expr(name: str, data_type: str) -> str:
    return quoted(name) if data_type == "string" else read_as(quoted(name), data_type)
