"""Conform a DataFrame to a declared list of (source, type, target) field mappings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adloom.functions.formats import safe_cast, spark_type
from adloom.functions.sql import quoted

FieldMap = Sequence[tuple[str, str, str]]


def apply_field_map(
    df: DataFrame, field_map: FieldMap, keep: Sequence[str] = ()
) -> DataFrame:
    """Select, cast and rename the mapped columns, in order, after the columns in `keep`.

    Missing source columns and empty or malformed values become null, so the result has the
    declared schema regardless of the input.
    """
    source_types = dict(df.dtypes)

    def build_cast_expr(source: str, data_type: str) -> str:
        if source not in source_types:
            return f"CAST(NULL AS {data_type})"
        return safe_cast(quoted(source), source_types[source], data_type)

    cast_exprs = [
        build_cast_expr(source, spark_type(declared_type))
        for source, declared_type, _ in field_map
    ]
    return df.selectExpr(*keep, *cast_exprs).toDF(
        *keep, *[target for _, _, target in field_map]
    )
