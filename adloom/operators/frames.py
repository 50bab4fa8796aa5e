"""Small DataFrame helpers. Column values are given as SQL expression strings."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from adloom.functions.sql import quoted

MAX_COLLECTED = 100_000


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    struct_type = schema if isinstance(schema, StructType) else f"STRUCT<{schema}>"
    return (
        spark.range(0)
        .limit(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .selectExpr("row.*")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(value) for name, value in exprs.items()})


def aggregate(rows: DataFrame, keys: Iterable[str], /, **exprs: str) -> DataFrame:
    """Group by `keys` and compute the given aggregates."""
    return rows.groupBy(*keys).agg(
        *[expr(f"{value} AS {quoted(name)}") for name, value in exprs.items()]
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: str) -> DataFrame:
    """Add a column that is computed exactly once per row.

    The optimiser inlines a regular column's expression into every filter that references it, which
    would parse the same text several times. Wrapping the expression in a generator prevents this.
    """
    return rows.selectExpr("*", f"explode(array({value})) AS {name}")


def stack(rows: DataFrame, variants: Sequence[Mapping[str, str]]) -> DataFrame:
    """Repeat each row once per variant, with that variant's columns set, in a single scan."""
    structs = [
        ", ".join(f"{value} AS {name}" for name, value in variant.items())
        for variant in variants
    ]
    other_columns = [quoted(name) for name in rows.columns if name not in variants[0]]
    return rows.selectExpr(
        *other_columns,
        f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))",
    )


def collect_bounded(rows: DataFrame, description: str) -> list[Row]:
    """Collect job metadata, such as table names or partition dates, to the driver. Never use for business data.

    Raises ValueError if there are more than `MAX_COLLECTED` rows, which indicates bad input.
    """
    collected = rows.limit(MAX_COLLECTED + 1).collect()
    if len(collected) > MAX_COLLECTED:
        raise ValueError(f"more than {MAX_COLLECTED} {description}")
    return collected


def collect_partition_values(rows: DataFrame, column: str) -> list:
    """Return the sorted distinct values of a partition column, such as the dates in a batch."""
    return sorted(
        row[0]
        for row in collect_bounded(
            rows.select(column).distinct(), f"values of {column}"
        )
    )
