"""Skew-tolerant deduplication, joins and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adloom.functions.sql import quoted
from adloom.operators.frames import union_by_name, with_columns

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row for each key, ordered by expressions such as 'saved_at' or 'token NULLS LAST'.

    Spark plans this filter as a window group limit before and after the shuffle. Each task emits one
    row per key, so a hot key costs no more than any other.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return with_columns(df, _place=row_number_expr).filter("_place = 1").drop("_place")


def latest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the greatest values in the `order_by` columns for each key."""
    return first_per_key(df, keys, *[f"{name} DESC" for name in order_by])


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution can split a hot key in `df` if `lookup` is too large to broadcast.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream
    step relies on the join's partitioning. A lookup aggregated by the join key breaks the first
    condition, and grouping the result by that key breaks the second. Wrapping the key in an identity
    expression hides both partitionings from the optimiser. The columns of `df` come first and keep their order.
    """
    key_exprs = {keys[0]: f"greatest({keys[0]}, {keys[0]})"}
    joined = df.join(with_columns(lookup, **key_exprs), list(keys), how)
    columns = dict.fromkeys([*df.columns, *joined.columns])
    return joined.selectExpr(
        *[
            f"{key_exprs[name]} AS {name}" if name in key_exprs else quoted(name)
            for name in columns
        ]
    )


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `other`. The keys of `other` are deduplicated first to avoid skew."""
    return join_skewed(df, other.select(*keys).distinct(), keys, "left_anti")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `other`; the complement of `anti_join`."""
    return join_skewed(df, other.select(*keys).distinct(), keys, "left_semi")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    fill_new_columns: bool = False,
) -> DataFrame:
    """Merge `source`, which has one row per key, into `target`, recording each row's outcome in `merge_action`.

    Every target row is retained. On matched rows, each column takes the source value unless it is
    null. Columns found only in `source` stay null on existing rows unless `fill_new_columns` is set.

    Uses a left join plus an anti join, because Spark can split a hot key in those but not in a
    full outer join.
    """
    value_columns = [name for name in source.columns if name not in keys]
    updates = {
        name: f"coalesce(_new.{quoted(name)}, {quoted(name)})"
        for name in value_columns
        if name in target.columns
    }
    new_columns = {
        name: f"_new.{quoted(name)}"
        for name in value_columns
        if name not in updates and fill_new_columns
    }
    joined = join_skewed(
        target, source.selectExpr(*keys, "struct(*) AS _new"), keys, "left"
    )
    merged = with_columns(
        joined,
        **updates,
        **new_columns,
        merge_action=f"if(_new IS NULL, '{KEPT}', '{UPDATED}')",
    )
    inserted = with_columns(
        anti_join(source, target, keys), merge_action=f"'{INSERTED}'"
    )
    return union_by_name([merged.drop("_new"), inserted])
