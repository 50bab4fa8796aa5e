"""Skew-tolerant as-of joins and lag/lead over each key's timeline.

A window partitioned by user alone would sort a bot's entire history in one task. These operators
bucket each timeline by second and group those buckets by hour. The full data is only sorted within
each second. The hour level processes just a summary, or the first and last rows, of each second, and
the key level does the same for each hour. This distributes both bursts and long histories across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, desc_nulls_last, lag, lead

from adloom.functions.dates import epoch_second
from adloom.operators.frames import aggregate, union_by_name, with_columns

_TIME_BUCKETS = ("_hour", "_second")


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Add to each `left` row the maximum of each value column over strictly earlier `right` rows with its key.

    `right` has the keys, the time column and the value columns. A struct value whose first field is
    the time yields the latest value, with ties broken by its next field. Null values are ignored.
    """
    value_columns = [name for name in right.columns if name not in (*keys, time_column)]

    def with_running_max(
        df: DataFrame, buckets: Sequence[str], order_by: str
    ) -> DataFrame:
        if buckets:
            maxima = aggregate(
                df,
                [*keys, *buckets],
                **{name: f"max({name})" for name in ("_is_probe", *value_columns)},
            )
            df = union_by_name(
                [
                    df,
                    with_running_max(maxima, buckets[:-1], buckets[-1]).drop(
                        "_is_probe"
                    ),
                ]
            )
        # The row carried over from earlier buckets has a null time and sorts first; on ties, left precedes right.
        window = Window.partitionBy(*keys, *buckets).orderBy(
            asc_nulls_first(order_by), desc_nulls_last("_is_probe")
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {name: F.max(name).over(preceding_window) for name in value_columns}
        ).filter("_is_probe")

    timeline = _with_time_buckets(
        union_by_name([with_columns(left, _is_probe="true"), right]), time_column
    )
    return with_running_max(timeline, _TIME_BUCKETS, time_column).select(
        *left.columns, *value_columns
    )


def with_adjacent_states(
    df: DataFrame, keys: Sequence[str], time_column: str, tiebreaker: str, state: str
) -> DataFrame:
    """Add the lag and lead of `state` as `previous` and `following`, null at the ends of a key's timeline.

    `state` itself must never be null.
    """
    window = Window.partitionBy(*keys, *_TIME_BUCKETS).orderBy(time_column, tiebreaker)
    adjacent_states = {
        "previous": lag(state).over(window),
        "following": lead(state).over(window),
    }
    timeline = _with_time_buckets(df, time_column).withColumns(adjacent_states)
    for bucket in reversed(_TIME_BUCKETS):
        # Regroup rows that still lack a neighbour in the next coarser bucket; other rows keep their bucket.
        timeline = with_columns(
            timeline,
            **{bucket: f"if(previous IS NULL OR following IS NULL, NULL, {bucket})"},
        )
        timeline = timeline.withColumns(
            {name: coalesce(name, value) for name, value in adjacent_states.items()}
        )
    return timeline.drop(*_TIME_BUCKETS)


def _with_time_buckets(df: DataFrame, time_column: str) -> DataFrame:
    return with_columns(
        df,
        _hour=f"{epoch_second(time_column)} DIV 3600",
        _second=epoch_second(time_column),
    )
