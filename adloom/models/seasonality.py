"""Weekly seasonality shared by all daily time series."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    log,
    median,
)

DAYS_PER_WEEK = 7
_MAX_LOG_RATIO = 1.25


def fit_weekday_factors(
    series: DataFrame, keys: Sequence[str], date_column: str, value_column: str
) -> list[float]:
    """Fit a seasonal factor for each weekday, starting with Monday. Weekdays without data default to 1.

    `series` has one row per key and day. Each value is divided by the median of its series, and the
    log ratios are clipped to limit the effect of outliers. They are averaged as decimals, which makes
    the result independent of the order in which tasks finish.
    """
    series_window = Window.partitionBy(*keys)
    log_ratios = series.filter(col(value_column) > 0).select(
        F.weekday(date_column).alias("weekday"),
        log(col(value_column) / median(value_column).over(series_window)).alias(
            "log_ratio"
        ),
        count("*").over(series_window).alias("days"),
    )
    clipped = least(greatest("log_ratio", lit(-_MAX_LOG_RATIO)), lit(_MAX_LOG_RATIO))
    by_weekday = log_ratios.filter(col("days") >= DAYS_PER_WEEK).groupBy("weekday")
    mean_log_ratios = dict(
        by_weekday.agg(avg(clipped.cast("decimal(16, 9)"))).collect()
    )
    return [
        math.exp(mean_log_ratios.get(weekday, 0)) for weekday in range(DAYS_PER_WEEK)
    ]


def weekday_factor(factors: Sequence[float], date_column: str) -> Column:
    """Look up the seasonal factor for the weekday of `date_column`."""
    return get(lit(list(factors)), F.weekday(date_column))
