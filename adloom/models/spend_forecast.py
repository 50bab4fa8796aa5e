"""Forecast each ad set's daily spend from its history.

The forecast is the rolling median of the ad set's deseasonalised spend, multiplied by the weekday
factor of the forecast date. Both the factors and the lookback length are fitted. The median is
robust to the one-day spikes that make the previous day's spend a poor predictor.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    lag,
    lit,
    percentile,
    unix_date,
)

from adloom.models.seasonality import fit_weekday_factors, weekday_factor
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Warehouse, Write

log = logging.getLogger(__name__)

MODEL_TABLE = "models.spend_forecast"
FORECASTS_TABLE = "models.spend_forecasts"
ERRORS_TABLE = "models.spend_forecast_errors"

# An ad set with no reported spend for longer than this is considered paused and gets no forecast.
MAX_INACTIVE_DAYS = 7
LOOKBACK_CHOICES = (7, 14, 28, 56)


@dataclass(frozen=True)
class SpendModel:
    """Model parameters: a seasonal factor per weekday, starting with Monday, and the lookback in days."""

    weekday_factors: list[float]
    lookback_days: int

    def forecast(self) -> Column:
        """Return the forecast for each row of `aggregate_daily_spend`, using strictly earlier days."""
        factor = weekday_factor(self.weekday_factors, "date_start")
        lookback_window = _adset_date_window().rangeBetween(-self.lookback_days, -1)
        level = percentile(col("usable_spend") / factor, 0.5).over(lookback_window)
        return coalesce(level * factor, lit(0.0))


def aggregate_daily_spend(insights: DataFrame) -> DataFrame:
    """Aggregate non-null spend by ad set and day, so downstream windows hold at most one row per day."""
    daily = (
        insights.filter("spend IS NOT NULL")
        .groupBy("adset_id", "date_start")
        .agg(F.max("spend").alias("actual"))
    )
    return daily.withColumns(
        {
            "usable_spend": expr(
                "if(actual < double('inf'), greatest(actual, 0), NULL)"
            ),
            "last_spend": lag("actual").over(_adset_date_window()),
            "is_running": datediff(
                "date_start", lag("date_start").over(_adset_date_window())
            )
            <= MAX_INACTIVE_DAYS,
        }
    )


def fit(daily_spend: DataFrame) -> SpendModel:
    """Fit a model to the output of `aggregate_daily_spend`, choosing the lookback with the lowest absolute error."""
    factors = fit_weekday_factors(
        daily_spend, ["adset_id"], "date_start", "usable_spend"
    )
    models = [SpendModel(factors, lookback) for lookback in LOOKBACK_CHOICES]
    abs_errors = {
        f"miss_{model.lookback_days}": F.abs(model.forecast() - col("usable_spend"))
        for model in models
    }
    sum_exprs = [
        f"coalesce(sum(try_cast({name} AS DECIMAL(28, 6))), 0)" for name in abs_errors
    ]
    total_errors = (
        daily_spend.withColumns(abs_errors)
        .filter("is_running")
        .selectExpr(*sum_exprs)
        .first()
    )
    return models[total_errors.index(min(total_errors))]


def load_model(warehouse: Warehouse) -> SpendModel:
    """Load the model saved by `run`."""
    return SpendModel(**warehouse.read(MODEL_TABLE).first().asDict())


def run(
    insights: DataFrame, warehouse: Warehouse, first_forecast_day: date
) -> DataFrame:
    """Train on the days before `first_forecast_day` and forecast every running ad set from that day on.

    Saves the model, the forecasts, and the total absolute error of both the model and a naive
    baseline that repeats the last spend.
    """
    is_forecast = col("date_start") >= first_forecast_day
    with Scratch(warehouse.spark) as scratch:
        daily_spend = scratch.stage(aggregate_daily_spend(insights))
        model = fit(daily_spend.filter(~is_forecast))
        forecasts = (
            daily_spend.withColumn("forecast", model.forecast())
            .filter(is_forecast & col("is_running"))
            .select("adset_id", "date_start", "actual", "last_spend", "forecast")
        )
        errors = forecasts.selectExpr(
            "count(*) AS days",
            "sum(abs(forecast - actual)) AS forecast_error",
            "sum(abs(last_spend - actual)) AS last_spend_error",
        )
        parameters = [lit(value).alias(name) for name, value in asdict(model).items()]
        writes = [
            Write(
                MODEL_TABLE,
                warehouse.spark.range(1, numPartitions=1).select(*parameters),
            ),
            Write(FORECASTS_TABLE, forecasts),
            Write(ERRORS_TABLE, errors),
        ]
        warehouse.load("spend_forecast_job", first_forecast_day, writes)
    log.info(
        "spend forecast over %d days: %s",
        model.lookback_days,
        warehouse.read(ERRORS_TABLE).first().asDict(),
    )
    return warehouse.read(FORECASTS_TABLE)


def _adset_date_window() -> WindowSpec:
    return Window.partitionBy("adset_id").orderBy(unix_date("date_start"))
