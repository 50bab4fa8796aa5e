"""Queries that train and apply a model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adloom.jobs import learning
from adloom.queries import DEFAULT_RUN_DAY
from adloom.sinks.warehouse import Warehouse
from adloom.sources.landing import Landing


def learned_click_rate(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Predict click probability for impressions in the last two weeks, using a model trained on earlier ones."""
    scores = learning.score_clicks(
        Landing(spark, data_dir), Warehouse.scratch(spark), run_day
    )
    return scores.select("event_id", "clicked", "click_probability")


def learned_spend_forecast(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return forecast and actual daily spend for each active ad set over the last three weeks."""
    return learning.forecast_spend(
        Landing(spark, data_dir), Warehouse.scratch(spark), run_day
    )


def learned_delivery_anomalies(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Detect ad group delivery spikes, drops and stops, and partially loaded account days, in the main report."""
    return learning.find_anomalies(
        Landing(spark, data_dir), Warehouse.scratch(spark), run_day
    )
