"""Jobs that train a model on landed tables, save it and run inference."""

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame

from adloom.jobs.ads_unload import read_active_pages
from adloom.models import anomalies, click_rate, spend_forecast
from adloom.plans import ads
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Warehouse
from adloom.sources.landing import Landing

# Holdout periods: the training data ends this long before the run day.
CLICK_HOLDOUT = timedelta(days=14)
SPEND_HOLDOUT = timedelta(days=21)


def score_clicks(landing: Landing, warehouse: Warehouse, run_day: date) -> DataFrame:
    """Score impressions from the last two weeks. Each run saves its model under the warehouse's `_models` directory."""
    model_path = f"{warehouse.root}/_models/click_rate/{run_day}-{uuid.uuid4().hex[:8]}"
    return click_rate.run(
        landing["ad_events"], warehouse, run_day - CLICK_HOLDOUT, model_path
    )


def forecast_spend(landing: Landing, warehouse: Warehouse, run_day: date) -> DataFrame:
    """Forecast daily spend for each active ad set over the last three weeks."""
    return spend_forecast.run(
        landing["stored_insights"], warehouse, run_day - SPEND_HOLDOUT
    )


def find_anomalies(landing: Landing, warehouse: Warehouse, run_day: date) -> DataFrame:
    """Raise alerts for anomalous days in the main report for active accounts."""
    report = ads.MAIN.only("ad_group_id", "impressions")
    with Scratch(landing.spark) as scratch:
        report_df = ads.extract_report_rows(
            read_active_pages(landing, scratch), report, run_day, keep=["account_id"]
        )
        return anomalies.run(report_df, warehouse, run_day)
