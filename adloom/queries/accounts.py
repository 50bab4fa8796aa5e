"""Queries on accounts and their manager hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from adloom.plans import accounts
from adloom.plans.metrics import compute_metrics
from adloom.sinks.scratch import Scratch
from adloom.sources.landing import Landing


def ads_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts to unload: those that run ads and are not cancelled, closed or suspended."""
    return accounts.filter_active_accounts(Landing(spark, data_dir)["ad_accounts"])


def account_tree_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's root manager and depth, flagging broken links and cycles."""
    return accounts.resolve_tree(
        Landing(spark, data_dir)["ad_accounts"], Scratch(spark)
    )


def account_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up active clients and their delivery metrics to every ancestor manager, per currency."""
    landing = Landing(spark, data_dir)
    delivery = compute_metrics(
        landing["ad_events"], ["account_id"], ["impressions", "clicks", "cost_micros"]
    )
    return accounts.roll_up_to_managers(
        landing["ad_accounts"], delivery, Scratch(spark)
    )
