"""Queries that span all four sources."""

from collections import ChainMap
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.sql import literal, is_in
from adloom.jobs import (
    ads_unload,
    daily,
    dashboards,
    insights_refresh,
    link_reports,
    mail_morning,
)
from adloom.operators.inference import apply_types
from adloom.plans import ads, insights, links, mail
from adloom.plans.channels import CHANNELS, METRICS
from adloom.plans.registry import collect_typed_targets
from adloom.queries import DEFAULT_RUN_DAY
from adloom.session import run_concurrently
from adloom.sinks.scratch import Scratch
from adloom.sinks.sql_access import run_sql
from adloom.sinks.warehouse import Warehouse, Write
from adloom.sources.landing import Landing

ACCOUNT_OVERVIEW_SQL = """
    WITH campaigns AS (
        SELECT account_id, campaign_id, count(*) AS row_count,
               sum(impressions) AS impressions, sum(spend) AS spend, max(date_start) AS last_date
        FROM insights.adset_daily
        GROUP BY account_id, campaign_id
    )
    SELECT account_id, sum(row_count) AS row_count, count(campaign_id) AS campaigns,
           count(planned) AS planned_campaigns,
           sum(impressions) AS impressions, sum(spend) AS spend, max(last_date) AS last_date
    FROM campaigns LEFT JOIN (SELECT DISTINCT campaign_id, true AS planned FROM planning.media_plan) USING (campaign_id)
    GROUP BY account_id
"""


def all_loads_run(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run the four daily loads and summarise the rows and columns written to each table."""
    return daily.run(Landing(spark, data_dir), Warehouse.scratch(spark), run_day)


def cross_channel_daily(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Build a daily campaign table across all sources, computing only its five upstream tables."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    with Scratch(spark) as scratch:
        builders = (
            _build_paged_tables,
            _build_social_tables,
            _build_mail_tables,
            _build_link_tables,
        )
        tables = run_concurrently(
            spark,
            *[partial(builder, landing, run_day, scratch) for builder in builders],
        )
        dashboards.combine_channels(warehouse, run_day, ChainMap(*tables))
    return warehouse.read(dashboards.CHANNELS_TABLE)


def warehouse_sql_query(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run a SQL query against named warehouse tables before and after a refresh overwrites one of them."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    table_sources = {
        "insights.adset_daily": "stored_insights",
        "planning.media_plan": "media_plan",
    }
    warehouse.load(
        "import_job",
        run_day,
        [Write(table, landing[source]) for table, source in table_sources.items()],
    )
    before_refresh = run_sql(warehouse, ACCOUNT_OVERVIEW_SQL).selectExpr(
        "'before' AS stage", "*"
    )
    insights_refresh.run(landing, warehouse, run_day)
    return before_refresh.union(
        run_sql(warehouse, ACCOUNT_OVERVIEW_SQL).selectExpr("'after' AS stage", "*")
    )


def _build_paged_tables(
    landing: Landing, run_day: date, scratch: Scratch
) -> dict[str, DataFrame]:
    report = ads.MAIN.only("campaign_id", "average_cpm", *METRICS)
    return {
        CHANNELS["paged"].table: ads.extract_report_rows(
            ads_unload.read_active_pages(landing, scratch), report, run_day
        )
    }


def _build_social_tables(
    landing: Landing, run_day: date, scratch: Scratch
) -> dict[str, DataFrame]:
    records = scratch.stage(
        insights.get_pull_records(
            landing["insight_lines"].filter("grain = 'daily'"), run_day, None, METRICS
        )
    )
    return {
        CHANNELS["social"].table: insights.filter_base_lines(
            insights.build_refresh_rows(records), table="campaign_daily"
        )
    }


def _build_mail_tables(
    landing: Landing, run_day: date, scratch: Scratch
) -> dict[str, DataFrame]:
    is_channel_source = is_in(
        "dataset || '.' || table_name", [channel.table for channel in CHANNELS.values()]
    )
    messages = mail_morning.read_routed_messages(landing, run_day).filter(
        is_channel_source
    )
    reports = mail.loadable(
        mail_morning.stage_inbox(messages.filter("status = 'fresh'"), landing, scratch)
    )
    tables, _ = mail_morning.inferred_tables(reports)
    return {
        table.name: apply_types(mail.table_rows(reports, table), types)
        for table, types in tables
    }


def _build_link_tables(
    landing: Landing, run_day: date, scratch: Scratch
) -> dict[str, DataFrame]:
    is_channel_source = (
        f"'{link_reports.DATASET}.' || target = {literal(CHANNELS['link'].table)}"
    )
    entries = landing["report_registry"].filter(is_channel_source)
    target_tables = landing["target_tables"]
    validated_files = scratch.stage(
        links.validate_latest_files(landing["report_files"], entries, target_tables)
    )
    return {
        CHANNELS["link"].table: links.extract_table_rows(
            links.select_files_to_load(validated_files), table
        )
        for table in collect_typed_targets(entries, target_tables, links.ROUTES)
    }
