"""Queries on social ad insights and the media plan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.dates import DateRange
from adloom.jobs import insights_refresh
from adloom.operators.frames import aggregate, empty_frame, union_by_name, with_columns
from adloom.plans import insights, insights_checks, media_plan
from adloom.queries import DEFAULT_RUN_DAY
from adloom.sinks.scratch import materialise
from adloom.sinks.warehouse import Warehouse
from adloom.sources.landing import Landing
from adloom.streaming import insights as insights_stream
from adloom.streaming.replay import replay

_BREAKDOWN_SCHEMA = """breakdown STRING, grain STRING, record_key STRING, segment_1 STRING, segment_2 STRING,
    line_id BIGINT, account_id BIGINT, impressions BIGINT, reach BIGINT, clicks BIGINT,
    inline_link_clicks BIGINT, spend DOUBLE"""


def insights_read_records(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Parse each line into a typed record with a key and status; invalid lines are also quarantined in raw form."""
    warehouse = Warehouse.scratch(spark)
    insights_refresh.stage_records(Landing(spark, data_dir), warehouse, run_day)
    records = insights.mark_superseded(warehouse.read(insights_refresh.RECORDS_TABLE))
    return records.selectExpr(
        "line_id", "status", "record_key", *insights.RECORD_COLUMNS
    )


def insights_actions(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Explode records into one row per action; the load log counts rows with malformed metric values."""
    warehouse = Warehouse.scratch(spark)
    insights_refresh.stage_actions(Landing(spark, data_dir), warehouse, run_day)
    return warehouse.read(insights_refresh.ACTIONS_TABLE)


def insights_creative_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ad title, body, link, image and website CTR from the asset breakdowns."""
    return insights.extract_creative_assets(_read_insight_lines(spark, data_dir))


def insights_refresh_job(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run the full refresh and return the union of its four tables."""
    warehouse = Warehouse.scratch(spark)
    insights_refresh.run(Landing(spark, data_dir), warehouse, run_day)
    return union_by_name(
        warehouse.read(f"{insights_refresh.DATASET}.{name}").selectExpr(
            f"'{name}' AS target", "*"
        )
        for name in insights.REFRESH_TABLES
    )


def insights_upsert_job(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Upsert the run day's ad set metrics into a copy of the history table, and return the result."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    insights_refresh.import_history(landing["stored_insights"], warehouse)
    insights_refresh.merge_into_history(landing, warehouse, run_day)
    return insights_refresh.read_history(warehouse).drop("last_pull")


def insights_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed pulls in order into a copy of the history table, and return the result."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    insights_refresh.import_history(landing["stored_insights"], warehouse)
    insights_refresh.catch_up_history(landing, warehouse)
    return insights_refresh.read_history(warehouse)


def insights_window_replace(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Overwrite the last 14 days in a copy of the history table, and return its totals by account and day."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    insights_refresh.import_history(landing["stored_insights"], warehouse)
    insights_refresh.replace_recent_days(landing, warehouse, run_day)
    return aggregate(
        warehouse.read(insights_refresh.HISTORY_TABLE),
        ["account_id", "date_start"],
        row_count="count(*)",
        impressions="sum(impressions)",
        spend="sum(spend)",
        refreshed=DateRange.from_preset(
            insights_refresh.LOOKBACK_PRESET, run_day
        ).holds_day("date_start"),
    )


def insights_breakdown_job(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Load one table per breakdown and return their union, with segments mapped to two shared columns."""
    warehouse = Warehouse.scratch(spark)
    dfs = [empty_frame(spark, _BREAKDOWN_SCHEMA)]
    for load_result in insights_refresh.load_breakdowns(
        Landing(spark, data_dir), warehouse, run_day
    ):
        breakdown = load_result.table.partition(".")[2]
        column_renames = {
            column: alias for alias, column in insights.segment_names(breakdown).items()
        }
        df = warehouse.read(load_result.table).withColumnsRenamed(column_renames)
        dfs.append(with_columns(df, breakdown=f"'{breakdown}'"))
    return union_by_name(dfs)


def insights_infer_types(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Load each level and grain with an inferred schema, and return the type inference statistics per column."""
    warehouse = Warehouse.scratch(spark)
    insights_refresh.load_with_inferred_types(
        Landing(spark, data_dir), warehouse, run_day
    )
    return warehouse.read(insights_refresh.COLUMN_TYPES_TABLE)


def insights_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all pulls through a streaming upsert across restarts, and return the daily ad set table."""
    warehouse = Warehouse.scratch(spark)
    replay(
        _read_insight_lines(spark, data_dir),
        "line_id",
        lambda lines: insights_stream.upsert_lines(lines, warehouse),
    )
    return insights_stream.read_live_table(warehouse)


def insights_active_accounts(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Find accounts that returned data in the day's first pull, so later pulls can skip inactive ones."""
    landing = Landing(spark, data_dir)
    records = insights.get_pull_records(
        landing["insight_lines"], run_day, "adset_daily", columns=[]
    )
    return insights_checks.find_responding_accounts(landing["ad_accounts"], records)


def insights_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate record keys within a pull and flag those with conflicting values."""
    lines = insights.filter_base_lines(_read_insight_lines(spark, data_dir))
    return insights_checks.find_duplicate_keys(
        insights.parse_records(lines, insights_checks.COMPARED_METRICS)
    )


def insights_key_changes(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Preview the merge: matched, source-only and target-only keys, and the change in impressions."""
    landing = Landing(spark, data_dir)
    records = insights.get_pull_records(
        landing["insight_lines"], run_day, "adset_daily", ["impressions"]
    )
    return insights_checks.preview_merge(landing["stored_insights"], records)


def insights_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much later pulls restate daily impressions, by age of the reporting date."""
    return insights_checks.compute_restatements(
        insights.get_pull_records(
            _read_insight_lines(spark, data_dir), None, "adset_daily", ["impressions"]
        )
    )


def insights_level_reconciliation(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Reconcile each campaign's metrics across the four refreshed tables."""
    records = insights.get_pull_records(
        _read_insight_lines(spark, data_dir), run_day, None, ["impressions", "reach"]
    )
    return insights_checks.reconcile_levels(
        insights.build_refresh_rows(materialise(records))
    )


def insights_breakdown_reconciliation(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Check that each breakdown's segments sum to the total in their parent record."""
    lines = _read_insight_lines(spark, data_dir)
    records = insights.get_pull_records(lines, run_day, None, ["impressions"])
    return insights_checks.reconcile_breakdowns(
        insights.extract_breakdown_rows(lines, run_day), records
    )


def campaign_action_costs(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compute click-through actions, view-through actions and cost per action by campaign and action type."""
    records = insights.get_pull_records(
        _read_insight_lines(spark, data_dir),
        run_day,
        "campaign_daily",
        ["spend", "actions"],
    )
    return insights_checks.compute_cost_per_action(records)


def campaign_plan_ids(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """List the IDs of campaigns with delivery for each recent social plan line and account."""
    landing = Landing(spark, data_dir)
    return media_plan.list_delivering_campaigns(
        landing["media_plan"], landing["stored_insights"], run_day
    )


def plan_line_reach(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compute exact daily and total reach and frequency for each social plan line across its campaigns."""
    landing = Landing(spark, data_dir)
    return media_plan.compute_line_reach(
        landing["media_plan"], landing["stored_insights"], landing["ad_events"], run_day
    )


def plan_pacing(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compare each planned social campaign's spend with its budget to date."""
    landing = Landing(spark, data_dir)
    records = insights.get_pull_records(
        landing["insight_lines"], run_day, "campaign_daily", ["spend"]
    )
    return media_plan.compute_pacing(landing["media_plan"], records, run_day)


def plan_unbooked_delivery(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Find unbooked social spend from campaigns that are unplanned or ran outside their flight dates."""
    landing = Landing(spark, data_dir)
    records = insights.get_pull_records(
        landing["insight_lines"], run_day, "campaign_daily", ["spend"]
    )
    return media_plan.find_unbooked_delivery(landing["media_plan"], records, run_day)


def _read_insight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir)["insight_lines"]
