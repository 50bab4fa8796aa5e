"""Reports computed from the ad delivery event log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.dates import DateRange
from adloom.functions.sql import literal
from adloom.jobs import dashboards
from adloom.operators.frames import union_by_name
from adloom.plans import ads, attribution, declared, delivery, reach, sketches
from adloom.queries import DEFAULT_RUN_DAY
from adloom.sinks.warehouse import Warehouse
from adloom.sources.landing import Landing

REPORTING_PERIOD = "last_90d"
REPORTING_ZONE = "Europe/Kiev"
COMPARED_RANGES = {
    **{
        name: name
        for name in (
            "previous_day",
            "previous_week",
            "previous_month",
            "previous_quarter",
        )
    },
    **{name: name for name in ("month_to_date", "year_to_date")},
    "custom": ("2024-02-15", "2024-03-15"),
}


def report_main_daily(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Aggregate delivery, cost, viewability, video and conversion metrics by ad group and day."""
    return delivery.aggregate_main_daily(
        *_read_events_and_accounts(spark, data_dir), ads.MAIN.period(run_day)
    )


def report_demographics(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Aggregate impressions by ad group, day and gender or age range."""
    return delivery.aggregate_demographics(
        *_read_events_and_accounts(spark, data_dir), ads.GENDER.period(run_day)
    )


def report_keywords(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the last 20 days of metrics for keywords with spend."""
    return delivery.aggregate_keywords(
        *_read_events_and_accounts(spark, data_dir), ads.KEYWORDS.period(run_day)
    )


def report_insights_levels(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compute daily and total reach, frequency, clicks and spend for ad sets and campaigns."""
    return delivery.aggregate_insights_levels(
        _read_events(spark, data_dir), _reporting_period(run_day)
    )


def report_breakdowns(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Break down campaign delivery by gender and age, by device, and by country and region."""
    return delivery.aggregate_breakdowns(
        _read_events(spark, data_dir), _reporting_period(run_day)
    )


def report_impression_share(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compute the search and content impression share lost to rank per ad group and day."""
    return delivery.compute_impression_share(
        _read_events(spark, data_dir), _reporting_period(run_day)
    )


def report_video_funnel(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Compute each campaign's video funnel: impressions, plays and the four completion quartiles."""
    return delivery.compute_video_funnel(
        _read_events(spark, data_dir), _reporting_period(run_day)
    )


def report_local_hours(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Aggregate delivery by account and hour of day in the advertiser's time zone."""
    return delivery.aggregate_by_local_hour(
        *_read_events_and_accounts(spark, data_dir), _reporting_period(run_day)
    )


def report_declared(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run the built-in report specs, export each as CSV, and return the results with one row per metric."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    specs = declared.load_builtin_report_specs()
    report_dfs = dashboards.run_declared_reports(
        landing, warehouse, run_day, specs, f"{warehouse.root}/csv"
    )
    return union_by_name(map(declared.long_form, report_dfs, specs))


def report_date_ranges(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run one report over preset and custom date ranges in the reporting time zone, and export each as CSV."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    dimensions = ["account_id", "network"]
    metrics = ["impressions", "clicks", "reach", "spend"]
    specs = [
        declared.ReportSpec(
            name, dimensions, metrics, date_range, time_zone=REPORTING_ZONE
        )
        for name, date_range in COMPARED_RANGES.items()
    ]

    def add_date_range_columns(df: DataFrame, spec: declared.ReportSpec) -> DataFrame:
        period = spec.period(run_day)
        date_exprs = (
            f"{literal(period.first)} AS date_from",
            f"{literal(period.last)} AS date_to",
        )
        return df.selectExpr(
            f"{literal(spec.title)} AS date_range", *dimensions, *date_exprs, *metrics
        )

    report_dfs = dashboards.run_declared_reports(
        landing, warehouse, run_day, specs, f"{warehouse.root}/csv"
    )
    return union_by_name(map(add_date_range_columns, report_dfs, specs))


def report_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion to the user's last click within a day, falling back to the last impression."""
    return attribution.attribute_last_touch(_read_events(spark, data_dir)).drop(
        "user_id", "event_time"
    )


def report_attributed_actions(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Aggregate click-through and view-through actions by ad group, day and action type."""
    events = delivery.filter_by_period(
        _read_events(spark, data_dir), _reporting_period(run_day).widened(1)
    )
    return attribution.aggregate_attributed_actions(
        attribution.attribute_last_touch(events), _reporting_period(run_day)
    )


def attribution_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's removal effect on conversion probability, per account."""
    return attribution.compute_removal_effects(_read_events(spark, data_dir))


def reach_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reached and converted users by campaign and impression frequency."""
    return reach.compute_frequency_distribution(_read_events(spark, data_dir))


def reach_build_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative reach by campaign and day."""
    return reach.compute_cumulative_reach(_read_events(spark, data_dir))


def approx_reach_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reach at the ad group, campaign, account and agency levels."""
    return sketches.estimate_reach_by_level(_read_events(spark, data_dir))


def approx_reach_trailing(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Store daily sketches and estimate each account's trailing 1, 14 and 90-day reach from them alone."""
    warehouse = Warehouse.scratch(spark)
    dashboards.store_reach_sketches(Landing(spark, data_dir), warehouse, run_day)
    return sketches.estimate_trailing_reach(warehouse.read(dashboards.SKETCHES_TABLE))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience union and intersection sizes per account and pair of networks."""
    return sketches.estimate_audience_overlap(_read_events(spark, data_dir))


def approx_cpm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CPM quantiles by network, country and device for price benchmarking."""
    return sketches.estimate_cpm_quantiles(*_read_events_and_accounts(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir)["ad_events"]


def _read_events_and_accounts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_events(spark, data_dir), Landing(spark, data_dir)["ad_accounts"]


def _reporting_period(run_day: date) -> DateRange:
    return DateRange.from_preset(REPORTING_PERIOD, run_day)
