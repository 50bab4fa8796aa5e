"""Queries on the paginated ads source."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from adloom.functions.dates import epoch_second
from adloom.jobs import ads_unload
from adloom.operators.frames import aggregate, union_by_name
from adloom.plans import ads, ads_checks, ads_tokens
from adloom.plans.accounts import filter_active_accounts
from adloom.queries import DEFAULT_RUN_DAY
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Warehouse
from adloom.sources.landing import Landing
from adloom.streaming.ads import ingest_pages
from adloom.streaming.replay import replay

# Fetcher start time on each run day, in UTC.
FETCH_START = time(5)


def ads_work_list(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """List the unload work items, one per active account and report, with their date range and batch."""
    return ads.build_request_batches(Landing(spark, data_dir)["ad_accounts"], run_day)


def ads_flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the records from all pages into a single staging table."""
    return ads.flatten_records(Landing(spark, data_dir).pages(Scratch(spark)))


def ads_main_metric_daily(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the flattened, typed main report for active accounts over the last 90 days."""
    return ads.extract_report_rows(
        _read_active_pages(spark, data_dir), ads.MAIN, run_day
    )


def ads_demographic_gender(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the gender report for active accounts over the last 60 days, with codes mapped to labels."""
    return ads.extract_report_rows(
        _read_active_pages(spark, data_dir), ads.GENDER, run_day
    )


def ads_demographic_age(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the age report for active accounts over the last 60 days, with codes mapped to labels."""
    return ads.extract_report_rows(
        _read_active_pages(spark, data_dir), ads.AGE, run_day
    )


def ads_keywords_metric(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Load totals over the last 20 days for keywords with spend."""
    warehouse = Warehouse.scratch(spark)
    ads_unload.run_keywords(Landing(spark, data_dir), warehouse, run_day)
    return warehouse.read(ads_unload.get_table_name(ads.KEYWORDS))


def ads_unload_job(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run a full unload and summarise the three report tables per client."""
    warehouse = Warehouse.scratch(spark)
    ads_unload.run(Landing(spark, data_dir), warehouse, run_day)
    return aggregate(
        _read_loaded_rows(warehouse),
        ["target", "client_id"],
        row_count="count(*)",
        impressions="sum(impressions)",
        first_date="min(date)",
        last_date="max(date)",
    )


def ads_unload_stop(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Run an unload from scratch until its time budget expires and return the saved resume tokens."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    deadline = datetime.combine(run_day, FETCH_START) + ads_unload.TIME_BUDGET
    ads_unload.run(
        landing,
        warehouse,
        run_day,
        tokens=landing["resume_tokens"],
        resume=False,
        deadline=deadline,
    )
    return warehouse.read(ads_unload.TOKENS_TABLE).drop("saved_at")


def ads_unload_resume(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Resume a stopped unload from the landed tokens and summarise the rows appended per work item."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ads_unload.run(landing, warehouse, run_day, tokens=landing["resume_tokens"])
    return warehouse.read(ads_unload.PROGRESS_TABLE).drop("token_expired")


def ads_token_audit(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Classify saved tokens as resumable, expired or orphaned (no matching work item) before a restart."""
    landing = Landing(spark, data_dir)
    work_items = ads.build_work_items(
        filter_active_accounts(landing["ad_accounts"]), run_day
    )
    return ads_tokens.audit_tokens(
        work_items, landing["resume_tokens"], landing["ads_pages"]
    )


def ads_stream_unload(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Stream pages into the three report tables across restarts and summarise each table per day."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    arrival_time = epoch_second("fetched_at")
    replay(
        landing["ads_pages"],
        arrival_time,
        lambda pages: ingest_pages(pages, landing["ad_accounts"], warehouse, run_day),
    )
    return aggregate(
        _read_loaded_rows(warehouse),
        ["target", "date"],
        row_count="count(*)",
        clients="count(DISTINCT client_id)",
        impressions="sum(impressions)",
    )


def ads_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each account's page sequence for completeness."""
    return ads_checks.audit_pages(Landing(spark, data_dir)["ads_pages"])


def ads_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed values for each field requested by the main report."""
    return ads_checks.compute_field_coverage(Landing(spark, data_dir)["ads_pages"])


def ads_demographic_reconciliation(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Reconcile gender and age report totals with the main report per ad group and day."""
    pages = _read_active_pages(spark, data_dir)
    main, gender, age = (
        ads.extract_report_rows(
            pages, report.only("ad_group_id", "impressions"), run_day
        )
        for report in ads.DAILY_REPORTS
    )
    return ads_checks.reconcile_demographics(main, gender, age, run_day)


def ads_campaign_trends(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each campaign's daily delivery with trailing-week and prior-week metrics."""
    report = ads.MAIN.only("campaign_id", "impressions", "clicks")
    return ads_checks.compute_campaign_trends(
        ads.extract_report_rows(_read_active_pages(spark, data_dir), report, run_day)
    )


def _read_active_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads_unload.read_active_pages(Landing(spark, data_dir), Scratch(spark))


def _read_loaded_rows(warehouse: Warehouse) -> DataFrame:
    """Union the common columns of the three report tables, adding the table name as `target`."""
    common_schema = "client_id STRING, date DATE, impressions BIGINT"
    return union_by_name(
        warehouse.read(
            ads_unload.get_table_name(report), if_absent=common_schema
        ).selectExpr(f"'{report.name}' AS target", "client_id", "date", "impressions")
        for report in ads.DAILY_REPORTS
    )
