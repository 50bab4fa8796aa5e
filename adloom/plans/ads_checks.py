"""Completeness checks, reconciliation and campaign trends for the paginated ads source."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StringType, StructType

from adloom.functions.formats import read_as, spark_type
from adloom.functions.sql import case_when, literal
from adloom.operators.frames import aggregate, stack, union_by_name, with_columns
from adloom.operators.keys import join_skewed
from adloom.operators.nested import SEPARATOR, flat_name
from adloom.plans.ads import GENDER, MAIN, filter_by_reports
from adloom.plans.ads_tokens import WORK_ITEM_KEY

# Fields requested from the source for the main report.
REQUESTED_FIELDS = (
    "customer.id",
    "customer.descriptive_name",
    "customer.currency_code",
    "campaign.id",
    "campaign.name",
    "ad_group.id",
    "ad_group.name",
    "ad_group.status",
    "segments.date",
    "metrics.impressions",
    "metrics.clicks",
    "metrics.active_view_impressions",
    "metrics.video_views",
    "metrics.average_cpm",
    "metrics.video_quartile_p25_rate",
    "metrics.video_quartile_p50_rate",
    "metrics.video_quartile_p75_rate",
    "metrics.video_quartile_p100_rate",
    "metrics.conversions",
    "metrics.conversions_value",
    "metrics.active_view_viewability",
    "metrics.content_rank_lost_impression_share",
    "metrics.search_rank_lost_impression_share",
)


def audit_pages(pages: DataFrame) -> DataFrame:
    """Check that the raw pages of each account and report include a first page, a last page and no gaps."""
    page_columns = [
        *WORK_ITEM_KEY,
        "page_id",
        "page_no",
        "page_token",
        "next_page_token",
        "records",
    ]
    # Reading a single leaf field is enough to count a page's records.
    with_counts = with_columns(pages, records="array_size(results.segments.date)")
    received_tokens = pages.selectExpr(
        *WORK_ITEM_KEY, "page_token AS next_page_token", "true AS next_arrived"
    ).distinct()
    is_next_missing = "next_page_token <> '' AND next_arrived IS NULL"
    return aggregate(
        join_skewed(
            aggregate(with_counts, page_columns, deliveries="count(*)"),
            received_tokens,
            [*WORK_ITEM_KEY, "next_page_token"],
            "left",
        ),
        WORK_ITEM_KEY,
        deliveries="sum(deliveries)",
        pages="count(*)",
        records="coalesce(sum(records), 0)",
        last_page="max(page_no)",
        broken_links=f"count_if({is_next_missing})",
        complete=f"NOT bool_or({is_next_missing}) AND bool_or(page_no = 1) AND bool_or(next_page_token = '')",
    )


def compute_field_coverage(pages: DataFrame) -> DataFrame:
    """Count the missing and malformed values of each requested field in the main report.

    Values are counted within each page, so deduplication only shuffles one row of counts per delivery.
    """
    count_exprs, variants = {"records": "array_size(results.segments.date)"}, []
    for field in REQUESTED_FIELDS:
        name = flat_name(field)
        checks = _invalid_count_exprs(
            pages.schema["results"].dataType.elementType, name
        )
        count_exprs |= {f"{check}_{name}": expr for check, expr in checks.items()}
        labels = {"field": literal(field), "flat_name": literal(name)}
        variants.append(labels | {check: f"{check}_{name}" for check in checks})
    per_page = (
        filter_by_reports(pages, [MAIN])
        .selectExpr("page_id", *count_exprs.values())
        .toDF("page_id", *count_exprs)
        .distinct()
    )
    totals = aggregate(
        per_page, [], **{name: f"coalesce(sum({name}), 0)" for name in count_exprs}
    )
    return stack(totals, variants).select(
        "field", "flat_name", "records", "missing", "malformed"
    )


def _invalid_count_exprs(record_schema: StructType, name: str) -> dict[str, str]:
    """Return SQL expressions that count a page's missing and malformed values for one flattened column."""
    struct, leaf = name.split(SEPARATOR)

    def count_where(condition: str) -> str:
        return f"array_size(filter(results.{struct}.{leaf}, value -> {condition}))"

    if not isinstance(record_schema[struct].dataType[leaf].dataType, StringType):
        return {"missing": count_where("value IS NULL"), "malformed": "0"}
    data_type = next(
        spark_type(declared_type)
        for source, declared_type, _ in MAIN.fields
        if source == name
    )
    malformed = (
        "0"
        if data_type == "string"
        else count_where(f"value <> '' AND {read_as('value', data_type)} IS NULL")
    )
    return {
        "missing": count_where("value IS NULL OR value = ''"),
        "malformed": malformed,
    }


def reconcile_demographics(
    main: DataFrame, gender: DataFrame, age: DataFrame, run_date: date
) -> DataFrame:
    """Compare impressions per ad group and day over the period that all three reports cover."""
    keys = ["ad_group_id", "date"]
    tables = {
        "main_impressions": main,
        "gender_impressions": gender,
        "age_impressions": age,
    }
    rows = union_by_name(
        table.selectExpr(*keys, f"impressions AS {name}")
        for name, table in tables.items()
    )
    in_period = rows.filter(
        f"ad_group_id IS NOT NULL AND {GENDER.period(run_date).holds_day('date')}"
    )
    rules = {
        "no_main": "main_impressions IS NULL",
        "no_breakdown": "gender_impressions IS NULL OR age_impressions IS NULL",
        "mismatch": "gender_impressions <> main_impressions OR age_impressions <> main_impressions",
    }
    totals = aggregate(in_period, keys, **{name: f"sum({name})" for name in tables})
    return with_columns(totals, status=case_when(rules, otherwise="match"))


def compute_campaign_trends(main: DataFrame) -> DataFrame:
    """Compute daily campaign metrics with rolling 7-day totals and a week-over-week comparison.

    The windows run over daily aggregates, so each partition has one row per day regardless of campaign size.
    """
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)" for name in ("impressions", "clicks")
    }
    daily = aggregate(
        main.filter("campaign_id IS NOT NULL"),
        ["campaign_id", "date"],
        **sum_exprs,
        day_no="unix_date(date)",
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("day_no")
    current_week = campaign_window.rangeBetween(-6, 0)
    prior_week = campaign_window.rangeBetween(-13, -7)
    rolling_totals = daily.withColumns(
        {
            "impressions_7d": F.sum("impressions").over(current_week),
            "clicks_7d": F.sum("clicks").over(current_week),
            "impressions_prior_7d": coalesce(
                F.sum("impressions").over(prior_week), lit(0)
            ),
        }
    )
    return with_columns(
        rolling_totals.drop("day_no"),
        ctr_7d="try_divide(clicks_7d, impressions_7d)",
        week_ratio="try_divide(impressions_7d, impressions_prior_7d)",
    )
