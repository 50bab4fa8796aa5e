"""Transform pages of nested records from the paginated ads source into typed report tables.

Pages must already be deduplicated, as returned by `Landing.pages`. Duplicate records within pages
are valid data and are preserved. Exploding pages into rows requires no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame

from adloom.functions.codes import AGE_RANGES, GENDERS, extract_criterion_id, decode
from adloom.functions.dates import DateRange
from adloom.functions.formats import read_date
from adloom.functions.sql import literal, is_in
from adloom.operators.field_map import FieldMap, apply_field_map
from adloom.operators.frames import aggregate, stack, with_columns
from adloom.operators.nested import flat_name, flatten_elements, flatten_struct
from adloom.operators.numbering import number_rows
from adloom.plans.accounts import filter_active_accounts

BATCH_SIZE = 15


@dataclass(frozen=True)
class AdsReport:
    """Definition of a paginated ads report and its target table.

    The report covers the `days` days before the run day, based on the field mapped to `date`.
    `decoded` maps each target column that holds a criterion to its code-to-label lookup.
    """

    name: str
    days: int
    fields: FieldMap
    decoded: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def period(self, run_day: date) -> DateRange:
        """Return the date range to load for `run_day`."""
        return DateRange.trailing(self.days, run_day)

    def only(self, *columns: str) -> "AdsReport":
        """Return a copy limited to `date` and the given target columns, so that no other field is read."""
        fields = [
            mapping for mapping in self.fields if mapping[2] in ("date", *columns)
        ]
        decoded = {
            name: labels for name, labels in self.decoded.items() if name in columns
        }
        return replace(self, fields=fields, decoded=decoded)


# Field maps: (flattened source column, declared type, target column), in target column order.
MAIN = AdsReport(
    "main_metric_daily",
    days=90,
    fields=[
        ("customer__descriptiveName", "STRING", "client_name"),
        ("customer__id", "STRING", "client_id"),
        ("campaign__name", "STRING", "campaign_name"),
        ("campaign__id", "STRING", "campaign_id"),
        ("customer__currencyCode", "STRING", "campaign_currency"),
        ("adGroup__name", "STRING", "ad_group_name"),
        ("adGroup__id", "STRING", "ad_group_id"),
        ("segments__date", "DATE", "date"),
        ("metrics__impressions", "INTEGER", "impressions"),
        ("metrics__clicks", "INTEGER", "clicks"),
        ("metrics__averageCpm", "FLOAT", "average_cpm"),
        ("metrics__activeViewImpressions", "INTEGER", "active_view_impressions"),
        ("metrics__videoViews", "INTEGER", "video_views"),
        ("metrics__videoQuartileP25Rate", "FLOAT", "video_quartile_25_rate"),
        ("metrics__videoQuartileP50Rate", "FLOAT", "video_quartile_50_rate"),
        ("metrics__videoQuartileP75Rate", "FLOAT", "video_quartile_75_rate"),
        ("metrics__videoQuartileP100Rate", "FLOAT", "video_quartile_100_rate"),
        ("metrics__conversions", "FLOAT", "conversions"),
        ("metrics__conversionsValue", "FLOAT", "conversions_value"),
        ("metrics__activeViewViewability", "FLOAT", "active_view_viewability"),
        (
            "metrics__contentRankLostImpressionShare",
            "FLOAT",
            "content_rank_lost_impression_share",
        ),
        (
            "metrics__searchRankLostImpressionShare",
            "FLOAT",
            "search_rank_lost_impression_share",
        ),
        ("adGroup__resourceName", "STRING", "adGroup__resourceName"),
        ("campaign__resourceName", "STRING", "campaign__resourceName"),
        ("customer__resourceName", "STRING", "customer__resourceName"),
        ("adGroup__status", "STRING", "ad_group_status"),
    ],
)


def _select_main_fields(*targets: str) -> FieldMap:
    return [mapping for mapping in MAIN.fields if mapping[2] in targets]


def _build_demographic_report(
    name: str, view_column: str, segment_column: str, labels: Mapping[str, str]
) -> AdsReport:
    fields = [
        *_select_main_fields(
            "client_name",
            "client_id",
            "campaign_name",
            "campaign_id",
            "ad_group_name",
            "ad_group_id",
        ),
        *_select_main_fields("date"),
        (view_column, "STRING", view_column),
        *_select_main_fields(
            "impressions",
            "adGroup__resourceName",
            "campaign__resourceName",
            "customer__resourceName",
        ),
        (view_column, "STRING", segment_column),
    ]
    return AdsReport(name, days=60, fields=fields, decoded={segment_column: labels})


GENDER = _build_demographic_report(
    "demographic_gender", "genderView__resourceName", "gender", GENDERS
)
AGE = _build_demographic_report(
    "demographic_age", "ageRangeView__resourceName", "age_range", AGE_RANGES
)
DAILY_REPORTS = (MAIN, GENDER, AGE)

_KEYWORD_METRICS = {
    "cost_micros": "INTEGER",
    "impressions": "INTEGER",
    "clicks": "INTEGER",
    "video_views": "INTEGER",
    "interactions": "INTEGER",
    "engagements": "INTEGER",
    "view_through_conversions": "INTEGER",
    "conversions": "FLOAT",
    "all_conversions": "FLOAT",
    "cross_device_conversions": "FLOAT",
}
KEYWORDS = AdsReport(
    "keywords_metric",
    days=20,
    fields=[
        ("keywordView__resourceName", "STRING", "keyword_resource"),
        ("adGroupCriterion__displayName", "STRING", "display_name"),
        *_select_main_fields("date"),
        *[
            (flat_name(f"metrics.{name}"), declared_type, name)
            for name, declared_type in _KEYWORD_METRICS.items()
        ],
    ],
)


def flatten_records(pages: DataFrame) -> DataFrame:
    """Build a staging table with one row per record and one column per nested field. Null strings become ''."""
    records = pages.selectExpr(
        "page_id", "posexplode(results) AS (record_no, record)", "report"
    )
    return flatten_struct(records, "record", nested_only=True).fillna("")


def extract_report_rows(
    pages: DataFrame, report: AdsReport, run_day: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract a report's typed rows within its date range, with the page columns in `keep` first.

    Only the mapped leaf fields are read from the pages.
    """
    flat_pages = flatten_elements(
        filter_by_reports(pages, [report]),
        "results",
        {source for source, _, _ in report.fields},
    )
    # With plain `inline`, Spark infers a filter on all leaf fields, which takes exponential time to optimise.
    # `inline_outer` emits a null row for an empty page, which the date filter drops with the other undated rows.
    records = flat_pages.selectExpr(*keep, "inline_outer(results)")
    report_df = apply_field_map(records, report.fields, keep).filter(
        report.period(run_day).holds_day("date")
    )
    with_criterion_ids = with_columns(
        report_df, **{name: extract_criterion_id(name) for name in report.decoded}
    )
    return with_columns(
        with_criterion_ids,
        **{name: decode(name, labels) for name, labels in report.decoded.items()},
    )


def filter_by_reports(pages: DataFrame, reports: Sequence[AdsReport]) -> DataFrame:
    """Return the pages that belong to any of the given reports."""
    return pages.filter(is_in("report", [report.name for report in reports]))


def aggregate_keyword_totals(pages: DataFrame, run_day: date) -> DataFrame:
    """Sum each keyword's metrics over the report's date range, keeping keywords with a positive total cost."""
    keywords = extract_report_rows(
        pages, KEYWORDS, run_day, keep=["account_id"]
    ).filter("keyword_resource IS NOT NULL")
    sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in _KEYWORD_METRICS}
    totals = aggregate(
        keywords,
        ["account_id", "keyword_resource"],
        display_name="max(display_name)",
        **sum_exprs,
    )
    return totals.filter("cost_micros > 0")


def find_undated_records(
    pages: DataFrame, reports: Sequence[AdsReport] = DAILY_REPORTS
) -> DataFrame:
    """Return the records with a missing or malformed date, serialised as JSON for quarantine."""
    page_columns = ["page_id", "account_id", "report"]
    records = filter_by_reports(pages, reports).selectExpr(
        *page_columns, "posexplode(results) AS (record_no, record)"
    )
    return with_columns(
        records.filter(f"{read_date('record.segments.date')} IS NULL"),
        record="to_json(record)",
        reason="if(record.segments.date <> '', 'malformed_date', 'missing_date')",
    )


def build_work_items(
    accounts: DataFrame, run_day: date, reports: Sequence[AdsReport] = DAILY_REPORTS
) -> DataFrame:
    """Build one work item per account and report, with the report's date range."""
    variants = [
        {
            "report": literal(report.name),
            "report_no": literal(report_no),
            "date_from": literal(report.period(run_day).first),
            "date_to": literal(report.period(run_day).last),
        }
        for report_no, report in enumerate(reports)
    ]
    return stack(accounts, variants)


def build_request_batches(
    accounts: DataFrame,
    run_day: date,
    reports: Sequence[AdsReport] = DAILY_REPORTS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Build the requests for an extraction run, numbered by account and report and batched for the fetcher."""
    items = build_work_items(
        number_rows(filter_active_accounts(accounts), ["account_id"], "account_no"),
        run_day,
        reports,
    )
    item_no = f"(account_no * {len(reports)} + report_no)"
    request_columns = [
        "account_id",
        "report",
        "client_id",
        "client_name",
        "date_from",
        "date_to",
    ]
    return items.selectExpr(
        *request_columns,
        f"{item_no} AS item_no",
        f"{item_no} DIV {batch_size:d} AS batch_no",
    )
