"""Equivalents of the ad platforms' reports, computed from the agency's own delivery log."""

import zoneinfo
from functools import cache

from pyspark.sql import DataFrame

from adloom.functions.codes import AGE_RANGES, GENDERS, decode
from adloom.functions.dates import DateRange
from adloom.functions.sql import literal, is_in
from adloom.functions.text import normalise_keyword
from adloom.operators.frames import stack, with_columns, with_column_evaluated_once
from adloom.operators.keys import join_skewed
from adloom.plans.accounts import filter_active_accounts, filter_by_active_accounts
from adloom.plans.metrics import (
    QUARTILES,
    build_event_facts,
    compute_metrics,
    build_user_facts,
    aggregate_facts,
)

MAIN_METRICS = (
    "impressions",
    "clicks",
    "video_views",
    "conversions",
    "cost_micros",
    "active_view_impressions",
    "conversions_value",
    "average_cpm",
    "active_view_viewability",
    *[f"video_quartile_{quartile}_rate" for quartile in QUARTILES],
)
INSIGHT_METRICS = (
    "impressions",
    "reach",
    "frequency",
    "clicks",
    "unique_clicks",
    "inline_link_clicks",
    "spend",
)
AD_GROUP_DAY_KEY = ("account_id", "campaign_id", "ad_group_id", "date")

# Grouping keys for each level (besides account and campaign), and segment columns for each breakdown.
LEVELS = {
    "adset_daily": ("ad_group_id", "date"),
    "adset_total": ("ad_group_id", "NULL"),
    "campaign_daily": ("NULL", "date"),
    "campaign_total": ("NULL", "NULL"),
}
BREAKDOWNS = {
    "demography": ("gender_code", "age_code"),
    "device": ("device_platform", "NULL"),
    "geo": ("country", "region_name"),
}


def filter_by_period(events: DataFrame, period: DateRange, *required: str) -> DataFrame:
    """Return the events within `period` whose `required` columns are all non-null."""
    return events.filter(
        " AND ".join(
            [
                period.holds_time("event_time"),
                *[f"{name} IS NOT NULL" for name in required],
            ]
        )
    )


def aggregate_main_daily(
    events: DataFrame, accounts: DataFrame, period: DateRange
) -> DataFrame:
    """Aggregate delivery, cost, viewability, video and conversion metrics per ad group and day for active accounts."""
    report = compute_metrics(
        filter_by_period(events, period, "campaign_id", "ad_group_id"),
        AD_GROUP_DAY_KEY,
        MAIN_METRICS,
    )
    enriched = report.join(filter_active_accounts(accounts), "account_id")
    return enriched.select(
        *AD_GROUP_DAY_KEY, "client_name", "currency_code", *MAIN_METRICS
    )


def aggregate_insights_levels(events: DataFrame, period: DateRange) -> DataFrame:
    """Aggregate reach, frequency, clicks and spend separately at all four levels, since reach is non-additive."""
    facts = build_user_facts(
        filter_by_period(events, period, "campaign_id"),
        AD_GROUP_DAY_KEY,
        INSIGHT_METRICS,
        ["campaign_id"],
    )
    levels = [
        {"target": literal(level), "ad_group_id": ad_group, "date": day}
        for level, (ad_group, day) in LEVELS.items()
    ]
    stacked = stack(facts, levels).filter(
        "ad_group_id IS NOT NULL OR startswith(target, 'campaign')"
    )
    return aggregate_facts(stacked, ["target", *AD_GROUP_DAY_KEY], INSIGHT_METRICS)


def aggregate_breakdowns(events: DataFrame, period: DateRange) -> DataFrame:
    """Aggregate each campaign's delivery by gender and age, by device, and by country and region."""
    metrics = ("impressions", "reach", "clicks", "spend")
    segments = [name for pair in BREAKDOWNS.values() for name in pair if name != "NULL"]
    facts = build_user_facts(
        filter_by_period(events, period, "campaign_id"),
        ["campaign_id", *segments],
        metrics,
        ["campaign_id"],
    )
    variants = [
        {"breakdown": literal(breakdown), "segment_1": first, "segment_2": second}
        for breakdown, (first, second) in BREAKDOWNS.items()
    ]
    return aggregate_facts(
        stack(facts, variants),
        ["breakdown", "campaign_id", "segment_1", "segment_2"],
        metrics,
    )


def aggregate_demographics(
    events: DataFrame, accounts: DataFrame, period: DateRange
) -> DataFrame:
    """Count impressions per ad group, day and decoded gender or age range for active accounts."""
    impressions = filter_by_period(events, period, "campaign_id", "ad_group_id").filter(
        "event_type = 'impression'"
    )
    facts = build_event_facts(
        impressions, [*AD_GROUP_DAY_KEY, "gender_code", "age_code"], ["impressions"]
    )
    variants = [
        {"dimension": "'gender'", "segment": decode("gender_code", GENDERS)},
        {"dimension": "'age_range'", "segment": decode("age_code", AGE_RANGES)},
    ]
    report = aggregate_facts(
        stack(facts, variants),
        ["dimension", *AD_GROUP_DAY_KEY, "segment"],
        ["impressions"],
    )
    return filter_by_active_accounts(report, accounts)


def aggregate_keywords(
    events: DataFrame, accounts: DataFrame, period: DateRange
) -> DataFrame:
    """Aggregate metrics for each active account's keywords with positive cost, normalising case and whitespace."""
    searches = with_columns(
        filter_by_period(events, period, "keyword"),
        keyword=normalise_keyword("keyword"),
    )
    metrics = ("cost_micros", "impressions", "clicks", "conversions", "average_cpc")
    report = compute_metrics(
        searches.filter("keyword IS NOT NULL"), ["account_id", "keyword"], metrics
    )
    return filter_by_active_accounts(report.filter("cost_micros > 0"), accounts)


def compute_impression_share(events: DataFrame, period: DateRange) -> DataFrame:
    """Compute the search and content impression share lost to ad rank, per ad group and day."""
    auctions = filter_by_period(events, period, "ad_group_id").filter(
        "event_type IN ('impression', 'rank_lost') AND network IN ('search', 'content')"
    )
    shares = ("search_rank_lost_impression_share", "content_rank_lost_impression_share")
    return compute_metrics(
        auctions,
        ["account_id", "ad_group_id", "date"],
        ["search_eligible", "content_eligible", *shares],
    )


def compute_video_funnel(events: DataFrame, period: DateRange) -> DataFrame:
    """Compute the video funnel (impressions, plays and quartiles) for each campaign with at least one play."""
    stages = ["impressions", "plays", *[f"p{quartile}" for quartile in QUARTILES]]
    rates = ["play_rate", "completion_rate", "cost_per_completion"]
    return compute_metrics(
        filter_by_period(events, period, "campaign_id"), ["campaign_id"], stages + rates
    ).filter("plays > 0")


def aggregate_by_local_hour(
    events: DataFrame, accounts: DataFrame, period: DateRange
) -> DataFrame:
    """Aggregate each account's delivery by local hour of day; `period` is also interpreted in local time.

    Accounts with a missing or invalid time zone default to UTC.
    """
    metrics = ("impressions", "clicks", "conversions", "spend")
    facts = build_event_facts(
        filter_by_period(events, period.widened(1)),
        ["account_id", "event_time"],
        metrics,
    )
    timezones = accounts.filter(_is_valid_timezone("time_zone")).selectExpr(
        "account_id", "time_zone AS zone_used"
    )
    with_timezone = join_skewed(facts, timezones, ["account_id"], "left").fillna(
        "UTC", ["zone_used"]
    )
    localised = with_column_evaluated_once(
        with_timezone, "local_time", "convert_timezone('UTC', zone_used, event_time)"
    )
    with_hour = with_columns(
        localised.filter(period.holds_time("local_time")), local_hour="hour(local_time)"
    )
    return aggregate_facts(
        with_hour, ["account_id", "local_hour", "zone_used"], metrics
    )


def _is_valid_timezone(expr: str) -> str:
    """Return a predicate matching IANA names that Spark supports; Spark alone also accepts offsets and 'PST'."""
    return f"{is_in(expr, _iana_timezones())} AND try_make_timestamp(2000, 1, 1, 0, 0, 0, {expr}) IS NOT NULL"


@cache
def _iana_timezones() -> list[str]:
    return sorted(zoneinfo.available_timezones())
