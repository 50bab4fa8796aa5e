"""Checks and metrics for the social pulls: duplicates, restatements, types, reconciliation and cost per action."""

from pyspark.sql import DataFrame

from adloom.functions.sql import case_when
from adloom.functions.text import build_composite_key
from adloom.operators.frames import aggregate, union_by_name, with_columns
from adloom.operators.inference import profile_values
from adloom.operators.keys import join_skewed, semi_join
from adloom.plans.insights import (
    ADSET_DAY_KEY,
    PULL_KEY,
    REFRESH_TABLES,
    SCALAR_TYPES,
    filter_base_lines,
    filter_valid_records,
)

COMPARED_METRICS = ("impressions", "reach", "clicks", "spend")
REQUEST_PREFIX = "act_"


def find_responding_accounts(accounts: DataFrame, records: DataFrame) -> DataFrame:
    """Return the listed accounts that appear in the records, with the ID used in requests to the source."""
    responding = semi_join(accounts, records, ["account_id"])
    return responding.selectExpr(
        "account_id",
        f"'{REQUEST_PREFIX}' || account_id AS request_id",
        "descriptive_name",
    )


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Find keys that are duplicated within a pull, and flag those with conflicting metrics."""
    # A metric conflicts if it has multiple distinct values, or a mix of null and non-null values.
    conflict_conditions = map(
        "NOT min({0}) <=> max({0}) OR count({0}) NOT IN (0, count(*))".format,
        COMPARED_METRICS,
    )
    key_stats = aggregate(
        filter_valid_records(filter_base_lines(records)),
        PULL_KEY,
        copies="count(*)",
        first_line="min(line_id)",
        last_line="max(line_id)",
        conflicting=f"({' OR '.join(conflict_conditions)})",
    )
    return key_stats.filter("copies > 1")


def preview_merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Preview a merge per ad set and day, showing which side has the key and the change in impressions."""
    combined = union_by_name(
        df.selectExpr(
            *ADSET_DAY_KEY, "account_id", "impressions", f"{is_new} AS is_new"
        )
        for df, is_new in [(existing, "false"), (incoming, "true")]
    )
    key_stats = aggregate(
        combined,
        ADSET_DAY_KEY,
        presence=case_when(
            {"new_only": "bool_and(is_new)", "both": "bool_or(is_new)"}, "stored_only"
        ),
        plain_key=build_composite_key(
            "coalesce(min(if(is_new, account_id, NULL)), min(account_id))",
            *ADSET_DAY_KEY,
            separator="",
        ),
        stored_rows="count_if(NOT is_new)",
        stored_impressions="max(impressions) FILTER (WHERE NOT is_new)",
        new_impressions="max(impressions) FILTER (WHERE is_new)",
    )
    return with_columns(
        key_stats, impressions_change="new_impressions - stored_impressions"
    )


def compute_restatements(latest_records: DataFrame) -> DataFrame:
    """Measure changes in impressions between consecutive pulls, by the record's age at the earlier pull.

    Each key has one latest record per pull date, which bounds the window partition size.
    """
    pairs = with_columns(
        latest_records.filter("impressions IS NOT NULL"),
        later="lead(impressions) OVER (PARTITION BY record_key ORDER BY pull_date)",
        age_days="datediff(pull_date, date_start)",
    )
    return aggregate(
        pairs.filter("later IS NOT NULL"),
        ["age_days"],
        pairs="count(*)",
        changed="count_if(later <> impressions)",
        earlier_impressions="sum(impressions)",
        later_impressions="sum(later)",
        growth="try_divide(sum(later), sum(impressions))",
    )


def column_types(raw_scalars: DataFrame) -> DataFrame:
    """Infer the type of each scalar column from `insights.extract_raw_scalars`, per level and grain."""
    values = raw_scalars.unpivot(
        ["report_level", "grain"], list(SCALAR_TYPES), "column_name", "value"
    )
    return profile_values(
        values, ["report_level", "grain", "column_name"], type_if_empty="string"
    )


def reconcile_levels(refresh_rows: DataFrame) -> DataFrame:
    """Reconcile each campaign's impressions across the four tables and measure how much daily reach overcounts."""

    def sum_metric(metric: str, table: str) -> str:
        return f"sum({metric}) FILTER (WHERE target = '{table}')"

    totals = aggregate(
        refresh_rows,
        ["campaign_id"],
        **{table: sum_metric("impressions", table) for table in REFRESH_TABLES},
        reach_overcount=f"try_divide({sum_metric('reach', 'campaign_daily')}, {sum_metric('reach', 'campaign_total')})",
    )
    tables = ", ".join(REFRESH_TABLES)
    spread = f"greatest({tables}) - least({tables})"
    rules = {
        "incomplete": " OR ".join(f"{table} IS NULL" for table in REFRESH_TABLES),
        "mismatch": f"{spread} > 0",
    }
    compared = with_columns(
        totals, spread=spread, status=case_when(rules, otherwise="match")
    )
    return compared.select(
        "campaign_id", *REFRESH_TABLES, "spread", "status", "reach_overcount"
    )


def reconcile_breakdowns(
    breakdown_rows: DataFrame, latest_records: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Reconcile summed segment impressions against the total without a breakdown, per breakdown and record.

    Sources suppress small segments, so a `ratio` within `tolerance` of 1 is 'close' rather than a 'mismatch'.
    """
    join_keys = ["grain", "record_key"]
    segment_totals = aggregate(
        breakdown_rows,
        ["breakdown", *join_keys],
        segments="count(*)",
        split_impressions="sum(impressions)",
    )
    base_totals = aggregate(
        latest_records, join_keys, whole_impressions="sum(impressions)"
    )
    rules = {
        "no_total": "whole_impressions IS NULL",
        "match": "split_impressions = whole_impressions",
        "close": f"abs(split_impressions - whole_impressions) <= {tolerance} * abs(whole_impressions)",
    }
    return with_columns(
        join_skewed(segment_totals, base_totals, join_keys, "left"),
        ratio="try_divide(split_impressions, whole_impressions)",
        status=case_when(rules, "mismatch"),
    )


def compute_cost_per_action(latest_records: DataFrame) -> DataFrame:
    """Aggregate actions by campaign and type, and divide total campaign spend by each type's action count."""
    # Count each record's spend once: on its first action, or on a null-type row if it has no actions.
    actions = latest_records.selectExpr(
        "campaign_id", "spend", "posexplode_outer(actions) AS (position, action)"
    )
    by_type = aggregate(
        actions,
        ["campaign_id", "action.action_type"],
        actions="coalesce(sum(action.value), 0)",
        post_click="coalesce(sum(action.PC), 0)",
        post_view="coalesce(sum(action.PV), 0)",
        campaign_spend="coalesce(sum(spend) FILTER (WHERE coalesce(position, 0) = 0), 0)",
    )
    with_spend = with_columns(
        by_type, campaign_spend="sum(campaign_spend) OVER (PARTITION BY campaign_id)"
    )
    return with_columns(
        with_spend.filter("action_type IS NOT NULL"),
        cost_per_action="try_divide(campaign_spend, actions)",
    )
