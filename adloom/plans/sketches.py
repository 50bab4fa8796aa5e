"""Approximate metrics from mergeable sketches, for cases where exact results would shuffle the entire log.

Sketch size is bounded regardless of user cardinality, and adding a user is idempotent, so
redelivered events need no separate deduplication pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from adloom.functions.dates import calendar_date
from adloom.operators.frames import aggregate, stack, with_columns
from adloom.plans.reach import filter_known_user_impressions

# Standard error is about 1.2% with 2^13 HLL registers and about 0.8% with 2^14 Theta sketch entries.
REACH_PRECISION = 13
OVERLAP_PRECISION = 14
QUANTILE_ACCURACY = 10_000

TRAILING_DAYS = (1, 14, 90)
PRICE_QUANTILES = (50, 90, 99)

AUDIENCE_SKETCH = f"hll_sketch_agg(user_id, {REACH_PRECISION})"


def estimate_reach_by_level(events: DataFrame) -> DataFrame:
    """Estimate reach at the ad group, campaign, account and agency levels.

    Sketches are built once at the finest grain and merged for the higher levels.
    """
    id_columns = {
        "account": "account_id",
        "campaign": "campaign_id",
        "ad_group": "ad_group_id",
    }
    base_sketches = aggregate(
        filter_known_user_impressions(events),
        id_columns.values(),
        users=AUDIENCE_SKETCH,
    )
    scopes = [
        {"scope": f"'{scope}'", "scope_id": scope_id}
        for scope, scope_id in (id_columns | {"all": "0L"}).items()
    ]
    scoped_sketches = stack(base_sketches, scopes).filter("scope_id IS NOT NULL")
    return aggregate(
        scoped_sketches,
        ["scope", "scope_id"],
        reach="hll_sketch_estimate(hll_union_agg(users))",
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build one HLL sketch of reached users per account and day."""
    impressions = with_columns(
        filter_known_user_impressions(events), date=calendar_date("event_time")
    )
    return aggregate(impressions, ["account_id", "date"], users=AUDIENCE_SKETCH)


def merge_daily_sketches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two `build_daily_sketches` outputs, unioning sketches for the same account and day."""
    return aggregate(
        stored.unionByName(new), ["account_id", "date"], users="hll_union_agg(users)"
    )


def estimate_trailing_reach(
    sketches: DataFrame, window_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Estimate reach per account and day over trailing calendar-day windows, using only the daily sketches."""
    window = Window.partitionBy("account_id").orderBy("day_no")
    merged_sketches = {
        days: hll_union_agg("users").over(window.rangeBetween(1 - days, 0))
        for days in window_days
    }
    estimates = [
        hll_sketch_estimate(sketch).alias(f"reach_{days}d")
        for days, sketch in merged_sketches.items()
    ]
    return with_columns(sketches, day_no="unix_date(date)").select(
        "account_id", "date", *estimates
    )


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate union and intersection reach for each pair of networks within an account.

    The self-join runs on one sketch per account and network, never on individual users or events.
    """
    impressions = filter_known_user_impressions(events).filter("network IS NOT NULL")
    sketches = impressions.groupBy("account_id", "network").agg(
        theta_sketch_agg("user_id", OVERLAP_PRECISION)
    )
    left = sketches.toDF("account_id", "network_a", "users_a")
    right = sketches.toDF("account_id", "network_b", "users_b")
    union_reach = theta_sketch_estimate(
        theta_union("users_a", "users_b", OVERLAP_PRECISION)
    )
    overlap_reach = least(
        theta_sketch_estimate(theta_intersection("users_a", "users_b")), union_reach
    )
    pairs = left.join(right, "account_id").filter("network_a < network_b")
    return pairs.select(
        "account_id",
        "network_a",
        "network_b",
        union_reach.alias("reach_either"),
        overlap_reach.alias("reach_both"),
    )


def estimate_cpm_quantiles(
    events: DataFrame, accounts: DataFrame, percentiles: Sequence[int] = PRICE_QUANTILES
) -> DataFrame:
    """Estimate CPM quantiles for paid impressions by currency, network, country and device."""
    dimensions = ("network", "country", "device_platform")
    paid_impressions = events.filter("event_type = 'impression' AND cost_micros > 0")
    with_currency = (
        paid_impressions.select("event_id", "account_id", "cost_micros", *dimensions)
        .distinct()
        .join(accounts.select("account_id", "currency_code"), "account_id", "left")
    )
    cost_quantiles = percentile_approx(
        "cost_micros", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    aggregated = with_currency.groupBy("currency_code", *dimensions).agg(
        count("*").alias("impressions"), cost_quantiles.alias("costs")
    )
    cpm_columns = {
        f"cpm_p{pct}": get("costs", index) / 1000
        for index, pct in enumerate(percentiles)
    }
    return aggregated.withColumns(cpm_columns).drop("costs")
