"""Anomaly detection on daily delivery at the ad group and account level."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, log1p, median

from adloom.functions.sql import case_when, literal
from adloom.models.seasonality import fit_weekday_factors, weekday_factor
from adloom.operators.frames import aggregate, union_by_name, with_columns
from adloom.operators.keys import join_skewed
from adloom.sinks.scratch import Scratch
from adloom.sinks.warehouse import Warehouse, Write

BASELINES_TABLE = "models.delivery_baselines"
ALERTS_TABLE = "models.delivery_alerts"

AD_GROUP_KEY = ("account_id", "ad_group_id")
ALERT_THRESHOLD = 4.0

# With fewer days, the median is not robust to an outlier.
MIN_DAYS_FOR_LEVEL = 3
# With fewer days, an ad group falls back to the mean spread of longer series in its account, then across all accounts.
MIN_DAYS_FOR_SPREAD = 10

# Converts the median absolute deviation (MAD) to a standard deviation, assuming normally distributed noise.
_MAD_TO_SIGMA = 1.4826
# Daily noise floor on a log scale, applied even to very stable ad groups.
MIN_SPREAD = 0.2

# An ad group is regular if it has a row on at least this fraction of the days in its date range.
MIN_ACTIVE_DAY_RATIO = 0.8
# A day's missing rows are anomalous if their probability, given the ad groups' gap rates, is below this.
MAX_GAP_PROBABILITY = 0.05
# Delivery counts as low below this fraction of expected impressions.
LOW_VOLUME_RATIO = 0.7


def aggregate_daily_delivery(main_report: DataFrame) -> DataFrame:
    """Sum impressions per ad group and day. The main report rows must include `account_id`."""
    grouped = main_report.filter("ad_group_id IS NOT NULL").groupBy(
        *AD_GROUP_KEY, "date"
    )
    return grouped.agg(
        expr("sum(impressions) FILTER (WHERE impressions >= 0) AS impressions")
    )


def fit_baselines(
    daily_delivery: DataFrame, weekday_factors: Sequence[float], scratch: Scratch
) -> DataFrame:
    """Estimate each ad group's baseline `level` and `spread` on a log scale, using medians for robustness to outliers.

    `basis` records the source of the spread: 'own', 'account' or 'agency'. An ad group with insufficient data
    has a null spread, and `basis` gives the reason: 'no_figures' or 'too_few_days'.
    """
    adjusted = daily_delivery.withColumn(
        "adjusted", log1p(col("impressions") / weekday_factor(weekday_factors, "date"))
    )
    with_level = adjusted.withColumn(
        "level", median("adjusted").over(Window.partitionBy(*AD_GROUP_KEY))
    )
    ad_group_stats = aggregate(
        with_level,
        [*AD_GROUP_KEY, "level"],
        own=f"if(count(impressions) >= {MIN_DAYS_FOR_SPREAD}, median(abs(adjusted - level)) * {_MAD_TO_SIGMA}, NULL)",
        first_date="min(date)",
        last_date="max(date)",
        days="count(impressions)",
        gaps="datediff(max(date), min(date)) + 1 - count(*)",
    )
    ad_group_stats = scratch.stage(ad_group_stats)
    mean_spread_expr = "double(avg(CAST(own AS DECIMAL(16, 9))))"
    agency_spread = ad_group_stats.selectExpr(
        f"coalesce({mean_spread_expr}, 0)"
    ).first()[0]
    with_account_spread = join_skewed(
        ad_group_stats,
        aggregate(ad_group_stats, ["account_id"], account=mean_spread_expr),
        ["account_id"],
        "left",
    )
    basis_conditions = {
        "no_figures": "days = 0",
        "too_few_days": f"days < {MIN_DAYS_FOR_LEVEL}",
        "own": "own IS NOT NULL",
        "account": "account IS NOT NULL",
    }
    # Allow for Poisson noise in small counts (about 1 / sqrt(count)) and for sampling error in a level fitted on few days.
    noise_expr = f"greatest(coalesce(own, account, {literal(agency_spread)}), hypot({MIN_SPREAD}, exp(-level / 2)))"
    spread_expr = f"if(days < {MIN_DAYS_FOR_LEVEL}, NULL, {noise_expr} * if(own IS NULL, sqrt(1 + 1 / days), 1))"
    baselines = with_columns(
        with_account_spread,
        basis=case_when(basis_conditions, otherwise="agency"),
        spread=spread_expr,
    )
    return baselines.drop("own", "account").withColumn(
        "weekday_factors", lit(list(weekday_factors))
    )


def score_against_baselines(
    daily_delivery: DataFrame, baselines: DataFrame, latest_day: date
) -> DataFrame:
    """Compare actual and expected impressions per scorable ad group, including gaps, through the day after its last row.

    `score` is a robust z-score: the log-scale deviation from the expected value, divided by `spread`.
    """
    end_date_expr = (
        f"least(date_add(last_date, 1), greatest(last_date, {literal(latest_day)}))"
    )
    date_spine = with_columns(
        baselines.filter("spread IS NOT NULL").selectExpr(
            "*", f"explode(sequence(first_date, {end_date_expr})) AS date"
        ),
        expected_impressions="expm1(level) * get(weekday_factors, weekday(date))",
        is_regular=f"days >= (days + gaps) * {MIN_ACTIVE_DAY_RATIO}",
        has_ended=f"date > last_date AND date < {literal(latest_day)}",
    )
    return with_columns(
        date_spine.drop("weekday_factors").join(
            with_columns(daily_delivery, has_row="true"),
            [*AD_GROUP_KEY, "date"],
            "left",
        ),
        score="(log1p(impressions) - log1p(expected_impressions)) / spread",
    )


def find_alerts(scored_days: DataFrame) -> DataFrame:
    """Return one alert per ad group 'spike' or 'drop', 'stopped' regular ad group, and 'half_loaded' account day.

    An account day is half-loaded if at least half of its ad groups are unexpectedly missing, or if its total is low
    because most of them (at least two) are low. Its `score` is the missing fraction of expected impressions, and
    its `ad_group_id` is null. If the latest day is half-loaded, ad groups missing on it are not reported as stopped.
    """
    outliers = with_columns(
        scored_days.filter(f"abs(score) >= {ALERT_THRESHOLD}"),
        alert="if(score > 0, 'spike', 'drop')",
    )
    account_totals = aggregate(
        scored_days.filter(
            "NOT has_ended AND if(has_row, score IS NOT NULL, is_regular)"
        ),
        ["account_id", "date"],
        impressions="coalesce(sum(impressions), 0)",
        expected_impressions="sum(expected_impressions)",
        ad_groups="count(*)",
        missing="count_if(has_row IS NULL)",
        chance="exp(sum(ln(greatest(gaps, 1) / (days + gaps + 1))) FILTER (WHERE has_row IS NULL))",
        low=f"count_if(impressions < {LOW_VOLUME_RATIO} * expected_impressions)",
        joint_score="try_divide(sum(score), sqrt(count(score)))",
    )
    has_missing_rows = f"2 * missing >= ad_groups AND chance < {MAX_GAP_PROBABILITY}"
    is_low_volume = f"""impressions < {LOW_VOLUME_RATIO} * expected_impressions
        AND low > 1 AND 2 * low > ad_groups AND joint_score <= -{ALERT_THRESHOLD}"""
    half_loaded = with_columns(
        account_totals.filter(f"{has_missing_rows} OR {is_low_volume}"),
        alert="'half_loaded'",
        score="1 - try_divide(impressions, expected_impressions)",
    )
    stop_candidates = scored_days.filter("is_regular AND date > last_date")
    stop_candidates = stop_candidates.join(
        half_loaded.select("account_id", "date", "alert"),
        ["account_id", "date"],
        "left",
    )
    stopped = with_columns(
        stop_candidates.filter("has_ended OR alert IS NULL"), alert="'stopped'"
    )
    alerts = union_by_name([outliers, stopped, half_loaded])
    return alerts.select(
        *AD_GROUP_KEY, "date", "alert", "impressions", "expected_impressions", "score"
    )


def run(main_report: DataFrame, warehouse: Warehouse, run_day: date) -> DataFrame:
    """Fit and save each ad group's baseline, and overwrite the alerts table with alerts through the day before `run_day`."""
    with Scratch(warehouse.spark) as scratch:
        daily_delivery = scratch.stage(aggregate_daily_delivery(main_report))
        weekday_factors = fit_weekday_factors(
            daily_delivery, AD_GROUP_KEY, "date", "impressions"
        )
        baselines = fit_baselines(daily_delivery, weekday_factors, scratch)
        alerts = find_alerts(
            scratch.stage(
                score_against_baselines(
                    daily_delivery, baselines, run_day - timedelta(1)
                )
            )
        )
        writes = [
            Write(BASELINES_TABLE, baselines, counts={"unjudged": "spread IS NULL"}),
            Write(ALERTS_TABLE, alerts),
        ]
        warehouse.load("delivery_alerts_job", run_day, writes)
    return warehouse.read(ALERTS_TABLE)
