"""Exact campaign reach: distinct users, frequency distribution and cumulative reach."""

from pyspark.sql import DataFrame

from adloom.operators.frames import aggregate, with_columns
from adloom.plans.metrics import compute_metrics

MAX_FREQUENCY_BUCKET = 10


def filter_known_user_impressions(events: DataFrame) -> DataFrame:
    """Return impressions with a non-null user ID."""
    return events.filter("event_type = 'impression' AND user_id IS NOT NULL")


def compute_frequency_distribution(
    events: DataFrame, max_frequency: int = MAX_FREQUENCY_BUCKET
) -> DataFrame:
    """Count users per campaign and frequency, along with those who converted after their first impression.

    The last bucket includes all users with `max_frequency` or more impressions.
    """
    campaign_events = events.filter(
        "event_type IN ('impression', 'conversion') AND user_id IS NOT NULL AND campaign_id IS NOT NULL"
    ).selectExpr(
        "event_id",
        "campaign_id",
        "user_id",
        "event_time",
        "event_type = 'impression' AS seen",
    )
    user_stats = aggregate(
        campaign_events.distinct(),
        ["campaign_id", "user_id"],
        impressions="count_if(seen)",
        frequency=f"int(least(count_if(seen), {max_frequency:d}))",
        converted="(max(event_time) FILTER (WHERE NOT seen) > min(event_time) FILTER (WHERE seen))",
    )
    distribution = aggregate(
        user_stats.filter("impressions > 0"),
        ["campaign_id", "frequency"],
        reach="count(*)",
        impressions="sum(impressions)",
        converters="count_if(converted)",
    )
    reach_at_least = "sum(reach) OVER (PARTITION BY campaign_id ORDER BY frequency DESC) AS reach_at_least"
    return distribution.selectExpr(
        "campaign_id", "frequency", "reach", "impressions", reach_at_least, "converters"
    )


def compute_cumulative_reach(events: DataFrame) -> DataFrame:
    """Compute daily, new and cumulative reach per campaign and day.

    Both windows run over daily aggregates, so their partition sizes are bounded by the number of days.
    """
    impressions = filter_known_user_impressions(events).filter(
        "campaign_id IS NOT NULL"
    )
    user_days = compute_metrics(
        impressions, ["campaign_id", "user_id", "date"], ["impressions"]
    )
    daily_stats = aggregate(
        with_columns(
            user_days, first_date="min(date) OVER (PARTITION BY campaign_id, user_id)"
        ),
        ["campaign_id", "date"],
        daily_reach="count(*)",
        new_reach="count_if(date = first_date)",
        impressions="sum(impressions)",
    )
    cumulative_window = "OVER (PARTITION BY campaign_id ORDER BY date)"
    total_reach = f"sum(new_reach) {cumulative_window}"
    total_impressions = f"sum(impressions) {cumulative_window}"
    return with_columns(
        daily_stats,
        total_reach=total_reach,
        total_frequency=f"{total_impressions} / {total_reach}",
    ).drop("impressions")
