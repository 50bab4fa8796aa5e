"""Compare the manually maintained media plan with actual delivery from the social source."""

from datetime import date

from pyspark.sql import DataFrame

from adloom.functions.dates import DateRange
from adloom.functions.sql import literal, is_in
from adloom.operators.frames import aggregate, stack, with_columns
from adloom.operators.keys import anti_join, join_skewed
from adloom.plans.delivery import filter_by_period
from adloom.plans.metrics import build_user_facts, aggregate_facts

SOCIAL_VENDORS = ("social", "social_reseller")
RECENT_DAYS = 90
PLAN_LINE_KEY = ("campaign_name", "account_id", "campaign_cm")
LINE_METRICS = ("impressions", "reach", "frequency", "clicks", "unique_clicks", "spend")


def filter_social_bookings(plan: DataFrame) -> DataFrame:
    """Return direct and reseller social bookings that have a campaign ID."""
    return plan.filter(f"{is_in('vendor', SOCIAL_VENDORS)} AND campaign_id IS NOT NULL")


def match_line_campaigns(
    plan: DataFrame, insights: DataFrame, run_day: date
) -> DataFrame:
    """Return one row per recent plan line, delivering campaign and account, with its `bookings` count."""
    recent_bookings = filter_social_bookings(plan).filter(
        f"end_date > {literal(DateRange.trailing(RECENT_DAYS, run_day).first)}"
    )
    booking_counts = aggregate(
        recent_bookings,
        ["campaign_name", "campaign_cm", "campaign_id"],
        bookings="int(count(*))",
    )
    return booking_counts.join(
        insights.select("campaign_id", "account_id").distinct(), "campaign_id"
    )


def list_delivering_campaigns(
    plan: DataFrame, insights: DataFrame, run_day: date
) -> DataFrame:
    """List delivering campaign IDs per recent plan line and account, repeating each ID once per booking."""
    ids_expr = "substr(listagg(repeat(',' || campaign_id, bookings)) WITHIN GROUP (ORDER BY campaign_id), 2)"
    return aggregate(
        match_line_campaigns(plan, insights, run_day),
        PLAN_LINE_KEY,
        campaign_ids=ids_expr,
    )


def compute_line_reach(
    plan: DataFrame, insights: DataFrame, events: DataFrame, run_day: date
) -> DataFrame:
    """Compute recent daily and total delivery per plan line, deduplicating users across its campaigns."""
    join_keys = ["account_id", "campaign_id"]
    plan_lines = match_line_campaigns(plan, insights, run_day)
    recent_events = filter_by_period(events, DateRange.trailing(RECENT_DAYS, run_day))
    booked_events = join_skewed(recent_events, plan_lines, join_keys)
    facts = build_user_facts(
        booked_events,
        [*PLAN_LINE_KEY, "campaign_id", "date"],
        LINE_METRICS,
        PLAN_LINE_KEY,
        recent_events.count(),
    )
    facts_by_grain = stack(
        facts,
        [
            {"grain": "'daily'", "date": "date"},
            {"grain": "'total'", "date": "date(NULL)"},
        ],
    )
    return aggregate_facts(
        facts_by_grain, [*PLAN_LINE_KEY, "grain", "date"], LINE_METRICS
    )


def compute_pacing(
    plan: DataFrame, campaign_days: DataFrame, run_day: date
) -> DataFrame:
    """Compare each planned campaign's recent spend with its budget prorated over the same period."""
    period = DateRange.trailing(RECENT_DAYS, run_day)
    overlap_days = f"datediff(least(end_date, {literal(period.last)}), greatest(start_date, {literal(period.first)})) + 1"
    budgets = aggregate(
        filter_social_bookings(plan).filter("start_date <= end_date").distinct(),
        ["campaign_id"],
        start_date="min(start_date)",
        end_date="max(end_date)",
        budget="coalesce(sum(budget), 0)",
        due=f"coalesce(sum(budget * greatest({overlap_days}, 0) / (datediff(end_date, start_date) + 1)), 0)",
    )
    actual_spend = aggregate(
        campaign_days.filter(period.holds_day("date_start")),
        ["campaign_id"],
        spend="sum(spend)",
    )
    pacing = budgets.join(actual_spend, "campaign_id", "left")
    return with_columns(
        pacing, spend="coalesce(spend, 0)", pace="try_divide(coalesce(spend, 0), due)"
    )


def find_unbooked_delivery(
    plan: DataFrame, campaign_days: DataFrame, run_day: date
) -> DataFrame:
    """Return recent spend per account and campaign on days not covered by any of its bookings.

    The `reason` is 'unplanned' for campaigns with no bookings and 'off_flight' otherwise.
    Bookings are exploded into one row per recent day, so delivery is matched with an equi-join on
    distinct keys regardless of how many bookings a campaign has.
    """
    period = DateRange.trailing(RECENT_DAYS, run_day)
    bookings = filter_social_bookings(plan)
    flights = bookings.filter("start_date <= end_date").selectExpr(
        "campaign_id",
        f"greatest(start_date, {literal(period.first)}) AS first_day",
        f"least(end_date, {literal(period.last)}) AS last_day",
    )
    flights = flights.filter("first_day <= last_day").distinct()
    booked_days = flights.selectExpr(
        "campaign_id", "explode(sequence(first_day, last_day)) AS date_start"
    )
    spend_days = campaign_days.filter(f"spend > 0 AND {period.holds_day('date_start')}")
    unbooked = aggregate(
        anti_join(spend_days, booked_days, ["campaign_id", "date_start"]),
        ["account_id", "campaign_id"],
        days="count(*)",
        first_date="min(date_start)",
        last_date="max(date_start)",
        spend="sum(spend)",
    )
    planned_campaigns = bookings.selectExpr(
        "campaign_id", "'off_flight' AS reason"
    ).distinct()
    with_reason = unbooked.join(planned_campaigns, "campaign_id", "left").fillna(
        "unplanned", ["reason"]
    )
    return with_reason.select(*unbooked.columns, "reason")
